"""Queries that run each operator over a corpus directory and return one row per item.

A corpus directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, toxic) and ``pages.parquet`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, crc32, lit, sha2, size, to_json

from studymirror.llm import (
    bpe,
    jaccard,
    language,
    line_dedup,
    packing,
    page_diff,
    quality,
    token_counts,
    toxicity,
)
from studymirror.llm.tokenizer import resolve_tokenizer_path
from studymirror.sources.tables import get_table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# End-of-document token id, appended to each document in a packed sequence.
END_ID = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read one table from a corpus directory."""
    return spark.read.parquet(get_table_path(data_dir, table))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return page_diff.extract_main_text(read_corpus(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% ``held_out`` from training for evaluation."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", _is_held_out(5, 0)
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.identify_language(docs.drop("lang"), model).drop("text")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    window: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    docs = read_corpus(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_sequences(docs, tokenizer_path, END_ID, window).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    encoded = bpe.encode(read_corpus(spark, data_dir), tokenizer_path).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(btrim(to_json("ids"), lit("[]")), 256),
        }
    )
    decoded = bpe.decode(encoded, tokenizer_path)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents at 85% Jaccard similarity of 4-word shingles."""
    config = jaccard.SimilarityConfig(width=4, min_percent=85)
    return jaccard.find_similar_groups(read_corpus(spark, data_dir), config)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the ``held_out`` 25% from training."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", _is_held_out(4, 2))
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out(4, 2))
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, labels)
    ).drop("text")


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's token count and how many of its code points fit in ``limit`` tokens."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    counted = token_counts.count_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return token_counts.fit_token_budget(counted, limit).select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "fitting_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against language profiles fitted on the same corpus."""
    docs = read_corpus(spark, data_dir)
    profiles = quality.fit_language_profiles(docs)
    return quality.evaluate_quality(docs.select("doc_id", "text"), profiles).drop(
        "text"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that share 80% of their words with an earlier line."""
    return line_dedup.remove_duplicate_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag documents whose id hashes to the given fold. Null ids are never held out."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold).alias("held_out")
