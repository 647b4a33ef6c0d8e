"""BPE encoding with a lookup table of distinct words, and decoding with a vocabulary join.

A corpus has far fewer distinct words than word occurrences, so BPE runs once per distinct word and
the token ids are joined back. For that join, documents are hash-partitioned into blocks. Each block
looks up its distinct words once, tracks them by slot (their index in the block's vocabulary), and
expands the token ids to every occurrence. This avoids skew: even the most frequent word contributes
at most one row per block to a shuffle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from studymirror.errors import VerificationError
from studymirror.llm.batches import (
    with_arrow_columns,
    column,
    release_memory,
    slice_bounds,
    text_of,
    values,
)
from studymirror.llm.tokenizer import TOKEN_IDS_TYPE, WordTokenizer, pretokenize
from studymirror.llm.words import Words, get_bytes_and_offsets
from studymirror.operators.skew import with_shuffle_hint
from studymirror.runtime import PREFERRED_SETTINGS, session_settings
from studymirror.sources.scratch import materialize, workspace

# Target text size per block. A task holds one block in memory, using about six times this size.
BLOCK_BYTES = 24 * 1024 * 1024
PACKED_SLICE_BYTES = 1024 * 1024
# Per-row overhead far exceeds the cost of a broadcast join probe, so each row joins this many ids.
IDS_PER_ROW = 16


def build_word_table(words_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Build a lookup table from each distinct ``word`` to its token ``ids``."""
    tokenizer = WordTokenizer(tokenizer_file)
    distinct_df = words_df.select("word").distinct()
    return with_arrow_columns(
        distinct_df,
        lambda words: [tokenizer.encode(words)],
        "ids array<int>",
        col("word"),
    )


def encode(
    df: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's id and token ``ids``, matching the tokenizer's output with no tokens added.

    Null or empty text produces no ids. A special token's string in the text encodes to that token.
    """
    texts_df = df.select(
        column(id_column).alias("id"), text_of(text_column).alias("text")
    )
    blocks, n_blocks = _group_into_blocks(texts_df, block_bytes)
    spark = df.sparkSession
    with workspace(spark) as checkpoint, session_settings(spark, PREFERRED_SETTINGS):
        words_df = checkpoint(
            blocks.applyInArrow(_list_words, "block int, slot int, word string")
        )
        lookup_df = checkpoint(build_word_table(words_df, tokenizer_file))
        ids_by_block = checkpoint(
            words_df.join(with_shuffle_hint(lookup_df), "word").drop("word")
        ).groupBy("block")
        packed_ids_df = materialize(
            ids_by_block.applyInArrow(_pack_token_ids, "block int, parcel binary")
        )
    schema = texts_df.select("id", lit(None).cast("array<int>").alias("ids")).schema
    cogrouped = blocks.cogroup(
        packed_ids_df.repartitionById(n_blocks, "block").groupBy("block")
    )
    return cogrouped.applyInArrow(_assemble_document_tokens, schema).toDF(
        id_column, "ids"
    )


def build_piece_table(spark: SparkSession, tokenizer_file: str) -> DataFrame:
    """Build a lookup table from ``token`` id to ``piece`` bytes for a byte-level tokenizer."""
    tokenizer = WordTokenizer(tokenizer_file)
    tokenizer.require_plain_bytes()
    pieces = tokenizer.pieces()
    columns = {
        "token": pa.array(pieces.keys(), pa.int32()),
        "piece": pa.array(pieces.values()),
    }
    return materialize(spark.createDataFrame(pa.table(columns)).coalesce(1))


def decode(df: DataFrame, tokenizer_file: str, ids_column: str = "ids") -> DataFrame:
    """Replace the token ids in ``ids_column`` with a ``decoded`` text column.

    The ids are broadcast-joined to the piece table, which has one row per vocabulary entry. This
    keeps a document's pieces contiguous and in order, so they are concatenated without a shuffle.
    Unknown and null ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    other_cols = [
        column(name)
        for name in df.columns
        if name != ids_column and name.lower() != "decoded"
    ]
    nested_df = df.select(
        struct(*other_cols, lit("").alias("decoded")), column(ids_column)
    )
    last_index = greatest(array_size("ids") - 1, lit(0))
    start = col("start")
    offsets = range(IDS_PER_ROW)
    chunks_df = (
        nested_df.toDF("row", "ids")
        .withColumn("start", explode(sequence(lit(0), last_index, lit(IDS_PER_ROW))))
        .select(
            when(start == 0, col("row")).alias("opening"),
            *(get("ids", start + offset).alias(f"token{offset}") for offset in offsets),
        )
    )
    vocabulary_df = build_piece_table(df.sparkSession, tokenizer_file)
    for offset in offsets:
        pieces_df = broadcast(vocabulary_df.toDF(f"token{offset}", f"piece{offset}"))
        chunks_df = chunks_df.join(pieces_df, f"token{offset}", "left")
    chunk_bytes = concat(*(coalesce(f"piece{offset}", lit(b"")) for offset in offsets))
    chunks_df = chunks_df.select("opening", chunk_bytes.alias("piece"))
    return chunks_df.mapInArrow(
        _concat_document_pieces, chunks_df.select("opening.*").schema
    )


def _group_into_blocks(
    texts_df: DataFrame, block_bytes: int
) -> tuple[GroupedData, int]:
    """Compress texts for the shuffle and return them grouped by ``block``, with the block count."""
    (total_bytes,) = texts_df.agg(F.sum(octet_length("text") + 64)).first()
    n_blocks = max(math.ceil((total_bytes or 0) / block_bytes), 1)

    def compress(batch: pa.Array) -> tuple:
        compressor = zstandard.ZstdCompressor(level=1)
        return (list(map(compressor.compress, values(batch.cast(pa.large_binary())))),)

    block = pmod(xxhash64("id", "text"), lit(n_blocks)).cast("int").alias("block")
    compressed_df = with_arrow_columns(
        texts_df, compress, "packed binary", col("text")
    ).select(block, "id", "packed")
    return compressed_df.repartitionById(n_blocks, "block").groupBy("block"), n_blocks


def _read_block(
    block: pa.Table,
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return a block's sorted vocabulary and each slice's word slots and text offsets."""
    compressed = block["packed"].combine_chunks()
    slices = [
        pretokenize(
            pa.array(
                map(zstandard.decompress, values(compressed[row_range])),
                pa.large_binary(),
            )
        )
        for row_range in slice_bounds(compressed, PACKED_SLICE_BYTES)
    ]
    merged = pa.concat_arrays(
        [words.vocabulary for words in slices]
    ).dictionary_encode()
    release_memory()
    order = pc.sort_indices(merged.dictionary).to_numpy()
    slots = np.argsort(order).astype(np.int32)[merged.indices.to_numpy()]
    slot_maps = np.split(slots, np.cumsum([len(words.vocabulary) for words in slices]))
    positions = [
        (slot_map[words.codes], words.offsets)
        for slot_map, words in zip(slot_maps, slices)
    ]
    return merged.dictionary.take(order), positions


def _list_words(block: pa.Table) -> pa.Table:
    words = _read_block(block)[0].cast(pa.string())
    release_memory()
    key_columns = pa.repeat(block["block"][0], len(words)), np.arange(
        len(words), dtype=np.int32
    )
    return pa.table([*key_columns, words], names=["block", "slot", "word"])


def _pack_token_ids(answers: pa.Table) -> pa.Table:
    """Serialize a block's ids in slot order to one compressed blob, a third of the rows' size."""
    ids = answers.sort_by("slot").select(["ids"])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, ids.schema, options=options) as writer:
        writer.write_table(ids)
    return pa.table(
        {"block": answers["block"][:1], "parcel": [sink.getvalue().to_pybytes()]}
    )


def _assemble_document_tokens(block: pa.Table, parcels: pa.Table) -> pa.Table:
    vocabulary, positions = _read_block(block)
    release_memory()
    ids = pa.array([], TOKEN_IDS_TYPE)
    if len(vocabulary):
        ids = (
            pa.ipc.open_stream(parcels["parcel"][0].as_buffer())
            .read_all()[0]
            .combine_chunks()
        )
    if len(ids) != len(vocabulary):
        raise VerificationError(
            "The documents have changed since their words were looked up"
        )
    encoded_slices = []
    while positions:
        release_memory()
        encoded_slices.append(Words(vocabulary, *positions.pop(0)).expand(ids))
    return pa.table({"id": block["id"], "ids": pa.chunked_array(encoded_slices)})


def _concat_document_pieces(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate pieces into documents. Each starts at a non-null ``opening`` and may span batches."""

    def build_batch(headers: pa.StructArray, texts: list[bytes]) -> pa.RecordBatch:
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
        rows = pa.RecordBatch.from_struct_array(headers)
        return rows.set_column(rows.num_columns - 1, "decoded", decoded)

    release_memory()
    pending_header, pending_parts = None, []
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["piece"])
        headers = batch["opening"].drop_null()
        starts = offsets[pc.indices_nonzero(batch["opening"].is_valid())].tolist()
        continuation, *texts = (
            data[a:b] for a, b in zip([0, *starts], [*starts, len(data)])
        )
        pending_parts.append(continuation)
        if texts:
            if pending_header is not None:
                headers = pa.concat_arrays([pending_header, headers])
                texts.insert(0, b"".join(pending_parts))
            yield build_batch(headers[:-1], texts[:-1])
            pending_header = headers[-1:]
            pending_parts = texts[-1:]
    if pending_header is not None:
        yield build_batch(pending_header, [b"".join(pending_parts)])
