"""Remove near-duplicate lines across a corpus using an exact set-similarity join.

Each line is treated as a set of unnormalized words. With words sorted by ascending frequency, two
similar lines must share a word in their prefixes, so only prefix words are used as join keys (Xiao,
Wang, Lin and Yu, 2008). Candidate pairs that pass the length, position and bitmap filters are
verified by set intersection. Words are compared by their 64-bit hashes.

Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    first,
    inline,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from studymirror.functions.columns import let
from studymirror.llm.batches import column
from studymirror.operators.skew import with_shuffle_hint
from studymirror.runtime import (
    session_settings,
    repartition_small_input,
    known_input_bytes,
)
from studymirror.sources.scratch import materialize, workspace

INLINE_WHITESPACE = "\t\v\f\r"
# Words are counted in 2**CELL_BITS hash buckets to bound the lookup table that every task needs.
CELL_BITS = 18
# Target input size per word-count task, since each task emits a row for every bucket.
COUNTING_BYTES = 128 * 1024 * 1024
# A word's rank packs its frequency level above this many low bits of its hash.
HASH_BITS = 58
# Lines with at least this many distinct words saturate a 64-bit bitmap, making it a poor filter.
LONG_LINE = 72
# Number of early lines per prefix word to compare against in the first verification pass.
WITNESSES = 2
# Lines with the same word-set hash, size and bitmaps are treated as exact duplicates.
SIGNATURE_COLUMNS = ["digest", "size", "bits", "upper_bits"]
# A line is identified by its document key (id and text hash) and its line number.
POSITION_COLUMNS = ["id", "ticket", "number"]
# Parquet would otherwise try dictionary encoding on every hash column, only to fall back to plain.
PLAIN_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}


def remove_duplicate_lines(
    docs: DataFrame, min_percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove duplicate lines from the ``text`` column and add ``n_lines_removed``.

    A line is a duplicate if its Jaccard similarity to any earlier line, including removed ones, is
    at least ``min_percent``. Lines are split on line feeds and ordered by id, then line number.
    Blank lines are always kept, and null texts and texts without duplicates are unchanged.
    Null ids sort first, and texts that share an id are ordered by hash. Rows with the same id and
    text count as one document and all receive the same result.
    """
    input_cols = [name for name in docs.columns if name.lower() != "n_lines_removed"]
    rows = docs.select(
        *_document_key(doc_id, text), struct(*map(column, input_cols)).alias("row")
    )
    duplicates = _find_duplicate_lines(docs, min_percent, doc_id, text)
    original_text = col("row")[text]
    removed_numbers = col("numbers")

    def join_retained_lines(lines: Column) -> Column:
        retained_numbers = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_numbers
        )
        return array_join(
            transform(retained_numbers, lambda number: lines[number]), "\n"
        )

    deduplicated_text = let(split(original_text, "\n"), join_retained_lines)
    output_cols = {name: col("row")[name] for name in input_cols}
    output_cols[text] = when(removed_numbers.isNull(), original_text).otherwise(
        deduplicated_text
    )
    output_cols["n_lines_removed"] = coalesce(array_size(removed_numbers), lit(0)).cast(
        "long"
    )
    joined = _join_by_document(rows, duplicates, "left")
    return joined.select(*(value.alias(name) for name, value in output_cols.items()))


def _find_duplicate_lines(
    docs: DataFrame, min_percent: int, doc_id: str, text: str
) -> DataFrame:
    """Return a materialized table of duplicate line ``numbers`` for each affected document."""
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    spark = docs.sparkSession
    texts = docs.select(*_document_key(doc_id, text), column(text).alias("text"))
    # Counting is twice as fast when all buckets fit in Spark's first-level hash map. The vectorized
    # (columnar) map has the smallest CPU cache footprint.
    agg_settings = {
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(max(CELL_BITS, 16)),
        "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    }
    with session_settings(spark, PLAIN_PARQUET_OPTIONS), workspace(spark) as keep:
        with session_settings(spark, agg_settings):
            lines = keep(
                _compute_signatures(repartition_small_input(texts), min_percent)
            ).filter("size > 0")
        digests = keep(_find_candidate_digests(lines, min_percent))
        candidate_lines = keep(
            lines.drop("prefix").join(_with_hash_join_hint(digests), "digest")
        )
        first_occurrences = keep(_keep_first_occurrences(candidate_lines))
        candidates = first_occurrences.filter(F.size("entries") > 0)
        matches = _find_near_duplicates(
            candidates, keep(_build_word_sets(candidates, texts)), min_percent, keep
        )
        retained = first_occurrences.join(with_shuffle_hint(matches), "line", "anti")
        return materialize(_collect_removed_line_numbers(candidate_lines, retained))


def _document_key(doc_id: str, text: str) -> tuple[Column, Column]:
    return column(doc_id).alias("id"), xxhash64(column(text)).alias("ticket")


def _with_hash_join_hint(build_side: DataFrame) -> DataFrame:
    """Hint a hash join for a side with one small row per key, to avoid sorting the larger side."""
    return build_side.hint("shuffle_hash")


def _join_by_document(rows: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    join_condition = expr("rows.ticket = notes.ticket AND rows.id <=> notes.id")
    return rows.alias("rows").join(
        _with_hash_join_hint(annotations.alias("notes")), join_condition, how
    )


def _normalize_whitespace(text: Column) -> Column:
    """Replace inline whitespace with spaces, since splitting on one character is much faster."""
    pattern = f"[{INLINE_WHITESPACE}]"
    return when(text.rlike(pattern), regexp_replace(text, pattern, " ")).otherwise(text)


def _word_set(line: Column) -> Column:
    """Return the distinct hashes of a line's words."""
    hashes = transform(
        split(_normalize_whitespace(line), " "), lambda word: xxhash64(word)
    )
    return array_except(hashes, array(xxhash64(lit(""))))


def _hash_bucket(word_hash: Column) -> Column:
    return shiftrightunsigned(word_hash, 64 - CELL_BITS)


def _frequency_levels(texts: DataFrame) -> Column:
    """Build a lookup array that encodes the log-scaled word frequency of each hash bucket.

    XORing a word's hash with its bucket's mask gives its rank: the level replaces the top bits.
    """
    spark = texts.sparkSession
    if input_bytes := known_input_bytes(texts):
        texts = texts.coalesce(
            max(input_bytes // COUNTING_BYTES, spark.sparkContext.defaultParallelism)
        )
    # Any word ordering gives the same result, so splitting on spaces alone is accurate enough.
    words = texts.select(explode(split("text", " ")).alias("word"))
    counts = words.groupBy(
        _hash_bucket(xxhash64("word")).cast("int").alias("cell")
    ).count()
    # Add the empty buckets after aggregating; an earlier union would copy a row for every word.
    buckets = counts.union(
        spark.range(1 << CELL_BITS, numPartitions=1).select("id", lit(1))
    )
    level = least(log(1.5, F.sum("count")).cast("int"), lit(63))
    entries = buckets.groupBy("cell").agg((col("cell") * 64 + level).alias("entry"))

    def to_xor_mask(entry: Column) -> Column:
        top_bits = shiftright(
            shiftleft(shiftright(entry, 6), 64 - CELL_BITS), HASH_BITS
        )
        return shiftleft(top_bits.bitwiseXOR(entry % 64 - 32), HASH_BITS)

    return entries.agg(
        transform(sort_array(collect_list("entry")), to_xor_mask)
    ).scalar()


def _compute_signatures(texts: DataFrame, min_percent: int) -> DataFrame:
    """Compute each line's position, signature and ``prefix`` (the ranks of its rarest words).

    Each word toggles one bit of a 128-bit bitmap. ``bits`` is the XOR of the two halves, which is
    enough for short lines. Long lines also store the upper half as ``upper_bits``.
    """

    def compute_rank(word_hash: Column) -> Column:
        # Spark sorts an array much faster when its elements are non-nullable.
        return word_hash.bitwiseXOR(
            coalesce(col("levels")[_hash_bucket(word_hash)], lit(0))
        )

    def build_bitmap(bit_expr: str) -> Column:
        mask_expr = f"shiftleft({bit_expr}, int(word & 63L))"
        return expr(f"aggregate(words, 0L, (bits, word) -> bits ^ {mask_expr})")

    lines = texts.select(
        "*", posexplode(split("text", "\n")).alias("number", "content")
    )
    # Spark only generates code for the set operation if it is outside a higher-order function.
    sets = lines.select(*POSITION_COLUMNS, _word_set(col("content")).alias("words"))
    size = F.size("words")
    upper_bits = build_bitmap("shiftrightunsigned(word, 63)")
    with_bitmaps = sets.select(
        "*",
        size.alias("size"),
        build_bitmap("1L").alias("bits"),
        when(size >= LONG_LINE, upper_bits).otherwise(0).alias("upper_bits"),
    )
    # Use a separate projection so the levels array is indexed without being copied into every row.
    ranked = with_bitmaps.withColumn("levels", _frequency_levels(texts)).select(
        *POSITION_COLUMNS,
        *SIGNATURE_COLUMNS[1:],
        sort_array(transform("words", compute_rank)).alias("ranks"),
    )
    prefix_length = (col("size") * (100.0 - min_percent) / 100).cast("int") + 1
    return ranked.select(
        *POSITION_COLUMNS,
        xxhash64("ranks").alias("digest"),
        *SIGNATURE_COLUMNS[1:],
        F.slice("ranks", 1, prefix_length).alias("prefix"),
    )


def _meets_threshold(overlap: Column, total_size: Column, min_percent: int) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return overlap * float(100 + min_percent) >= total_size * float(min_percent)


def _is_candidate_pair(min_percent: int) -> Column:
    """Build the join condition for entries ``a`` and ``b``, assuming they share no earlier word."""

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(f"a.{name}"), col(f"b.{name}")

    (size_a, size_b), (position_a, position_b) = get_column_pair(
        "size"
    ), get_column_pair("position")
    folded_xor, upper_xor = (
        a.bitwiseXOR(b)
        for a, b in (get_column_pair("bits"), get_column_pair("upper_bits"))
    )
    hamming_distance = bit_count(upper_xor) + bit_count(
        folded_xor.bitwiseXOR(upper_xor)
    )
    total_size = size_a.cast("double") + size_b
    min_size = least(size_a, size_b)
    return (
        (col("a.rank") == col("b.rank"))
        & _meets_threshold(
            (total_size - bit_count(folded_xor)) * 0.5, total_size, min_percent
        )
        & _meets_threshold(min_size, total_size, min_percent)
        & _meets_threshold(
            least(size_a - position_a, size_b - position_b), total_size, min_percent
        )
        & (
            (min_size < LONG_LINE)
            | _meets_threshold(
                (total_size - hamming_distance) * 0.5, total_size, min_percent
            )
        )
    )


def _find_candidate_digests(lines: DataFrame, min_percent: int) -> DataFrame:
    """Find digests of lines that have an exact duplicate or prefix ``entries`` in a candidate pair.

    This is the largest join. A semi-join stops at each entry's first match and emits no pairs.
    """
    distinct_lines = lines.select(*SIGNATURE_COLUMNS, "prefix").distinct()
    entries = distinct_lines.select(
        *SIGNATURE_COLUMNS, posexplode("prefix").alias("position", "rank")
    )
    join_condition = _is_candidate_pair(min_percent) & (
        col("a.digest") != col("b.digest")
    )
    matched_entries = entries.alias("a").join(
        with_shuffle_hint(entries.alias("b")), join_condition, "semi"
    )
    duplicate_digests = (
        lines.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return (
        matched_entries.select("digest", struct("position", "rank").alias("entry"))
        .unionByName(duplicate_digests, allowMissingColumns=True)
        .groupBy("digest")
        .agg(collect_list("entry").alias("entries"))
    )


def _keep_first_occurrences(candidate_lines: DataFrame) -> DataFrame:
    """Keep the first line per signature and assign ``line`` ids that increase in corpus order."""
    first_occurrences = candidate_lines.groupBy(SIGNATURE_COLUMNS).agg(
        F.min(struct(*POSITION_COLUMNS)).alias("place"),
        first("entries").alias("entries"),
    )
    ordered = first_occurrences.select(
        "place.*", *SIGNATURE_COLUMNS[1:], "entries"
    ).orderBy(POSITION_COLUMNS)
    return ordered.withColumn("line", monotonically_increasing_id())


def _build_word_sets(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Build the ``words`` set for each candidate line, splitting each text only once."""
    line_refs = collect_list(struct("line", "number")).alias("wanted")

    def extract_lines(lines: Column) -> Column:
        return transform("wanted", lambda ref: struct(ref.line, lines[ref.number]))

    joined = _join_by_document(
        texts, candidates.groupBy("ticket", "id").agg(line_refs), "inner"
    )
    contents = joined.select(inline(let(split("text", "\n"), extract_lines))).toDF(
        "line", "content"
    )
    return contents.select("line", _word_set(col("content")).alias("words"))


def _find_near_duplicates(
    candidates: DataFrame,
    sets: DataFrame,
    min_percent: int,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the candidate lines that are similar to an earlier candidate.

    One match is enough to remove a line. A first pass against a few representatives resolves most
    of a large cluster, so only the unmatched lines are compared with all of their candidates.
    """
    entries = candidates.select("line", *SIGNATURE_COLUMNS[1:], inline("entries"))
    join_condition = _is_candidate_pair(min_percent) & (col("b.line") < col("a.line"))

    def find_matches(left: DataFrame, right: DataFrame) -> DataFrame:
        pairs = left.alias("a").join(
            with_shuffle_hint(right.alias("b")), join_condition
        )
        pairs = pairs.select("a.line", col("b.line").alias("partner")).distinct()
        pairs = pairs.join(with_shuffle_hint(sets.toDF("partner", "others")), "partner")
        overlap = F.size(array_intersect("words", "others"))
        is_similar = _meets_threshold(
            overlap, F.size("words") + F.size("others"), min_percent
        )
        return (
            pairs.join(with_shuffle_hint(sets), "line")
            .filter(is_similar)
            .select("line")
            .distinct()
        )

    buckets = entries.groupBy("rank", pmod(F.hash("bits"), lit(WITNESSES)))
    agg_exprs = [
        min_by(name, "line").alias(name)
        for name in (*SIGNATURE_COLUMNS[1:], "position")
    ]
    representatives = buckets.agg(F.min("line").alias("line"), *agg_exprs)
    initial_matches = keep(find_matches(entries, representatives))
    return initial_matches.union(
        find_matches(
            entries.join(with_shuffle_hint(initial_matches), "line", "anti"), entries
        )
    )


def _collect_removed_line_numbers(lines: DataFrame, retained: DataFrame) -> DataFrame:
    """Collect the ``numbers`` of the ``lines`` not in ``retained``, for each affected document."""
    retained_numbers = retained.select("id", "ticket", col("number").alias("spared"))
    combined = lines.select(POSITION_COLUMNS).unionByName(
        retained_numbers, allowMissingColumns=True
    )
    removed_numbers = array_except(collect_set("number"), collect_set("spared")).alias(
        "numbers"
    )
    return (
        combined.groupBy("ticket", "id")
        .agg(removed_numbers)
        .filter(F.size("numbers") > 0)
    )
