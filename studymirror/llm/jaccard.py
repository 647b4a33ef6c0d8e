"""Exact Jaccard similarity join of documents on word shingles, using size-banded tiles.

Similar sets have similar sizes (length filter) and share one of their rarest shingles (prefix
filter). A *block* contains the sets in one size band that share such a shingle, and blocks are split
into tiles of bounded size. Within a tile, a bitmap filter prunes pairs: each shingle toggles one bit
of its set's bitmap, so the Hamming distance between two bitmaps gives an upper bound on the overlap.
The remaining candidates are verified by intersecting their sorted arrays of 64-bit shingle hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from studymirror.llm.batches import (
    with_arrow_columns,
    column,
    group_batches_by_key,
    sum_count_vectors,
    text_of,
    values,
)
from studymirror.llm.words import (
    prefix_sums,
    mix_hashes,
    shingle_hashes,
    sorted_distinct,
    split_words,
)
from studymirror.operators.graphs import EDGES_PER_CHUNK, connected_components
from studymirror.operators.skew import with_shuffle_hint
from studymirror.runtime import repartition_small_input
from studymirror.sources.arrow import to_batches
from studymirror.sources.scratch import materialize, workspace

# Number of hash buckets for shingle counts, which distinguish rare shingles from boilerplate.
COUNT_CELLS = 1 << 18
# Minimum bitmap bits per shingle. Widths are powers of two so that bitmaps can be XOR-folded.
BITS_PER_SHINGLE = 3
LENGTH_BITS = 5
PAIR_SCHEMA = pa.schema([("left", pa.int64()), ("right", pa.int64())])


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by the Jaccard similarity of their ``width``-word shingles.

    Texts match if their similarity is at least ``min_percent`` percent. Words are split on ASCII
    whitespace, and A-Z is lowercased. A text shorter than ``width`` words forms a single shingle. A
    text that is null or has no words has no shingles and never matches. ``tile_size`` is the
    approximate number of sets per tile side and does not affect results.
    """

    width: int = 5
    min_percent: int = 80
    tile_size: int = 256

    def __post_init__(self) -> None:
        if not 50 <= self.min_percent <= 100 or self.width < 1:
            raise ValueError(
                "min_percent must lie between 50 and 100, and width be positive"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes, with byte length in the high bits."""
        words = split_words(pc.ascii_lower(texts))
        offsets = prefix_sums(
            pc.binary_length(words.vocabulary).to_numpy()[words.codes]
        )
        for hashes, (start, end) in zip(
            shingle_hashes(words, self.width), pairwise(words.offsets)
        ):
            lengths = (
                offsets[end + 1 - len(hashes) : end + 1]
                - offsets[start : start + len(hashes)]
            )
            capped_lengths = np.minimum(lengths, (1 << LENGTH_BITS) - 1).view(np.uint64)
            yield sorted_distinct(
                capped_lengths << (64 - LENGTH_BITS) | hashes >> LENGTH_BITS
            )


def find_similar_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the minimum id in its component).

    Rows with null ids are matched too, but ``component_id`` is null only if the connected
    component has no other id.
    """
    clusters = _cluster_documents(docs, config, doc_id, text).select(
        "document.id", "size", "leader.id"
    )
    return clusters.toDF(doc_id, "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each cluster, preserving all columns.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is
    kept.
    """
    duplicates = (
        _cluster_documents(docs, config, doc_id, text)
        .filter("document != leader")
        .select("document")
    )
    keyed_docs = docs.select(
        _document_key(doc_id, text), struct(*map(column, docs.columns)).alias("row")
    )
    distinct_docs = keyed_docs.dropDuplicates(["document"])
    return distinct_docs.join(with_shuffle_hint(duplicates), "document", "anti").select(
        "row.*"
    )


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs, without enumerating pairs of documents with identical shingle sets.

    Returns the matches between distinct sets (``left_id``, ``right_id``, ``jaccard``), each set
    identified by its minimum document id, and a mapping from each row's id to its ``set_id``.
    """
    with workspace(docs.sparkSession) as keep:
        join = _TileJoin(docs, config, doc_id, text, keep)
        matches = join.verify(
            join.candidates(join.members.withColumn("root", col("node")))
        )
        for side in ("left", "right"):
            ids = join.sets.select("node", "document.id").toDF(side, f"{side}_id")
            matches = matches.join(with_shuffle_hint(ids), side)
        ordered_ids = least("left_id", "right_id"), greatest("left_id", "right_id")
        matches = matches.select(*ordered_ids, "jaccard").toDF(
            "left_id", "right_id", "jaccard"
        )
        members = join.rows_led_by(join.sets.withColumnRenamed("document", "leader"))
        members = members.select("document.id", "leader.id").toDF(doc_id, "set_id")
        return materialize(matches), materialize(members)


def compute_overlap_bounds(
    sizes: np.ndarray, bitmaps: list[bytes], rows: slice, columns: slice
) -> np.ndarray:
    """Return an upper bound on the overlap of each set in ``rows`` with each set in ``columns``."""
    n_words = min(map(len, bitmaps)) // 8
    segments = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, n_words) for bitmap in bitmaps
    )
    folded = np.array([np.bitwise_xor.reduce(parts) for parts in segments])
    distances = [
        np.bitwise_count(row ^ folded[columns]).sum(axis=1, dtype=int)
        for row in folded[rows]
    ]
    left_sizes = sizes[rows, None]
    right_sizes = sizes[columns]
    return np.minimum(
        (left_sizes + right_sizes - distances) // 2, np.minimum(left_sizes, right_sizes)
    )


def _document_key(doc_id: str, text: str) -> Column:
    """Build a composite key that identifies a document and sorts null ids last."""
    id_col = column(doc_id)
    text_hash = xxhash64(column(text)).alias("ticket")
    return struct(
        id_col.isNull().alias("unnamed"), id_col.alias("id"), text_hash
    ).alias("document")


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    """Return each row's ``document``, ``size`` and ``leader`` (its cluster's minimum document key).

    A large cluster of near-duplicates has far more edges than are needed to connect it. The first
    pass verifies only a spanning forest of some tiles. The second checks every candidate pair that
    is still unconnected, so no edge between clusters is missed.
    """
    with workspace(docs.sparkSession) as keep:
        join = _TileJoin(docs, config, doc_id, text, keep)
        roots = join.connect(join.verify(join.likely_candidates()))
        new_edges = keep(
            join.verify(join.candidates(keep(_with_root(join.members, roots))))
        )
        if not new_edges.isEmpty():
            roots = join.connect(new_edges.select("left", "right").union(roots))
        sets = keep(_with_root(join.sets.select("node", "digest", "document"), roots))
        representatives = keep(
            sets.groupBy("root").agg(F.min("document").alias("leader"))
        )
        return materialize(
            join.rows_led_by(sets.join(with_shuffle_hint(representatives), "root"))
        )


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(with_shuffle_hint(roots), "node", "left")
    return joined.withColumn("root", coalesce("root", "node"))


class _TileJoin:
    """Intermediate tables of a similarity join, materialized so Spark can split skewed join keys.

    ``rows`` holds each input row's signature, ``sets`` holds each distinct set's signature keyed by
    ``node`` id, and ``members`` lists the nodes of each ``block`` with more than one node. ``keep``
    materializes a DataFrame in the scratch workspace.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: SimilarityConfig,
        doc_id: str,
        text: str,
        keep: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.similarity, self.keep = config, keep
        self.texts = docs.select(
            _document_key(doc_id, text), text_of(text).alias("text")
        )
        self.rows = keep(
            _compute_signatures(repartition_small_input(self.texts), config)
        )
        signature_aggs = (
            first(name).alias(name) for name in ("size", "bitmap", "blocks")
        )
        sets = self.rows.filter("size > 0").groupBy("digest")
        sets = sets.agg(F.min("document").alias("document"), *signature_aggs)
        self.sets = keep(sets.withColumn("node", monotonically_increasing_id()))
        self.members = keep(self._members())

    def likely_candidates(self) -> DataFrame:
        """Return a spanning forest of the most likely matches in each chunk of each block."""
        chunk = self._chunk(col("population"))
        tiled = self.members.withColumns(
            {"chunk": chunk, "tile": xxhash64("block", chunk)}
        )
        return self._compare(
            tiled.withColumn("diagonal", lit(True)), _build_spanning_forest
        )

    def candidates(self, members: DataFrame) -> DataFrame:
        """Return all pairs within a block that have different roots and pass the bitmap filter.

        A block's largest component gets its own chunks, which are never compared with each other.
        """
        component_sizes = members.groupBy("block", "root").count()
        largest = F.max(struct("count", "root")).alias("largest")
        blocks = component_sizes.groupBy("block").agg(
            largest, count("*").alias("groups")
        )
        members = members.join(
            with_shuffle_hint(self.keep(blocks.filter("groups > 1"))), "block"
        )

        in_largest = col("root") == col("largest.root")
        n_largest = col("largest.count")
        n_other = col("population") - n_largest
        n_other_chunks = self._chunks(n_other)
        largest_component_chunk = n_other_chunks + self._chunk(n_largest)
        chunk = when(in_largest, largest_component_chunk).otherwise(
            self._chunk(n_other)
        )
        n_partners = n_other_chunks + when(in_largest, 0).otherwise(
            self._chunks(n_largest)
        )
        partner = explode(sequence(lit(0), n_partners - 1))
        tiled = members.select("*", chunk.alias("chunk"), partner.alias("partner"))
        tile = xxhash64(
            "block", least("chunk", "partner"), greatest("chunk", "partner")
        )
        tiled = tiled.withColumns(
            {"tile": tile, "diagonal": col("chunk") == col("partner")}
        )
        return self._compare(tiled, _select_unconnected_pairs, "root")

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return matching pairs with their exact ``jaccard``, re-shingling only candidate texts."""
        config, pairs = self.similarity, self.keep(pairs)

        def encode_shingles(texts: pa.Array) -> tuple:
            return ([shingles.tobytes() for shingles in config.shingle_sets(texts)],)

        def compute_overlaps(left_sets: pa.Array, right_sets: pa.Array) -> tuple:
            return tuple(
                zip(*map(_overlap_and_union, values(left_sets), values(right_sets)))
            )

        nodes = pairs.select(explode(array("left", "right")).alias("node")).distinct()
        doc_keys = self.sets.select("node", "document").join(
            with_shuffle_hint(nodes), "node"
        )
        docs = self.texts.join(with_shuffle_hint(doc_keys), "document").dropDuplicates(
            ["document"]
        )
        shingled = with_arrow_columns(
            docs, encode_shingles, "shingles binary", col("text")
        )
        shingled = self.keep(shingled.select("node", "shingles"))
        for side in ("left", "right"):
            pairs = pairs.join(
                with_shuffle_hint(shingled.toDF(side, f"{side}_set")), side
            )
        set_cols = col("left_set"), col("right_set")
        overlaps = with_arrow_columns(
            pairs, compute_overlaps, "overlap long, total long", *set_cols
        )
        matches = overlaps.filter(
            100 * col("overlap") >= config.min_percent * col("total")
        )
        return matches.select(
            "left", "right", (col("overlap") / col("total")).alias("jaccard")
        )

    def connect(self, edges: DataFrame) -> DataFrame:
        """Return the connected component ``root`` of each non-root ``node`` in ``edges``."""
        edges = self.keep(edges.select("left", "right"))
        # Connected components converges in fewer passes when each task processes more edges.
        n_partitions = max(math.ceil(edges.count() / EDGES_PER_CHUNK), 1)
        return connected_components(edges.coalesce(n_partitions))

    def rows_led_by(self, representatives: DataFrame) -> DataFrame:
        """Join each row to its set's representative (``leader``), or itself if it has no shingles."""
        rows = self.rows.select("document", "size", "digest")
        joined = rows.join(
            with_shuffle_hint(representatives.select("digest", "leader")),
            "digest",
            "left",
        )
        return joined.select(
            "document", "size", coalesce("leader", "document").alias("leader")
        )

    def _members(self) -> DataFrame:
        """Return block memberships, deduplicating blocks with identical members.

        Near-duplicates share many blocks, which would otherwise repeat the same comparisons.
        """
        memberships = self.sets.select("node", explode("blocks").alias("block"))
        blocks = (
            memberships.groupBy("block")
            .agg(count("*").alias("population"), bit_xor(xxhash64("node")).alias("who"))
            .filter("population > 1")
            .groupBy("population", "who")
            .agg(F.min("block").alias("block"))
        )
        return memberships.join(
            with_shuffle_hint(self.keep(blocks.drop("who"))), "block"
        )

    def _chunks(self, n_members: Column) -> Column:
        return ceil(n_members / self.similarity.tile_size)

    def _chunk(self, n_members: Column) -> Column:
        return pmod(xxhash64("block", "node"), self._chunks(n_members))

    def _compare(
        self, tiled: DataFrame, select_pairs: Callable, *extra_columns: str
    ) -> DataFrame:
        """Compute similarity upper bounds per tile and pick candidates with ``select_pairs``."""
        min_percent = self.similarity.min_percent

        def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for group in group_batches_by_key(batches, "tile"):
                yield from _generate_tile_pairs(
                    pa.concat_batches(list(group)), min_percent, select_pairs
                )

        return (
            tiled.select("tile", "diagonal", "chunk", "node", *extra_columns)
            .join(with_shuffle_hint(self.sets.select("node", "size", "bitmap")), "node")
            .repartition("tile")
            .sortWithinPartitions("tile", "chunk", "node")
            .mapInArrow(
                lambda batches: to_batches(generate_pairs(batches), PAIR_SCHEMA),
                "left long, right long",
            )
            .distinct()
        )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the ``size``, ``digest``, ``bitmap`` and ``blocks`` of each document's shingle set."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        counts = np.zeros(COUNT_CELLS, np.int64)
        for batch in batches:
            for shingles in config.shingle_sets(batch["text"]):
                counts[shingles % COUNT_CELLS] += 1
        return {"shingles": counts}

    counts = sum_count_vectors(texts.select("text"), count_shingles).get(
        "shingles", np.zeros(COUNT_CELLS)
    )
    # When counts differ only by noise, the longer shingle is more likely to be the rarer one.
    bonus_per_byte = np.sqrt(np.median(counts) + 1) / 4

    def build_signature(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        width = 1 << max(BITS_PER_SHINGLE * size - 1, 63).bit_length()
        bit_flips = np.bincount(
            (shingles >> 24).view(np.int64) & (width - 1), minlength=width
        )
        min_overlap = -(-size * config.min_percent // 100)
        length_bonus = bonus_per_byte * (shingles >> (64 - LENGTH_BITS))
        rarity_order = np.argsort(
            counts[shingles % COUNT_CELLS] - length_bonus, kind="stable"
        )
        prefix_indices = rarity_order[: size - min_overlap + 1]
        # Sizes are banded by bit length. A pair is compared in the band of its smaller set.
        bands = np.arange(
            min_overlap.bit_length(), size.bit_length() + 1, dtype=np.uint64
        )
        blocks = (
            (shingles[prefix_indices, None] + mix_hashes(bands)).ravel().view(np.int64)
        )
        return (
            size,
            xxhash.xxh3_128_digest(shingles),
            np.packbits(bit_flips & 1).tobytes(),
            blocks,
        )

    def build_batch_signatures(batch: pa.Array) -> tuple:
        return tuple(zip(*map(build_signature, config.shingle_sets(batch))))

    schema = "size long, digest binary, bitmap binary, blocks array<long>"
    return with_arrow_columns(texts, build_batch_signatures, schema, col("text")).drop(
        "text"
    )


def _generate_tile_pairs(
    tile: pa.RecordBatch, min_percent: int, select_pairs: Callable
) -> Iterator[tuple]:
    """Yield candidate pairs within one chunk for a diagonal tile, or across two chunks otherwise."""
    nodes, sizes, chunks = (tile[name].to_numpy() for name in ("node", "size", "chunk"))
    rows = columns = slice(None)
    if not tile["diagonal"][0].as_py():
        split = np.searchsorted(chunks, chunks[0], side="right")
        rows, columns = slice(split), slice(split, None)
    overlap = compute_overlap_bounds(sizes, values(tile["bitmap"]), rows, columns)
    union = sizes[rows, None] + sizes[columns] - overlap
    is_candidate = (100 * overlap >= min_percent * union) & (
        nodes[rows, None] != nodes[columns]
    )
    if is_candidate.any():
        left, right = select_pairs(
            np.where(is_candidate, overlap / union, 0), tile[rows], tile[columns]
        )
        left = nodes[rows][left]
        right = nodes[columns][right]
        yield from set(
            zip(np.minimum(left, right).tolist(), np.maximum(left, right).tolist())
        )


def _select_unconnected_pairs(
    bounds: np.ndarray, rows: pa.RecordBatch, columns: pa.RecordBatch
) -> tuple:
    return np.nonzero(
        bounds * (rows["root"].to_numpy()[:, None] != columns["root"].to_numpy())
    )


def _build_spanning_forest(bounds: np.ndarray, *_: pa.RecordBatch) -> tuple:
    """Build a maximum spanning forest (Prim's algorithm), as high bounds are likelier to match."""
    best_bound = np.zeros(len(bounds))
    parent = np.full(len(bounds), -1)
    for _step in bounds:
        node = best_bound.argmax()
        best_bound[node] = -1
        improved = (best_bound >= 0) & (bounds[node] > best_bound)
        best_bound[improved], parent[improved] = bounds[node, improved], node
    children = np.flatnonzero(parent >= 0)
    return children, parent[children]


def _overlap_and_union(left: bytes, right: bytes) -> tuple[int, int]:
    a = np.frombuffer(left, np.uint64)
    b = np.frombuffer(right, np.uint64)
    overlap = np.count_nonzero(b.take(np.searchsorted(b, a), mode="clip") == a)
    return overlap, len(a) + len(b) - overlap
