"""Exact top-k search over a distributed table of document term weights.

Each pass builds an inverted index of its queries and sends it to every task. A task scores its
unused documents against the index one tile at a time, and the per-task results are merged. A query
skips a tile only if an upper bound shows that none of its documents can reach that query's top k.
"""

import io
from collections.abc import Iterator
from itertools import chain, compress, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from studymirror.llm.batches import SLICE_BYTES, release_memory, values
from studymirror.llm.ordering import PARTITION_SHIFT
from studymirror.llm.words import prefix_sums

QUERIES_PER_GROUP = 128
QUERIES_PER_ROW = 32
REQUEST_BYTES_PER_ROW = 256 * 1024
DOCUMENTS_PER_TILE = 256
# Postings are accumulated in chunks of about this size to bound memory use on long texts.
POSTINGS_PER_STEP = 2**15
# Postings are fetched in fixed-size bundles because locating one costs more than adding it.
POSTINGS_PER_BUNDLE = 4
# A term shared by more than this fraction of query-document pairs is scored by dense matrix product
# if it is among the DENSE_TERMS most frequent query terms. All others use their posting lists.
DENSE_PAIR_THRESHOLD = 0.008
DENSE_TERMS = 4096
DENSE_TERMS_PER_STEP = 32
# Upper bounds are scaled by this factor to cover any floating-point rounding error in a score.
ROUNDING_FACTOR = 1 + 2**-10
MAX_DOCUMENT_NUMBER = 2**32 - 1
# A term's bundle range and dense matrix row are stored together, so one lookup fetches both.
TERM_ENTRY_DTYPE = np.dtype([("start", "u4"), ("span", "u2"), ("row", "u2")])
MAX_QUERIES = POSTINGS_PER_BUNDLE * (2**16 - 1)
# Initial number of documents each task returns per query. More are fetched on demand.
FIRST_TASK_DEPTH = 128
# Each task reads whole index files in order, using small batches to limit memory use.
INDEX_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
    # Vectored reads start threads for every file, and each thread retains an off-heap buffer.
    "parquet.hadoop.vectored.io.enabled": "false",
}


class Queries(NamedTuple):
    """An inverted index that maps each distinct term to the queries containing it.

    ``holders`` stores the concatenated posting lists, one bundle per row. Each term's last bundle
    is padded with ``count``.
    """

    count: int
    terms: np.ndarray
    frequencies: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, queries: list[np.ndarray]) -> "Queries":
        frequencies = np.zeros(
            max(query_terms.max(initial=0) for query_terms in queries) + 1, np.int32
        )
        for query_terms in queries:
            frequencies[query_terms] += 1
        offsets = prefix_sums(_count_bundles(frequencies)) * POSTINGS_PER_BUNDLE
        postings = np.full(offsets[-1], len(queries), np.min_scalar_type(len(queries)))
        for query_id, query_terms in enumerate(queries):
            write_offsets = offsets.take(query_terms)
            postings[write_offsets], offsets[query_terms] = query_id, write_offsets + 1
        terms = np.flatnonzero(frequencies).astype(np.int32)
        bundles = postings.reshape(-1, POSTINGS_PER_BUNDLE)
        return cls(len(queries), terms, frequencies[terms], bundles)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Queries":
        count, *arrays = np.load(io.BytesIO(data)).values()
        return cls(int(count), *arrays)

    def to_bytes(self) -> bytes:
        np.savez(stream := io.BytesIO(), *self)
        return stream.getvalue()


class Tile(NamedTuple):
    """A batch of document numbers and their sparse weights in COO format (row, term, weight)."""

    numbers: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, documents: list[tuple[int, bytes, bytes]]) -> "Tile":
        numbers, terms, weights = zip(*documents)
        return cls(
            np.array(numbers),
            np.repeat(
                np.arange(len(numbers)), [len(term_bytes) // 4 for term_bytes in terms]
            ),
            np.frombuffer(b"".join(terms), "<i4"),
            # Sum in double precision so that duplicate documents score the same in any tile.
            np.frombuffer(b"".join(weights), "<f4").astype(np.float64),
        )


class TopKRanking:
    """Tracks the top ``k`` hits for each query.

    A hit is an int64 with the score in its high bits and the inverted document number in its low
    bits, so ties go to the lowest document number.
    """

    def __init__(self, count: int, k: int) -> None:
        self._depth = k
        self._counts = np.zeros(count, np.int64)
        self._room = k + min(k, DOCUMENTS_PER_TILE)
        self._bids = np.zeros((count, self._room + DOCUMENTS_PER_TILE), np.int64)
        # Per-query score thresholds. A lower score cannot enter the top k.
        self.floors = np.zeros(count, np.float32)

    def offer(
        self, query_ids: np.ndarray, numbers: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add one tile's scores, given with a row per query and a column per document."""
        meets_threshold = scores >= self.floors[query_ids, None]
        flat_indices = np.flatnonzero(meets_threshold)
        counts = meets_threshold.sum(axis=1)
        columns = flat_indices - np.repeat(
            np.arange(len(query_ids)) * len(numbers), counts
        )
        # Positive floats sort like their bit patterns, leaving the low 32 bits for the tie-breaker.
        score_bits = scores.view(np.int32).take(flat_indices).astype(np.int64) << 32
        write_offsets = query_ids * self._bids.shape[1] + self._counts[query_ids]
        self._bids.put(
            _concat_ranges(write_offsets, counts),
            score_bits | (MAX_DOCUMENT_NUMBER - numbers).take(columns),
        )
        self._counts[query_ids] += counts
        for query_id in np.flatnonzero(self._counts > self._room):
            self._trim(query_id)

    def highest(self) -> np.ndarray:
        """Return an unsorted row of top hits per query. Thresholds only rise once a row is full."""
        for query_id in np.flatnonzero(self._counts > self._depth):
            self._trim(query_id)
        return self._bids[:, : self._counts.max()]

    def _trim(self, query_id: int) -> None:
        top_hits = np.partition(
            self._bids[query_id, : self._counts[query_id]], -self._depth
        )[-self._depth :]
        self._bids[query_id, : self._depth], self._counts[query_id] = (
            top_hits,
            self._depth,
        )
        self.floors.view(np.int32)[query_id] = top_hits[0] >> 32


class TileScorer:
    """Scores document tiles against all terms of all queries."""

    def __init__(self, queries: Queries) -> None:
        self._count = queries.count
        self._holders = queries.holders
        starts = prefix_sums(_count_bundles(queries.frequencies))
        frequent_indices = np.argsort(-queries.frequencies)[:DENSE_TERMS]
        self._shares = np.append(queries.frequencies[frequent_indices] / self._count, 0)
        incidence = np.zeros((len(frequent_indices), self._count + 1), np.uint8)
        for row, term_index in zip(incidence, frequent_indices):
            row.put(self._holders[starts[term_index] : starts[term_index + 1]], 1)
        self._has = incidence[:, :-1]

        # The last entry is a sentinel for term ids above the largest query term.
        self._entries = np.zeros(queries.terms.max(initial=0) + 2, TERM_ENTRY_DTYPE)
        self._entries["start"][queries.terms] = starts[:-1]
        self._entries["span"][queries.terms] = np.diff(starts)
        self._entries["row"] = len(frequent_indices)
        self._entries["row"][queries.terms[frequent_indices]] = np.arange(
            len(frequent_indices)
        )

    def scores(
        self, tile: Tile, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of queries that may reach their threshold, with a score row per query."""
        size = len(tile.numbers)
        entries = self._entries.take(tile.terms, mode="clip")
        rows = entries["row"].astype(np.intp)
        is_frequent = (
            np.bincount(rows, minlength=len(self._shares)) * self._shares
            > DENSE_PAIR_THRESHOLD * size
        )
        is_dense = is_frequent.take(rows)
        is_query_term = entries["span"] > 0
        dense = np.flatnonzero(is_dense)
        sparse = np.flatnonzero(is_query_term & ~is_dense)
        sparse_scores = self._sums(
            size, tile.owners[sparse], entries.take(sparse), tile.weights[sparse]
        )

        incidence = self._has[is_frequent[:-1]]
        weights = np.zeros((size, len(incidence)))
        weights[tile.owners[dense], (np.cumsum(is_frequent) - 1)[rows[dense]]] = (
            tile.weights[dense]
        )
        max_weights = weights.max(axis=0).astype(np.float32)
        dense_bounds = np.zeros(self._count)
        for chunk in _iter_slices(len(incidence), DENSE_TERMS_PER_STEP):
            dense_bounds += max_weights[chunk] @ incidence[chunk].astype(np.float32)
        upper_bounds = sparse_scores.max(axis=0) + np.minimum(
            dense_bounds, weights.sum(axis=1).max()
        )
        candidates = np.flatnonzero(upper_bounds * ROUNDING_FACTOR >= thresholds)

        for query_ids in (
            candidates[chunk]
            for chunk in _iter_slices(len(candidates), QUERIES_PER_GROUP)
        ):
            scores = weights @ incidence.take(query_ids, axis=1).astype(np.float64)
            scores += sparse_scores[:, query_ids]
            yield query_ids, scores.T.astype(np.float32, order="C")

    def _sums(
        self, size: int, doc_rows: np.ndarray, entries: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sum the weights of matching terms into a document-by-query score matrix."""
        width = self._count + 1
        sums = np.zeros((size, width))
        spans = entries["span"].astype(np.intp)
        lengths = spans * POSTINGS_PER_BUNDLE
        offsets = prefix_sums(lengths)
        chunk_starts = np.flatnonzero(
            np.diff(offsets[1:] // POSTINGS_PER_STEP, prepend=-1)
        ).tolist()
        doc_offsets = offsets[np.searchsorted(doc_rows, np.arange(size + 1))].tolist()
        for start, stop in pairwise([*chunk_starts, len(spans)]):
            chunk = slice(start, stop)
            chunk_offset = int(offsets[start])
            query_ids = self._holders.take(
                _concat_ranges(entries["start"][chunk], spans[chunk]), axis=0
            )
            query_ids = query_ids.ravel().astype(np.intp)
            posting_weights = weights[chunk].repeat(lengths[chunk])
            for row in range(doc_rows[start], doc_rows[stop - 1] + 1):
                doc_slice = slice(
                    max(doc_offsets[row] - chunk_offset, 0),
                    doc_offsets[row + 1] - chunk_offset,
                )
                np.add.at(sums[row], query_ids[doc_slice], posting_weights[doc_slice])
        return sums[:, :-1]


class BlockIndex:
    """A searchable table of encoded document ``terms`` and ``weights``, with per-block offsets.

    A document's number is its ``block`` offset plus its ``row``. Row order does not affect results,
    but pruning works best when long documents come first and similar ones are clustered together.
    """

    def __init__(self, documents: DataFrame, block_offsets: np.ndarray) -> None:
        self._context = documents.sparkSession.sparkContext
        self._firsts = block_offsets
        self._documents = documents.select("block", "row", "terms", "weights")
        self._task_depth = FIRST_TASK_DEPTH

    def best(self, seeds: np.ndarray, used: np.ndarray, k: int) -> np.ndarray:
        """Return a row of the top ``k`` unused documents per seed. Ties go to the lowest number."""
        return np.vstack(self._leading(seeds, used, k, k))

    def walks(
        self, seeds: np.ndarray, used: np.ndarray, k: int
    ) -> Iterator[Iterator[int]]:
        """Iterate lazily over each row of ``best``, skipping documents since marked in ``used``.

        Most seeds need only a few results, and a smaller per-task k prunes more. If an iterator
        needs more, the remaining incomplete rows are fetched and later searches double that k.
        """
        seeds, used_snapshot, full_length = (
            seeds.copy(),
            used.copy(),
            min(k, np.count_nonzero(~used)),
        )
        rows = self._leading(seeds, used_snapshot, k, min(self._task_depth, k))

        def iter_neighbours(seed_index: int) -> Iterator[int]:
            prefetched = rows[seed_index]
            yield from prefetched[~used[prefetched]]
            if len(rows[seed_index]) < full_length:
                incomplete = [
                    i
                    for i in range(seed_index, len(rows))
                    if len(rows[i]) < full_length
                ]
                for i, row in zip(
                    incomplete, self.best(seeds[incomplete], used_snapshot, k)
                ):
                    rows[i] = row
                self._task_depth *= 2
            remaining = rows[seed_index][len(prefetched) :]
            yield from remaining[~used[remaining]]

        return map(iter_neighbours, range(len(rows)))

    def _leading(
        self, seeds: np.ndarray, used: np.ndarray, k: int, task_k: int
    ) -> list[np.ndarray]:
        """Return the prefix of each ``best`` row that is exact given ``task_k`` hits per task."""
        if len(used) > MAX_DOCUMENT_NUMBER:
            raise ValueError(f"cannot search more than {MAX_DOCUMENT_NUMBER} documents")
        if len(seeds) > MAX_QUERIES:
            raise ValueError(f"cannot search for more than {MAX_QUERIES} seeds at once")
        block_offsets = self._firsts
        used_broadcast = self._context.broadcast(np.packbits(used))

        def iter_unused(
            batches: Iterator[pa.RecordBatch], used_mask: np.ndarray
        ) -> Iterator[tuple]:
            for batch in batches:
                numbers = get_document_numbers(batch, block_offsets)
                documents = zip(
                    numbers.tolist(), values(batch["terms"]), values(batch["weights"])
                )
                yield from compress(documents, ~used_mask[numbers])

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, np.ndarray]]:
            queries, batches = _split_request(batches)
            if queries is None:
                return
            scorer = TileScorer(queries)
            ranking = TopKRanking(queries.count, task_k)
            used_mask = np.unpackbits(used_broadcast.value).view(bool)
            for tile in map(Tile.of, _iter_tiles(iter_unused(batches, used_mask))):
                for query_ids, scores in scorer.scores(tile, ranking.floors):
                    ranking.offer(query_ids, tile.numbers, scores)
            hits = ranking.highest()
            yield from enumerate(
                hits[chunk] for chunk in _iter_slices(len(hits), QUERIES_PER_ROW)
            )

        def merge_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, np.ndarray]]:
            top_hits: dict[int, np.ndarray] = {}
            # A task that returned a full task_k hits may have dropped others below its lowest.
            cutoffs: dict[int, np.ndarray] = {}
            for batch in batches:
                for key, hits in zip(
                    values(batch["key"]),
                    map(_deserialize_array, values(batch["value"])),
                ):
                    top_hits[key] = _top_k(
                        np.hstack([top_hits.get(key, hits[:, :0]), hits]), k
                    )
                    if hits.shape[1] == task_k:
                        cutoffs[key] = np.maximum(
                            cutoffs.get(key, 0), hits.min(axis=1)[:, None]
                        )
            for key, hits in top_hits.items():
                hits = np.sort(hits * (hits >= cutoffs.get(key, 0)))[:, ::-1]
                yield key, (MAX_DOCUMENT_NUMBER - (hits & MAX_DOCUMENT_NUMBER)).astype(
                    np.uint32
                )

        schema = "key long, value binary"
        try:
            merged = (
                self._with_request(seeds)
                .mapInArrow(
                    lambda batches: _serialize_arrays(search_partition(batches)), schema
                )
                .repartitionById(
                    self._context.defaultParallelism, col("key").cast("int")
                )
                .mapInArrow(
                    lambda batches: _serialize_arrays(merge_top_k(batches)), schema
                )
                .collect()
            )
        finally:
            used_broadcast.destroy()
        return [
            numbers[numbers < MAX_DOCUMENT_NUMBER]
            for row in sorted(merged)
            for numbers in _deserialize_array(row.value)
        ]

    def _with_request(self, seeds: np.ndarray) -> DataFrame:
        """Prepend the ``request`` chunks to each partition. Document rows have a null ``request``.

        Tasks read the chunks from a shuffle. A broadcast would route all terms of all seeds
        through the driver on every pass.
        """
        is_first = monotonically_increasing_id() % (1 << PARTITION_SHIFT) == 0
        request = self._request(seeds).repartition(1).hint("shuffle_replicate_nl")
        # A join condition on the binary column would copy every chunk for every document.
        return (
            self._documents.coalesce(self._context.defaultParallelism)
            .withColumn("is_first", is_first)
            .join(request, col("is_first") | col("is_end"))
            .drop("is_first", "is_end")
        )

    def _request(self, seeds: np.ndarray) -> DataFrame:
        """Serialize the seeds' ``Queries`` into chunks, followed by a null marked ``is_end``."""
        blocks = np.searchsorted(self._firsts, seeds, side="right") - 1
        keys = ((blocks << 32) + seeds - self._firsts[blocks]).tolist()

        def build_inverted_index(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            terms_by_key = {}
            for batch in batches:
                terms_by_key.update(zip(values(batch["key"]), values(batch["terms"])))
            data = Queries.of(
                [np.frombuffer(terms_by_key[key], "<i4") for key in keys]
            ).to_bytes()
            chunks = (
                data[byte_range]
                for byte_range in _iter_slices(len(data), REQUEST_BYTES_PER_ROW)
            )
            for chunk in chain(chunks, [None]):
                request = pa.array([chunk], pa.binary())
                yield pa.record_batch({"request": request, "is_end": [chunk is None]})

        keyed_docs = self._documents.selectExpr(
            "shiftleft(block, 32) + row AS key", "terms"
        )
        # A SQL IN clause takes a single JVM call, whereas ``isin`` takes one per key.
        seed_docs = keyed_docs.filter(f"key IN ({', '.join(map(str, keys))})")
        return seed_docs.repartition(1).mapInArrow(
            build_inverted_index, "request binary, is_end boolean"
        )


def get_document_numbers(
    documents: pa.RecordBatch | pa.Table, block_offsets: np.ndarray
) -> np.ndarray:
    """Compute each document's global number from its ``block`` and ``row``."""
    return block_offsets[documents["block"].to_numpy()] + documents["row"].to_numpy()


def _split_request(
    batches: Iterator[pa.RecordBatch],
) -> tuple[Queries | None, Iterator[pa.RecordBatch]]:
    """Split a partition into queries and document batches. Queries are None if it is empty."""
    chunks = []
    for batch in batches:
        batch_chunks = values(batch["request"].drop_null())
        chunks += batch_chunks
        if len(batch_chunks) < len(batch):
            return Queries.from_bytes(b"".join(chunks)), chain(
                [batch[len(batch_chunks) :]], batches
            )
    return None, batches


def _iter_tiles(documents: Iterator[tuple[int, bytes, bytes]]) -> Iterator[list[tuple]]:
    tile, tile_bytes = [], 0
    for document in documents:
        tile.append(document)
        tile_bytes += len(document[1]) + len(document[2])
        if len(tile) == DOCUMENTS_PER_TILE or tile_bytes >= SLICE_BYTES:
            yield tile
            tile, tile_bytes = [], 0
    if tile:
        yield tile


def _top_k(hits: np.ndarray, k: int) -> np.ndarray:
    return np.partition(hits, -k)[:, -k:].copy() if hits.shape[1] > k else hits


def _serialize_arrays(
    arrays: Iterator[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per key, with its array serialized in NumPy's ``.npy`` format."""

    def to_record_batch(key: int, array: np.ndarray) -> pa.RecordBatch:
        np.save(stream := io.BytesIO(), array)
        return pa.record_batch({"key": [key], "value": [stream.getvalue()]})

    yield from starmap(to_record_batch, arrays)
    release_memory()


def _deserialize_array(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data))


def _count_bundles(posting_counts: np.ndarray) -> np.ndarray:
    return -(-posting_counts // POSTINGS_PER_BUNDLE)


def _iter_slices(total: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, total, size))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    offsets = prefix_sums(lengths)
    ranges = np.repeat(starts - offsets[:-1], lengths)
    ranges += np.arange(offsets[-1])
    return ranges
