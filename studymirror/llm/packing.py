"""Pack documents into training sequences together with their lexical neighbours.

Each sequence starts with a seed document and is filled with its top unused BM25 neighbours from the
whole corpus. The document that overflows is split and its remainder seeds the next sequence, so
only the last sequence of such a chain needs padding. Many chains are built together, so that one
index scan serves all their seeds.

Optionally, documents are instead sharded by a characteristic term, and each shard is packed
independently. This runs in linear time, but a seed misses its neighbours in other shards.
"""

import math
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    pmod,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from studymirror.llm.batches import (
    ROW_BYTES,
    with_arrow_columns,
    limit_arrow_batch_size,
    column,
    release_memory,
    group_batches_by_key,
    slice_batches,
    sum_count_vectors,
    text_of,
    values,
)
from studymirror.llm.neighbours import INDEX_SETTINGS, BlockIndex, get_document_numbers
from studymirror.llm.tokenizer import WordCache, WordTokenizer, pretokenize
from studymirror.llm.words import (
    PUNCTUATION_TO_SPACE,
    get_bytes_and_offsets,
    prefix_sums,
    mix_hashes,
)
from studymirror.runtime import session_settings, repartition_small_input
from studymirror.sources.scratch import materialize, workspace

K1, B = 1.2, 0.75
# Terms are hashed into 2**TERM_BITS buckets to bound the size of the statistics every task needs.
TERM_BITS = 19
SHARD_BYTES = 6 * 1024 * 1024
# Packing more shards per task improves the word cache hit rate.
SHARDS_PER_TASK = 24
# Longer chains need less padding, but more passes over the index.
SEQUENCES_PER_CHAIN = 32
MAX_CHAINS = 2048
# If other chains use all of a seed's candidate neighbours, more are fetched in the next pass.
NEIGHBOURS_PER_PASS = 1024
# Postings of terms in more than this fraction of a shard's documents are stored as dense rows.
DENSE_FRACTION = 0.06
PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
KEY_SCHEMA = "digest binary, block long, row long"
INDEX_SCHEMA = f"{KEY_SCHEMA}, commonest long, terms binary, weights binary"
TOKEN_SCHEMA = f"{KEY_SCHEMA}, size long, ids binary"
# Parquet buffers a whole row group in memory on both write and read.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 * 1024 * 1024)}

TERM_TRANSLATION_TABLE = PUNCTUATION_TO_SPACE.lower().translate(
    bytes.maketrans(bytes(range(32)), b" " * 32)
)


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_bytes: int | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the tokens into sequences.

    Returns one row per document piece: the document id, the piece's ``start`` and ``length`` within
    the document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and
    its token ``ids`` as little-endian 32-bit integers. Sequences have no gaps and hold at most
    ``window`` tokens; sequence ids are not consecutive. Null or empty text yields only ``end_id``.
    Ties between neighbours are broken by lowest id.

    Every seed searches all unused documents, so the cost is quadratic in the corpus size.
    If ``shard_bytes`` is set, each seed searches only its own shard of about that much text.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = docs.select(column(doc_id).alias("id"), text_of(text).alias("text"))
    stats = CorpusStatistics.of(repartition_small_input(texts.select("text")))
    tokenizer = WordTokenizer(tokenizer_file)
    if shard_bytes is None and stats.n_bytes > SHARD_BYTES:
        pieces = _pack_corpus(texts, stats, tokenizer, end_id, window)
    else:
        # A corpus that fits in one shard is searched in full by a single task.
        pieces = _pack_shards(
            texts, stats, tokenizer, end_id, window, shard_bytes or SHARD_BYTES
        )
    return pieces.withColumnRenamed("id", doc_id)


def _pack_corpus(
    texts: DataFrame,
    stats: "CorpusStatistics",
    tokenizer: WordTokenizer,
    end_id: int,
    window: int,
) -> DataFrame:
    spark = texts.sparkSession
    limit_arrow_batch_size(spark)
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    n_tasks = _task_count(texts, math.ceil(stats.n_bytes / SHARD_BYTES))
    max_token_id = max(end_id, *tokenizer.library.get_vocab().values())
    id_dtype = np.min_scalar_type(max_token_id).newbyteorder("<")
    with workspace(spark) as materialize_temp:
        with session_settings(spark, SMALL_ROW_GROUP_OPTIONS):
            indexed = materialize_temp(_index_blocks(texts, stats, n_tasks))
            partitioned = repartition_small_input(texts).coalesce(n_tasks)
            encoded = materialize(
                _tokenize_blocks(partitioned, tokenizer, end_id, id_dtype)
            )
        with session_settings(spark, INDEX_SETTINGS):
            assignments = spark.sparkContext.broadcast(
                _assign_chain_positions(indexed, encoded, window)
            )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_offsets, chains, positions = assignments.value
        for rows in filter(len, batches):
            doc_numbers = get_document_numbers(rows, block_offsets)
            tokens = [
                np.frombuffer(ids, id_dtype).astype("<u4")
                for ids in values(rows["ids"])
            ]
            pieces = [
                (document, *piece)
                for document, position in enumerate(positions[doc_numbers].tolist())
                for piece in _split_at_windows(len(tokens[document]), position, window)
            ]
            rows = rows.append_column("shard", pa.array(chains[doc_numbers]))
            yield _build_piece_batch(pieces, rows, tokens, window)
        release_memory()

    return encoded.select("id", "block", "row", "ids").mapInArrow(
        split_documents, _schema_with_id(texts, PIECE_SCHEMA)
    )


def _index_blocks(
    texts: DataFrame, stats: "CorpusStatistics", n_tasks: int
) -> DataFrame:
    """Compute each document's terms and BM25 weights, numbering blocks and rows in id order."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, keys in _iter_keyed_slices(batches):
            term_counts = TermCounts.of(rows["text"])
            yield pa.record_batch(
                {
                    **keys,
                    "commonest": term_counts.commonest(),
                    "terms": term_counts.by_text(term_counts.terms.astype("<i4")),
                    "weights": term_counts.by_text(
                        stats.weights(term_counts).astype("<f4")
                    ),
                }
            )
        release_memory()

    # Documents with the same most frequent term usually share a language, and so its common terms.
    length_bucket = floor(2 * log2(F.length("terms") + 1))
    return (
        texts.repartitionByRange(n_tasks, "id", "digest")
        .sortWithinPartitions("id", "digest")
        .withColumn("block", spark_partition_id().cast("long"))
        .mapInArrow(index_partition, _schema_with_id(texts, INDEX_SCHEMA))
        .sortWithinPartitions(length_bucket.desc(), "commonest")
        .drop("commonest")
    )


def _tokenize_blocks(
    texts: DataFrame, tokenizer: WordTokenizer, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Compute each document's token ids and token count. Each partition is one block."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from encode_slices(batches, WordCache(copy(tokenizer).encode))
        release_memory()

    def encode_slices(batches: Iterator, ids_of: WordCache) -> Iterator[pa.RecordBatch]:
        for rows, keys in _iter_keyed_slices(batches):
            tokens = _token_ids(rows, ids_of, end_id)
            ids = [doc_tokens.astype(id_dtype).tobytes() for doc_tokens in tokens]
            yield pa.record_batch({**keys, "size": list(map(len, tokens)), "ids": ids})

    blocks = texts.withColumn("block", spark_partition_id().cast("long"))
    return blocks.mapInArrow(encode_partition, _schema_with_id(texts, TOKEN_SCHEMA))


def _iter_keyed_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, dict]]:
    """Yield each batch slice with its id and ``KEY_SCHEMA`` columns."""
    for block in group_batches_by_key(slice_batches(batches), "block"):
        row_offset = 0
        for rows in block:
            keys = {name: rows[name] for name in ("id", "digest", "block")}
            yield rows, {**keys, "row": row_offset + np.arange(len(rows))}
            row_offset += len(rows)


def _assign_chain_positions(
    indexed: DataFrame, encoded: DataFrame, window: int
) -> tuple[np.ndarray, ...]:
    """Return the encoded blocks' offsets, then chains and token positions by document number."""
    index_offsets, index_numbers = _collect_block_columns(indexed)
    block_offsets, doc_numbers, collected_sizes = _collect_block_columns(
        encoded, "size"
    )
    sizes, chains, positions = np.zeros((3, len(doc_numbers)), np.int64)
    sizes[index_numbers] = collected_sizes
    assignments = grow_chains(BlockIndex(indexed, index_offsets), sizes, window)
    chains[doc_numbers], positions[doc_numbers] = (
        array[index_numbers] for array in assignments
    )
    return block_offsets, chains, positions


def _collect_block_columns(blocks: DataFrame, *names: str) -> tuple[np.ndarray, ...]:
    """Collect block offsets, then document numbers and the named columns in (id, digest) order."""
    keys = (col(name).cast("int") for name in ("block", "row"))
    table = (
        blocks.orderBy("id", "digest", "block", "row").select(*keys, *names).toArrow()
    )
    block_offsets = prefix_sums(np.bincount(table["block"].to_numpy()))
    return (
        block_offsets,
        get_document_numbers(table, block_offsets),
        *(table[name].to_numpy() for name in names),
    )


def _pack_shards(
    texts: DataFrame,
    stats: "CorpusStatistics",
    tokenizer: WordTokenizer,
    end_id: int,
    window: int,
    shard_bytes: int,
) -> DataFrame:
    n_shards = max(math.ceil(stats.n_bytes / shard_bytes), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack_shards(batches, WordCache(copy(tokenizer).encode))
        release_memory()

    def pack_shards(batches: Iterator, ids_of: WordCache) -> Iterator[pa.RecordBatch]:
        for shard in group_batches_by_key(slice_batches(batches), "shard"):
            position = 0
            for slices in _split_oversized_shard(shard, 2 * shard_bytes):
                rows = pa.concat_batches(slices)
                tokens = _token_ids(rows, ids_of, end_id)
                index = InvertedIndex(
                    TermCounts.of(*(batch["text"] for batch in slices)), stats
                )
                pieces = list(
                    fill_windows(index, list(map(len, tokens)), window, position)
                )
                position += sum(map(len, tokens))
                yield _build_piece_batch(pieces, rows, tokens, window)

    return (
        _assign_shards(texts, stats, n_shards, shard_bytes)
        .repartitionById(_task_count(texts, n_shards), "shard")
        .sortWithinPartitions("shard", "id", "text")
        .mapInArrow(pack_partition, _schema_with_id(texts, PIECE_SCHEMA))
    )


def _assign_shards(
    texts: DataFrame, stats: "CorpusStatistics", n_shards: int, shard_bytes: int
) -> DataFrame:
    """Add a ``shard`` column by routing term, salting only terms whose documents exceed one shard."""
    if n_shards == 1:
        return texts.withColumn("shard", lit(0))

    def sum_bytes_by_term(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        # The last bucket is for documents with no terms.
        bytes_by_term = np.zeros((1 << TERM_BITS) + 1, np.int64)
        for batch in batches:
            sizes = np.maximum(pc.binary_length(batch["text"]).to_numpy(), ROW_BYTES)
            np.add.at(bytes_by_term, stats.routes(batch["text"]), sizes)
        return {"loads": bytes_by_term}

    salt_counts = -(
        -sum_count_vectors(
            repartition_small_input(texts.select("text")), sum_bytes_by_term
        )["loads"]
        // shard_bytes
    )

    def route_batch(batch_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        terms = stats.routes(batch_texts)
        return terms, salt_counts[terms]

    routed = with_arrow_columns(
        repartition_small_input(texts),
        route_batch,
        "term long, lanes long",
        col("text"),
    )
    salt = pmod(xxhash64("id", "text"), "lanes")
    shard = (pmod(xxhash64("term"), lit(n_shards)) + salt) % n_shards
    return routed.select("id", "text", shard.cast("int").alias("shard"))


@dataclass(frozen=True)
class TermCounts:
    """Sparse term frequencies, sorted by document and term, plus each document's length.

    A term is a run of ASCII letters (case-insensitive), digits and non-ASCII characters.
    """

    owners: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, *slices: pa.Array) -> "TermCounts":
        slice_offsets = prefix_sums(list(map(len, slices)))
        occurrences = [
            _hash_term_occurrences(texts) + (offset << TERM_BITS)
            for texts, offset in zip(slices, slice_offsets)
        ]
        occurrences = np.sort(np.concatenate(occurrences))
        starts = np.flatnonzero(np.diff(occurrences, prepend=-1))
        lengths = np.diff(
            np.searchsorted(occurrences, np.arange(slice_offsets[-1] + 1) << TERM_BITS)
        )
        doc_indices = occurrences[starts] >> TERM_BITS
        terms = occurrences[starts] & ((1 << TERM_BITS) - 1)
        return cls(
            doc_indices, terms, np.diff(starts, append=len(occurrences)), lengths
        )

    def offsets(self) -> np.ndarray:
        """Return the start offset of each document's entries, followed by the final end offset."""
        return np.searchsorted(self.owners, np.arange(len(self.lengths) + 1))

    def by_text(self, entries: np.ndarray) -> pa.Array:
        """Split an array of per-entry values into one binary value per document."""
        offsets = (self.offsets() * entries.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries)]
        return pa.Array.from_buffers(pa.binary(), len(self.lengths), buffers)

    def commonest(self) -> np.ndarray:
        """Return each document's most frequent term, or 0 if it has no terms."""
        max_keys = np.zeros(len(self.lengths), np.int64)
        np.maximum.at(max_keys, self.owners, self.counts << TERM_BITS | self.terms)
        return max_keys % (1 << TERM_BITS)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide BM25 statistics and the estimated corpus size in bytes."""

    document_counts: np.ndarray
    n_documents: int
    n_terms: int
    n_bytes: int

    @classmethod
    def of(cls, texts: DataFrame) -> "CorpusStatistics":
        def count_partition(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
            doc_freqs = np.zeros(1 << TERM_BITS, np.int64)
            totals = np.zeros(3, np.int64)
            for batch in batches:
                term_counts = TermCounts.of(batch["text"])
                np.add.at(doc_freqs, term_counts.terms, 1)
                totals += len(batch), term_counts.lengths.sum(), _room(batch)
            return {"documents": doc_freqs, "totals": totals}

        sums = sum_count_vectors(texts, count_partition) or count_partition(iter(()))
        return cls(sums["documents"].astype(np.float32), *sums["totals"].tolist())

    def weights(self, found: TermCounts) -> np.ndarray:
        """Return the BM25 weight of each (document, term) entry."""
        idf = np.log((self.n_documents + 1) / (self.document_counts[found.terms] + 0.5))
        length_norm = K1 * (
            1 - B + B * found.lengths * (self.n_documents / max(self.n_terms, 1))
        )
        return (
            idf * (K1 + 1) * found.counts / (found.counts + length_norm[found.owners])
        )

    def routes(self, texts: pa.Array) -> np.ndarray:
        """Return each document's routing term, or -1 if it has no terms.

        The term is sampled by weighted MinHash, favouring terms that have a high BM25 weight and
        also occur in other documents. A term's random draw is the same in every document, so
        documents with more overlap are more likely to get the same routing term.
        """
        term_counts = TermCounts.of(texts)
        exp_draws = -np.log(
            (mix_hashes(term_counts.terms.view(np.uint64) + 1) >> 11) * 2.0**-53
        )
        log_doc_freqs = np.log(self.document_counts[term_counts.terms].clip(1))
        scores = (self.weights(term_counts) * log_doc_freqs / exp_draws).astype(
            np.float32
        )
        # Positive floats sort like their bit patterns, so the term can be packed into the low bits.
        sort_keys = (
            scores.view(np.int32).astype(np.int64) << TERM_BITS | term_counts.terms
        )
        terms = np.full(len(texts), -1)
        has_terms = term_counts.lengths > 0
        terms[has_terms] = np.maximum.reduceat(
            sort_keys, term_counts.offsets()[:-1][has_terms]
        ) % (1 << TERM_BITS)
        return terms


class InvertedIndex:
    """Postings for one shard, mapping each term to its documents and their BM25 weights."""

    def __init__(self, found: TermCounts, stats: CorpusStatistics) -> None:
        self._size = len(found.lengths)
        self._terms = found.terms
        self._offsets = found.offsets()
        weights = stats.weights(found)
        doc_freqs = np.bincount(found.terms, minlength=1 << TERM_BITS)
        is_common = doc_freqs > DENSE_FRACTION * self._size
        is_dense = is_common[found.terms]

        self._rows = np.where(is_common, np.cumsum(is_common) - 1, -1)
        self._dense = np.zeros((is_common.sum(), self._size), np.float32)
        self._dense[self._rows[found.terms[is_dense]], found.owners[is_dense]] = (
            weights[is_dense]
        )

        term_order = (
            np.sort(found.terms[~is_dense] << 32 | np.flatnonzero(~is_dense))
            & 0xFFFFFFFF
        )
        self._documents = found.owners[term_order]
        self._weights = weights[term_order]
        self._starts = prefix_sums(doc_freqs * ~is_common)

    def scores(self, seed: int) -> np.ndarray:
        """Return every document's BM25 score, using the ``seed`` document's terms as the query."""
        query = self._terms[self._offsets[seed] : self._offsets[seed + 1]]
        rows = self._rows[query]
        starts = self._starts[query]
        lengths = self._starts[query + 1] - starts
        offsets = prefix_sums(lengths)
        postings = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        sparse_scores = np.bincount(
            self._documents[postings], self._weights[postings], self._size
        )
        return sparse_scores + self._dense[rows[rows >= 0]].sum(axis=0)


def fill_windows(
    index: InvertedIndex, sizes: list[int], window: int, position: int = 0
) -> Iterator[tuple[int, int, int, int]]:
    """Pack greedily, yielding pieces as (document, start, length, token position in the shard)."""
    used, scores = np.zeros(len(sizes), bool), None
    for _ in sizes:
        is_seed = scores is None
        document = int(used.argmin() if is_seed else scores.argmax())
        used[document], start = True, 0
        while start < sizes[document]:
            length = min(sizes[document] - start, window - position % window)
            yield document, start, length, position
            is_seed |= start > 0
            start = start + length
            position = position + length
        if position % window == 0:
            scores = None
        elif is_seed:
            scores = np.where(used, -1, index.scores(document))
        else:
            scores[document] = -1


def grow_chains(
    index: BlockIndex, sizes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's chain and its token position within that chain.

    Chains are extended round-robin. Each seed always takes its highest-scoring neighbour among all
    documents still unused at that point.
    """
    n_chains = int(
        np.clip(sizes.sum() // (window * SEQUENCES_PER_CHAIN), 1, MAX_CHAINS)
    )
    chains, positions = np.zeros((2, len(sizes)), np.int64)
    used = np.zeros(len(sizes), bool)
    chain_lengths = [0] * n_chains
    seeds = np.full(n_chains, -1)
    unused = (document for document in range(len(sizes)) if not used[document])

    def append_document(chain: int, document: int) -> bool:
        """Append a document and return whether the chain's current seed needs more neighbours."""
        used[document], chains[document], positions[document] = (
            True,
            chain,
            chain_lengths[chain],
        )
        remaining = window - chain_lengths[chain] % window
        chain_lengths[chain] += int(sizes[document])
        if seeds[chain] >= 0 and sizes[document] < remaining:
            return True
        seeds[chain] = document if chain_lengths[chain] % window else -1
        return False

    while True:
        for chain in range(n_chains):
            while seeds[chain] < 0 and (document := next(unused, None)) is not None:
                append_document(chain, document)
        if used.all():
            return chains, positions
        for chain, neighbours in enumerate(
            index.walks(seeds, used, NEIGHBOURS_PER_PASS)
        ):
            for document in neighbours:
                if not append_document(chain, document):
                    break


def _split_at_windows(
    size: int, position: int, window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, position) for each piece of a document that begins at ``position``."""
    starts = [0, *range(window - position % window, size, window)]
    for start, end in zip(starts, [*starts[1:], size]):
        yield start, end - start, position + start


def _task_count(texts: DataFrame, n_shards: int) -> int:
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return min(max(n_shards // SHARDS_PER_TASK, cores), n_shards)


def _schema_with_id(texts: DataFrame, fields: str) -> StructType:
    return StructType([texts.schema["id"], *StructType.fromDDL(fields)])


def _hash_term_occurrences(texts: pa.Array) -> np.ndarray:
    """Encode each term occurrence as a document index (high bits) and hash bucket (low bits).

    A term's hash is the sum of the hashes of the trigrams centred on each of its bytes, which
    avoids allocating substrings.
    """
    data, starts = get_bytes_and_offsets(
        pc.binary_replace_slice(texts, 2**62, 2**62, " ")
    )
    codes = np.frombuffer(
        b" %b  " % data.translate(TERM_TRANSLATION_TABLE), np.uint8
    ) - ord(" ")
    in_term = codes[:-2] != 0
    trigrams = np.ndarray(len(data), "<u4", codes, strides=(1,)) << 8
    trigrams *= in_term[1:]
    trigrams *= 0x9E3779B1
    trigrams ^= trigrams >> 15
    trigrams *= 0x85EBCA6B
    ends = np.flatnonzero(in_term[:-1] > in_term[1:])
    hashes = np.diff(np.cumsum(trigrams, out=trigrams)[ends], prepend=np.uint32(0))
    doc_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(ends, starts))
    )
    return doc_indices << TERM_BITS | hashes >> (32 - TERM_BITS)


def _room(batch: pa.RecordBatch) -> int:
    return int(np.maximum(pc.binary_length(batch["text"]).to_numpy(), ROW_BYTES).sum())


def _split_oversized_shard(
    slices: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield a shard's slices in chunks, starting a new chunk once ``max_bytes`` is reached."""
    chunk, chunk_bytes = [], 0
    for batch in slices:
        if chunk_bytes >= max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(batch)
        chunk_bytes += _room(batch)
    yield chunk


def _token_ids(
    batch: pa.RecordBatch, ids_of: WordCache, end_id: int
) -> list[np.ndarray]:
    words = pretokenize(batch["text"])
    token_lists = words.expand(ids_of(words.vocabulary))
    ends = token_lists.offsets.to_numpy()[1:]
    ids = np.insert(token_lists.values.to_numpy().view("<u4"), ends, end_id)
    return np.split(ids, ends[:-1] + np.arange(1, len(ends)))


def _build_piece_batch(
    pieces: list[tuple], rows: pa.RecordBatch, tokens: list[np.ndarray], window: int
) -> pa.RecordBatch:
    documents, starts, lengths, positions = np.array(pieces).T
    shards = rows["shard"].to_numpy().astype(np.int64)[documents]
    return pa.record_batch(
        {
            "id": rows["id"].take(documents),
            "start": starts,
            "length": lengths,
            "doc_tokens": [len(tokens[document]) for document in documents],
            "sequence_id": (shards << 32) + positions // window,
            "offset": positions % window,
            "ids": [
                tokens[i][start : start + length].tobytes()
                for i, start, length, _ in pieces
            ],
        }
    )
