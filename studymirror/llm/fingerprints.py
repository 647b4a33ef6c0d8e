"""Document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to a bin by its hash, and each bin keeps its minimum (Li,
Owen and Zhang, 2012). Empty bins are filled from non-empty ones by optimal densification
(Shrivastava, 2017). Only the lowest bits of each minimum are stored (Li and König, 2010).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from studymirror.llm.batches import with_arrow_columns, text_of
from studymirror.llm.words import mix_hashes, shingle_hashes, split_words


@dataclass(frozen=True)
class MinHash:
    """MinHash over ``width``-word shingles, storing ``bins`` values of ``bits`` bits each."""

    bins: int = 256
    bits: int = 4
    width: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill 64-bit words"
            )

    def fingerprint(
        self, df: DataFrame, outputs: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add fingerprint columns as arrays of 64-bit words, without a shuffle.

        ``outputs`` maps text columns to output columns, by default ``text`` to ``fingerprint``.
        Case and whitespace differences are ignored. A text with fewer than ``width`` words is
        one shingle. A text that is null or has no words gets an all-zero fingerprint.
        """
        outputs = outputs or {"text": "fingerprint"}

        def compute(*columns: pa.Array) -> list[pa.Array]:
            return [self._pack(self._minima(texts)) for texts in columns]

        schema = ", ".join(f"`{name}` array<long>" for name in outputs.values())
        return with_arrow_columns(df, compute, schema, *map(text_of, outputs))

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets from their fingerprints.

        Different minima collide in their stored bits with probability ``2**-bits``. The estimate
        corrects for these collisions, and negative estimates are clamped to zero.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))

        def count_differing_bins(a: Column, b: Column) -> Column:
            diff_bits = a.bitwiseXOR(b)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    shiftrightunsigned(diff_bits, 1 << step)
                )
            return bit_count(
                diff_bits.bitwiseAND(low_bit_mask if self.bits > 1 else -1)
            )

        counts_per_word = zip_with(left, right, count_differing_bins)
        n_differing = aggregate(counts_per_word, lit(0), lambda acc, x: acc + x)
        estimate = 1 - n_differing / (self.bins * (1 - 2.0**-self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _minima(self, texts: pa.Array) -> np.ndarray:
        shingles = list(shingle_hashes(split_words(pc.utf8_lower(texts)), self.width))
        sizes = np.array([len(doc_shingles) for doc_shingles in shingles])
        hashes = np.concatenate(shingles)
        flat_indices = np.repeat(
            np.arange(len(texts)) * self.bins, sizes
        ) + self._bin_of(hashes)
        minima = np.full(len(texts) * self.bins, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(minima, flat_indices, hashes)
        is_filled = np.zeros(len(minima), bool)
        is_filled[flat_indices] = True
        is_empty_doc = np.repeat(sizes == 0, self.bins)
        minima[is_empty_doc] = 0
        self._densify(minima, is_filled, np.flatnonzero(~is_filled & ~is_empty_doc))
        return minima

    def _densify(
        self, minima: np.ndarray, is_filled: np.ndarray, empty_indices: np.ndarray
    ) -> None:
        """Fill empty bins in place, using a per-bin probe sequence shared by all texts."""
        bins = np.arange(self.bins, dtype=np.uint64)
        for attempt in count(1):
            if not len(empty_indices):
                return
            bin_ids = empty_indices % self.bins
            probes = (
                empty_indices
                - bin_ids
                + self._bin_of(mix_hashes(bins + attempt * self.bins))[bin_ids]
            )
            is_hit = is_filled[probes]
            minima[empty_indices[is_hit]] = minima[probes[is_hit]]
            empty_indices = empty_indices[~is_hit]

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.bins >> 32).astype(np.int64)

    def _pack(self, minima: np.ndarray) -> pa.Array:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        bit_fields = (minima & ((1 << self.bits) - 1)).reshape(
            -1, len(shifts)
        ) << shifts
        words = np.bitwise_or.reduce(bit_fields, axis=1).view(np.int64)
        offsets = np.arange(0, len(words) + 1, self.bins // len(shifts))
        return pa.ListArray.from_arrays(offsets, words)


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    words = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(words, ""))
