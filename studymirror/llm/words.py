"""Split a batch of texts into arrays of words, terms and shingles."""

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from studymirror.llm.batches import values

PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII quotes, dashes and sentence punctuation to trim from the ends of words.
UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„…、。"


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word occurrence."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum over the words of each text, given one integer per vocabulary entry."""
        return np.diff(prefix_sums(vocab_values[self.codes])[self.offsets])

    def expand(self, vocab_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate each text's per-word lists in order, given one list per vocabulary entry."""
        lists = vocab_lists.take(self.codes)
        return pa.ListArray.from_arrays(lists.offsets.take(self.offsets), lists.values)


def prefix_sums(numbers: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``numbers`` with a leading zero."""
    totals = np.zeros(len(numbers) + 1, np.int64)
    np.cumsum(numbers, out=totals[1:])
    return totals


def get_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets, including the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def strings_from_buffers(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 ``data`` and its ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = word_lists.values
    offsets = word_lists.offsets.to_numpy()
    # Splitting a blank text yields one empty string, which must be dropped.
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if not is_nonempty.all():
        words = words.filter(is_nonempty)
        offsets = prefix_sums(is_nonempty)[offsets]
    return Words.of(words, offsets)


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase words with punctuation removed."""
    data, offsets = get_bytes_and_offsets(texts)
    words = split_words(
        strings_from_buffers(data.translate(PUNCTUATION_TO_SPACE), offsets)
    )
    terms = pc.utf8_lower(
        pc.utf8_trim(words.vocabulary, UNICODE_PUNCTUATION)
    ).dictionary_encode()
    return Words(terms.dictionary, terms.indices.to_numpy()[words.codes], words.offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    hashes = map(xxhash.xxh3_64_intdigest, values(strings.cast(pa.large_binary())))
    return np.fromiter(hashes, np.uint64, len(strings))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def shingle_hashes(words: Words, width: int) -> Iterator[np.ndarray]:
    """Yield, for each text, the 64-bit hashes of its shingles of ``width`` words, in order.

    A shorter text has a single shingle of all its words. A text without words has none.
    """
    hashes = hash_strings(words.vocabulary)[words.codes]
    # windows[n][i] is the hash of words i through i + n, ignoring text boundaries.
    windows = [hashes]
    for shift in range(1, width):
        windows.append(mix_hashes(windows[-1][:-1]) + hashes[shift:])
    for start, end in pairwise(words.offsets.tolist()):
        shift = max(min(width, end - start) - 1, 0)
        yield windows[shift][start : end - shift]


def sorted_distinct(numbers: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting. Equivalent to ``np.unique``, but much faster on hashes."""
    numbers = np.sort(numbers)
    is_first = np.ones(len(numbers), bool)
    is_first[1:] = numbers[1:] != numbers[:-1]
    return numbers[is_first]
