"""Apply a BPE tokenizer word by word, so that repeated words are encoded only once."""

import json
import os
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from studymirror.llm.batches import values
from studymirror.llm.words import (
    Words,
    strings_from_buffers,
    get_bytes_and_offsets,
    prefix_sums,
)

OTHER, SPACE, LETTER, STOP, IN_WIDE_SPACE = range(5)
BYTES_OF_KIND = {
    SPACE: b" \t\n\v\f\r",
    LETTER: string.ascii_letters.encode(),
    STOP: b".,;:!?",
    # The second-to-last byte of every non-ASCII whitespace character.
    IN_WIDE_SPACE: b"\x80\x81\x9a\xc2",
}
KIND_OF_BYTE = bytes(
    next((kind for kind, members in BYTES_OF_KIND.items() if byte in members), OTHER)
    for byte in range(256)
)
# Latin letters after at most one space form a single pre-token and need only case normalisation.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# A tokenizer must produce the same ids whether it encodes this text whole or word by word.
PROBE_TEXT = "It's a  Façade,\n\n they've said:\t12345 camelCase?!\r\n  x.\n日本語 "
MEMO_BYTES = 32 * 1024 * 1024
WORD_END = "\x00"
TOKEN_IDS_TYPE = pa.list_(pa.int32())

# A byte-level vocabulary maps these bytes to themselves, and the rest to U+0100 onwards, in order.
PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - PRINTABLE_BYTES), start=0x100)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pretokenize(texts: pa.Array) -> Words:
    """Split texts losslessly into words, at boundaries that no token crosses.

    A word includes its leading whitespace. Any of ``.,;:!?`` after an ASCII letter also starts a
    new word.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    kinds = np.frombuffer(data.translate(KIND_OF_BYTE), np.uint8)
    prev, curr = kinds[:-1], kinds[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((curr == SPACE) & (prev != SPACE)) | (
        (curr == STOP) & (prev == LETTER)
    )
    is_boundary[2:-1] &= (kinds[:-2] != IN_WIDE_SPACE) | (
        np.frombuffer(data, np.uint8)[1:-1] < 0x80
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words.of(
        strings_from_buffers(data, word_offsets),
        np.searchsorted(word_offsets, text_offsets),
    )


class WordTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` file.

    It is serialised with the job, so executors do not need the file. Raises ``ValueError`` if its
    tokens can cross the word boundaries of ``pretokenize``, or if their ids are not in merge order.
    """

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        added = self.library.get_added_tokens_decoder().values()
        self.added_tokens = sorted(
            (token.content for token in added), key=len, reverse=True
        )
        merges = json.loads(self.library.to_str())["model"]["merges"]
        if np.any(
            np.diff([self.library.token_to_id("".join(pair)) for pair in merges]) <= 0
        ):
            raise ValueError(
                f"The ids of the tokenizer at {path} do not follow its merges"
            )
        probe = PROBE_TEXT + "".join(
            f" a {token} b{token}c" for token in self.added_tokens
        )
        words = pretokenize(pa.array([probe]))
        word_by_word_ids = words.expand(self.encode(words.vocabulary))[0].as_py()
        if word_by_word_ids != self.library.encode(probe, add_special_tokens=False).ids:
            raise ValueError(f"The tokenizer at {path} does not encode word by word")

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "added_tokens": self.added_tokens}

    @cached_property
    def library(self) -> tokenizers.Tokenizer:
        """The underlying Hugging Face tokenizer, with truncation and padding disabled."""
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def require_plain_bytes(self) -> None:
        """Raise ``ValueError`` unless tokens represent the text's raw bytes, as in GPT-2."""
        config = json.loads(self.definition)
        stages = (
            config[name] or {} for name in ("normalizer", "pre_tokenizer", "decoder")
        )
        stage_types = [stage.get("type") for stage in stages]
        if stage_types != [None, "ByteLevel", "ByteLevel"] or config["model"].get(
            "end_of_word_suffix"
        ):
            raise ValueError(
                "This needs a byte-level BPE tokenizer that does not normalise"
            )

    def units(self, text: str) -> list[str]:
        """Return the pre-tokens (spans within which BPE merges) in the vocabulary's alphabet."""
        if normalizer := self.library.normalizer:
            text = normalizer.normalize_str(text)
        return [
            pretoken
            for pretoken, _ in self.library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def pieces(self) -> dict[int, bytes]:
        """Map each token id to the bytes it represents."""
        added = self.library.get_added_tokens_decoder()
        return {
            token_id: token.encode() if token_id in added else _token_to_bytes(token)
            for token, token_id in self.library.get_vocab().items()
        }

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        is_plain = np.array(
            values(pc.match_substring_regex(words, PLAIN_WORD_PATTERN)), bool
        )
        other_words = values(words.filter(~is_plain))
        other_ids = [
            self.library.encode(word, add_special_tokens=False).ids
            for word in other_words
        ]
        encoded = self._encode_plain(values(words.filter(is_plain))), pa.array(
            other_ids, TOKEN_IDS_TYPE
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    @cached_property
    def plain_spelling(self) -> list[str]:
        """A ``str.translate`` table that converts a plain word to its single pre-token."""
        return ["".join(self.units(chr(code_point))) for code_point in range(256)]

    def _encode_plain(self, words: list[str]) -> pa.ListArray:
        """Encode all words in one tiktoken call, which is six times as fast as a call per word."""
        encoding, normal_forms, ends_word = self._merger
        text = WORD_END.join([*words, ""]).translate(normal_forms)
        ids = encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        is_token = ids != encoding.encode_single_token(WORD_END)
        offsets = prefix_sums(is_token)[
            np.append(0, np.flatnonzero(ends_word[ids]) + 1)
        ]
        return pa.ListArray.from_arrays(offsets, ids[is_token])

    @cached_property
    def _merger(self) -> tuple[tiktoken.Encoding, list[str], np.ndarray]:
        """A tiktoken encoding with ids as ranks, a normalisation table and an end-of-word mask."""
        delimiter = WORD_END.encode()
        suffix = (self.library.model.end_of_word_suffix or WORD_END).encode()
        ranks = {
            piece.replace(suffix, delimiter): token_id
            for token_id, piece in self.pieces().items()
        }
        ends_word = np.zeros(max(ranks.values()) + 1, bool)
        ends_word[
            [token_id for piece, token_id in ranks.items() if piece.endswith(delimiter)]
        ] = True
        letters = (
            _token_to_bytes(pretoken).decode() for pretoken in self.plain_spelling[1:]
        )
        encoding = tiktoken.Encoding(
            "plain words",
            pat_str=r"[^\x00]*\x00",
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return encoding, [WORD_END, *letters], ends_word


class WordCache:
    """A size-bounded, per-task cache of the result of ``compute`` for each word."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._words = pa.array([], pa.large_string())
        self._results: pa.Array | None = None

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        # Hashing the few requested words is cheaper than hashing the many cached ones.
        query_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        words = pa.concat_arrays([self._words, new_words])
        results = self._compute(new_words)
        if self._results is not None:
            results = pa.concat_arrays([self._results, results])
        # Common words appear early, so a full cache stops growing instead of evicting entries.
        if words.nbytes + results.nbytes <= MEMO_BYTES:
            self._words, self._results = words, results
        return results.take(cache_indices)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(UNICODE_TO_BYTE).encode("latin-1")
