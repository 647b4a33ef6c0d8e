"""Traverse and compare arbitrarily nested JSON documents.

Spark expressions cannot recurse, so traversal runs in Python workers on Arrow batches. Filtering,
joining and aggregating the documents is left to Spark.
"""

import hashlib
import json
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_ENCODER = json.JSONEncoder(ensure_ascii=False, separators=(",", ":"), sort_keys=True)
_ESCAPE = re.compile(r"\\u(00..)|\\.")
_LARGE_EXPONENT = re.compile(r"[eE][-+]?0*[1-9][0-9]{3}")
_MAX_INTEGER_DIGITS = sys.int_info.default_max_str_digits


@dataclass(frozen=True)
class ExactNumber:
    """The canonical text of a number that no built-in type serializes exactly."""

    text: str


def leaves(document: Column, skipped: tuple[str, ...] = ()) -> Column:
    """Flatten a document into a map of leaf path to canonical text; null for an invalid document.

    Only objects are traversed. Any value other than a non-empty object is a leaf, so an array is
    a single leaf. Subtrees at the ``skipped`` paths are excluded.
    """

    def flatten(tree: dict) -> list[tuple[str, str]]:
        # Deduplicate paths: names containing dots can collide, and map keys must be unique.
        values_by_path = dict(walk_leaves(tree, skipped))
        return [(path, canonical_text(value)) for path, value in values_by_path.items()]

    return _apply_document_udf(flatten, pa.map_(pa.string(), pa.string()), document)


def diff_leaves(old: Column, new: Column) -> Column:
    """Return the ``path``, ``old_value`` and ``new_value`` of each leaf that differs."""

    def diff_trees(*trees: dict) -> list[tuple[str, str | None, str | None]]:
        sides = [dict(walk_leaves(tree)) for tree in trees]
        # Most leaves are unchanged, so prefilter on ``repr``, which is cheaper than canonical text.
        before, after = (
            {(path, repr(value)) for path, value in side.items()} for side in sides
        )
        candidates = (
            (
                path,
                *(
                    canonical_text(side[path]) if path in side else None
                    for side in sides
                ),
            )
            for path in sorted({path for path, _ in before ^ after})
        )
        return [
            (path, old_text, new_text)
            for path, old_text, new_text in candidates
            if old_text != new_text
        ]

    entry_type = pa.struct(
        {"path": pa.string(), "old_value": pa.string(), "new_value": pa.string()}
    )
    return _apply_document_udf(diff_trees, pa.list_(entry_type), old, new)


def compute_array_digests(document: Column) -> Column:
    """Return the path and two digests for each leaf array in a document.

    ``sequence`` depends on the order of the elements and ``contents`` does not.
    """

    def digest(texts: list[str]) -> bytes:
        return hashlib.sha256(",".join(texts).encode()).digest()[:16]

    def digest_arrays(tree: dict) -> list[tuple[str, bytes, bytes]]:
        arrays = (
            (path, [canonical_text(element) for element in value])
            for path, value in walk_leaves(tree)
            if isinstance(value, list)
        )
        return [(path, digest(texts), digest(sorted(texts))) for path, texts in arrays]

    entry_type = pa.struct(
        {"path": pa.string(), "sequence": pa.binary(), "contents": pa.binary()}
    )
    return _apply_document_udf(digest_arrays, pa.list_(entry_type), document)


def create_merge_patch(old: Column, new: Column) -> Column:
    """Return the RFC 7386 ``patch`` from ``old`` to ``new`` and a ``lossless`` flag.

    A merge patch treats null as a deletion, so it cannot set a member to JSON null.
    """

    def build_patch(before: dict, after: dict) -> tuple[dict, bool]:
        patch = dict.fromkeys(before.keys() - after.keys())
        lossless = True
        for name, value in after.items():
            if name in before and canonical_text(before[name]) == canonical_text(value):
                continue
            if isinstance(value, dict):
                base = before[name] if isinstance(before.get(name), dict) else {}
                patch[name], member_lossless = build_patch(base, value)
            else:
                patch[name], member_lossless = value, value is not None
            lossless &= member_lossless
        return patch, lossless

    def build_patch_json(before: dict, after: dict) -> tuple[str, bool]:
        patch, lossless = build_patch(before, after)
        return canonical_text(patch), lossless

    return_type = pa.struct({"patch": pa.string(), "lossless": pa.bool_()})
    return _apply_document_udf(build_patch_json, return_type, old, new)


def walk_leaves(tree: dict, skipped: tuple[str, ...] = ()) -> Iterator[tuple[str, Any]]:
    """Yield the path and value of every leaf of a parsed document."""
    stack = [("", tree)]
    while stack:
        prefix, node = stack.pop()
        for name, value in node.items():
            path = prefix + name
            if path in skipped:
                continue
            if isinstance(value, dict) and value:
                stack.append((path + ".", value))
            else:
                yield path, value


def walk_values(tree: dict) -> list[tuple[str, Any]]:
    """Return the path and value of every node below the root; ``[]`` marks array elements."""
    nodes = list(tree.items())
    # Breadth-first traversal: the list doubles as the queue, so appended nodes are visited too.
    for path, value in nodes:
        if type(value) is dict:
            nodes += [(f"{path}.{name}", child) for name, child in value.items()]
        elif type(value) is list:
            element_path = path + "[]"
            nodes += [(element_path, child) for child in value]
    return nodes


def load(text: str) -> Any:
    """Parse JSON without losing numeric precision."""
    parse = partial(
        json.loads,
        text,
        parse_float=_parse_exact_number,
        parse_constant=_reject_constant,
    )
    try:
        return parse()
    except ValueError:
        # Python rejects integers with thousands of digits.
        return parse(parse_int=_parse_exact_number)


def load_document(text: str | None) -> dict | None:
    """Parse a document, returning ``None`` if the text is not a valid JSON object."""
    try:
        tree = load(text) if text else None
    except (ValueError, RecursionError):
        return None
    return tree if isinstance(tree, dict) else None


def canonical_text(value: Any) -> str:
    """Serialize a value from ``load`` to canonical text that matches Spark's output."""
    text = _serialize(value)
    if "\\u00" in text:
        text = _ESCAPE.sub(lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], text)
    return text if text.isascii() else text.encode(errors="replace").decode()


def _serialize(value: Any) -> str:
    if isinstance(value, ExactNumber):
        return value.text
    try:
        return _ENCODER.encode(value)
    except TypeError:
        # The fast encoder cannot serialize an ExactNumber, so recurse into its container.
        if isinstance(value, list):
            return "[" + ",".join(map(_serialize, value)) + "]"
        texts = (
            f"{_serialize(name)}:{_serialize(value[name])}" for name in sorted(value)
        )
        return "{" + ",".join(texts) + "}"


def _parse_exact_number(text: str) -> int | float | ExactNumber:
    """Parse a number into the cheapest type that serializes to its canonical text."""
    number = float(text)
    if repr(number) == text and "e" not in text and not number.is_integer():
        return number
    if _LARGE_EXPONENT.search(text):
        return ExactNumber(text)
    plain = format(Decimal(text), "f")
    plain = plain.rstrip("0").removesuffix(".") if "." in plain else plain
    return (
        ExactNumber(plain)
        if "." in plain or len(plain) > _MAX_INTEGER_DIGITS
        else int(plain)
    )


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _apply_document_udf(
    func: Callable[..., Any], return_type: pa.DataType, *texts: Column
) -> Column:
    """Apply ``func`` to each row's parsed ``texts``; return null if any is not a valid document."""

    def process_row(*row: str | None) -> Any:
        trees = [load_document(text) for text in row]
        return None if None in trees else func(*trees)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(process_row, *(column.to_pylist() for column in columns))),
            return_type,
        )

    return arrow_udf(process_batch, from_arrow_type(return_type))(*texts)
