"""Schema-agnostic JSON transformations. Each takes a variant and returns canonical JSON text.

The structure of an edit is known when the plan is built, so it compiles to built-in expressions.
Only objects on an edited path are expanded; everything else is serialized unchanged.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    is_variant_null,
    lit,
    sort_array,
    to_json,
    transform,
    try_variant_get,
    when,
)

from studymirror.functions.columns import let, record
from studymirror.functions.json_trees import canonical_text, load
from studymirror.functions.json_values import (
    canonical,
    get_child,
    array_elements,
    contains_long_number,
    members,
    json_null_to_null,
)

Path = tuple[str, ...]

# Sorts after the canonical text of every JSON value.
_MISSING_CODE = "~"


@dataclass(frozen=True)
class NormalizationRules:
    """Rules for removing insignificant differences between JSON values."""

    ignored: frozenset[Path]
    unordered: frozenset[tuple[Path, str | None]]
    without_nulls: frozenset[Path]

    @classmethod
    def of(
        cls,
        ignored: Iterable[str] = (),
        unordered: Mapping[str, str | None] | Iterable[str] = (),
        without_nulls: Iterable[str] = (),
    ) -> NormalizationRules:
        """Build the rules from dotted paths.

        Args:
            ignored: Members to remove. Their parents are kept, even if left empty.
            unordered: Arrays to sort. Pass a mapping to also specify each array's sort key.
            without_nulls: Objects whose JSON-null members are removed.
        """
        sort_keys = (
            unordered if isinstance(unordered, Mapping) else dict.fromkeys(unordered)
        )
        return cls(
            frozenset(map(_split_path, ignored)),
            frozenset((_split_path(path), key) for path, key in sort_keys.items()),
            frozenset(map(_split_path, without_nulls)),
        )

    def names(self) -> list[str]:
        """Return the sorted names of the top-level members referenced by any rule."""
        paths = self.ignored | self.without_nulls | {path for path, _ in self.unordered}
        return sorted({path[0] for path in paths if path})

    def below(self, name: str) -> NormalizationRules:
        """Return the rules for member ``name``, with paths relative to that member."""
        return NormalizationRules(
            frozenset(path[1:] for path in self.ignored if path[:1] == (name,)),
            frozenset(
                (path[1:], key) for path, key in self.unordered if path[:1] == (name,)
            ),
            frozenset(path[1:] for path in self.without_nulls if path[:1] == (name,)),
        )


def normalize(value: Column, rules: NormalizationRules) -> Column:
    """Apply ``rules`` to ``value`` and return canonical text. Type mismatches are no-ops."""
    candidates = [
        sort_json_array(value, key) for path, key in rules.unordered if not path
    ]
    if rules.names() or () in rules.without_nulls:
        candidates.append(_normalize_object(value, rules))
    return coalesce(*candidates, canonical(value))


def sort_json_array(value: Column, sort_key: str | None = None) -> Column:
    """Sort a JSON array deterministically and return canonical text, or null for a non-array.

    Elements are sorted ascending by the canonical text of their ``sort_key`` member. Missing keys
    sort last, ties are broken by the element's own text, and duplicates are kept.
    """
    if sort_key is None:
        return _join_in_brackets(
            "[", sort_array(transform(array_elements(value), canonical)), "]"
        )

    def with_sort_key(element: Column) -> Column:
        key_text = canonical(json_null_to_null(get_child(element, sort_key)))
        return record(
            code=coalesce(key_text, lit(_MISSING_CODE)), text=canonical(element)
        )

    texts = sort_array(transform(array_elements(value), with_sort_key))["text"]
    return coalesce(
        _sort_string_objects(value, sort_key), _join_in_brackets("[", texts, "]")
    )


def set_members(value: Column, updates: Mapping[str, Column | None]) -> Column:
    """Set an object's members to the JSON texts in ``updates`` and return canonical text.

    ``None`` removes a member. A missing or non-object ``value`` is treated as ``{}``.
    """
    other_entries = F.filter(members(value), lambda entry: ~entry["key"].isin(*updates))
    unchanged = transform(
        other_entries, lambda e: record(key=e["key"], text=canonical(e["value"]))
    )
    updated = [
        record(key=lit(name), text=text)
        for name, text in updates.items()
        if text is not None
    ]
    entries = sort_array(concat(coalesce(unchanged, array()), array(*updated)))
    return _join_in_brackets(
        "{", transform(entries, lambda e: _format_member(e["key"], e["text"])), "}"
    )


def merge_patch(value: Column, patch: Any) -> Column:
    """Apply an RFC 7386 merge patch (parsed JSON) to ``value`` and return canonical text."""
    if not isinstance(patch, Mapping):
        return lit(canonical_text(load(json.dumps(patch))))
    updates = {
        name: (
            None if subpatch is None else merge_patch(get_child(value, name), subpatch)
        )
        for name, subpatch in patch.items()
    }
    return set_members(value, updates)


def nest_at_path(path: str, text: Column) -> Column:
    """Wrap ``text`` in nested JSON objects along a dotted path. SQL null becomes JSON null."""
    names = _split_path(path)
    prefix = "".join(f"{{{canonical_text(name)}:" for name in names)
    return concat(lit(prefix), coalesce(text, lit("null")), lit("}" * len(names)))


def _sort_string_objects(value: Column, sort_key: str) -> Column:
    """Sort an array of objects with only string values; return null for any other input.

    This is the fast path of ``sort_json_array`` for the common case: Spark serializes maps much
    faster than variants. Only JSON strings can be cast to binary, so any other value shows up as
    ``null`` in the serialized text.
    """

    def with_sort_key(element: Column) -> Column:
        text = coalesce(to_json(element), lit("null"))
        return record(code=to_json(array(element[sort_key])), text=text)

    binary_maps = try_variant_get(value, "$", "array<map<string,binary>>")
    sorted_entries = sort_array(
        transform(binary_maps.cast("array<map<string,string>>"), with_sort_key)
    )
    text = _join_in_brackets("[", sorted_entries["text"], "]")
    return let(text, lambda t: when(~t.contains("null") & ~contains_long_number(t), t))


def _normalize_object(value: Column, rules: NormalizationRules) -> Column:
    # Members with identical rules share one CASE branch, which keeps the plan small.
    names_by_rules = defaultdict(list)
    for name in rules.names():
        names_by_rules[rules.below(name)].append(name)

    def normalize_member(entry: Column) -> Column:
        name, child = entry["key"], entry["value"]
        text = canonical(child)
        for child_rules, names in names_by_rules.items():
            normalized = (
                None if () in child_rules.ignored else normalize(child, child_rules)
            )
            text = when(name.isin(names), normalized).otherwise(text)
        if () in rules.without_nulls:
            text = when(~is_variant_null(child), text)
        return _format_member(name, text)

    return _join_in_brackets("{", transform(members(value), normalize_member), "}")


def _format_member(name: Column, text: Column) -> Column:
    return concat(canonical(name.cast("variant")), lit(":"), text)


def _join_in_brackets(opening: str, texts: Column, closing: str) -> Column:
    """Join the non-null texts with commas and wrap the result in brackets."""
    return concat(lit(opening), array_join(texts, ","), lit(closing))


def _split_path(path: str) -> Path:
    return tuple(path.split("."))
