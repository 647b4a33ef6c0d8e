"""Read schemaless JSON inside the JVM using Spark's variant type.

A *document* is text that is exactly one JSON object. The *canonical text* of a value has no
whitespace outside strings, members sorted by name and numbers in plain decimal notation, so two
values are equal if and only if their canonical texts are. Numbers keep full precision; those with
an exponent beyond 999 are left as written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    get_json_object,
    is_variant_null,
    length,
    lit,
    map_entries,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from studymirror.functions.columns import evaluate_once, let, record

PARSED_COLUMN = "parsed"

_WHITESPACE = " \t\r\n"
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"
_INEXACT_NUMBER_PATTERN = r"[0-9](?:[eE][-+]?[0-9]+[\s,\]}]|[.0-9]{38})"
_JSON_TOKEN_PATTERN = (
    r'(?s)"(?:[^"\\]++|\\.)*+"?|[-0-9][-+.0-9eE]*+(?:\s*+:)?|[^-"0-9]++'
)
_NUMBER_PATTERN = r"\A(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([-+]?0*[0-9]{1,3}))?\z"
_LONG_NUMBER_PATTERN = (
    r"\A(?=.{39}|.*[eE])-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?\z"
)
_MAYBE_NON_STRING_PATTERN = (
    r"\A(?:[\[{]|(?:true|false|null|-?[.0-9]+(?:E-?[0-9]+)?)\z|.{0,2}Infinity)"
)
# Numbers too long for a variant are stored as strings delimited by these Unicode noncharacters.
_OPENING_TAG = "\ufdd0\ufde7\ufdd3"
_CLOSING_TAG = "\ufdd1\ufde7\ufdd3"


def strip(text: Column) -> Column:
    """Trim leading and trailing JSON whitespace."""
    return btrim(text, lit(_WHITESPACE))


def parse_document(text: Column) -> Column:
    """Parse a document into a variant, returning null for any other text.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text
    is wrapped in an array with its own hash as a sentinel second element. The parser reads the
    sentinel at that position only if the text contains exactly one value.
    """
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["),
        _preserve_number_precision(text),
        lit(","),
        sentinel.cast("string"),
        lit("]"),
    )

    def unwrap(pair: Column) -> Column:
        sentinel_matches = try_variant_get(pair, "$[1]", "bigint") == sentinel
        return when(sentinel_matches, try_variant_get(pair, "$[0]", "variant"))

    return when(text.rlike(_OBJECT_START_PATTERN), let(try_parse_json(wrapped), unwrap))


def with_parsed(rows: DataFrame, text_column: str) -> DataFrame:
    """Parse the document in ``text_column`` once per row and add it as ``PARSED_COLUMN``."""
    return evaluate_once(rows, **{PARSED_COLUMN: parse_document(col(text_column))})


def member(value: Column | str, path: str) -> Column:
    """Return the variant at a dotted path; null if the path is missing or crosses a non-object."""
    return get_child(value, *path.split("."))


def get_child(value: Column | str, *names: str) -> Column:
    """Like ``member``, but takes separate path segments, which may contain dots."""
    subscripts = "".join(
        f'["{name}"]' if "'" in name else f"['{name}']" for name in names
    )
    return try_variant_get(value, f"${subscripts}", "variant")


def peek_path(document: Column, path: str) -> Column:
    """Extract the variant at ``path`` from text that is known to be a valid document.

    Strings are extracted by a streaming scan, at a quarter of the cost of parsing. The document is
    parsed only if the value may be of another type. JSON null may be returned as SQL null.
    """

    def to_variant(extracted: Column) -> Column:
        parsed = member(parse_document(document), path)
        return when(extracted.rlike(_MAYBE_NON_STRING_PATTERN), parsed).otherwise(
            extracted.cast("variant")
        )

    return let(get_json_object(document, f"$.{path}"), to_variant)


def canonical(value: Column | str) -> Column:
    """Serialize a variant to canonical text: strings stay quoted and JSON null is ``null``."""
    return _strip_number_tags(to_json(value))


def as_text(value: Column) -> Column:
    """Return strings unquoted and other values as canonical text; null if missing or JSON null."""
    return _strip_number_tags_from_text(try_variant_get(value, "$", "string"))


def text_at(value: Column | str, path: str) -> Column:
    """Return the value at a dotted path as text."""
    return as_text(member(value, path))


def json_null_to_null(value: Column) -> Column:
    """Convert JSON null to SQL null, leaving other variants unchanged."""
    return when(~is_variant_null(value), value)


def is_of_type(value: Column, variant_type: str) -> Column:
    """Check whether a variant is a scalar of the given type, such as ``STRING`` or ``BOOLEAN``."""
    return (schema_of_variant(value) == variant_type) & ~contains_long_number(
        to_json(value)
    )


def contains_long_number(serialized: Column) -> Column:
    """Check for a tagged long number in a variant serialized without using ``canonical``."""
    return serialized.contains(_OPENING_TAG)


def array_elements(value: Column) -> Column:
    """Return a JSON array's elements as an array of variants; null for a non-array."""
    return try_variant_get(value, "$", "array<variant>")


def members(value: Column) -> Column:
    """Return an object's members as (key, value) structs sorted by key; null for a non-object."""
    return map_entries(try_variant_get(value, "$", "map<string,variant>"))


def extract_element_fields(array: Column, *names: str) -> Column:
    """Return a struct of the named members, as text, per array element; null for a non-array."""
    fields = ", ".join(f"`{name}`: string" for name in dict.fromkeys(names))
    structs = try_variant_get(array, "$", f"array<struct<{fields}>>")
    return transform(
        structs,
        lambda x: record(**{n: _strip_number_tags_from_text(x[n]) for n in names}),
    )


def distinct_member_values(array: Column, name: str) -> Column:
    """Return a member's distinct non-null texts across array elements; empty for a non-array."""
    texts = array_compact(extract_element_fields(array, name)[name])
    return coalesce(array_distinct(texts), F.array())


def _preserve_number_precision(text: Column) -> Column:
    """Expand scientific notation in JSON text and encode long numbers as tagged strings.

    A variant preserves plain decimals of up to 38 digits and converts any other number to a double.
    Only the rare texts that may contain such a number are tokenized.
    """
    tokens = regexp_extract_all(text, lit(_JSON_TOKEN_PATTERN), 0)
    rewritten = array_join(
        transform(transform(tokens, _to_plain_decimal), _tag_if_long), ""
    )
    return when(text.rlike(_INEXACT_NUMBER_PATTERN), rewritten).otherwise(text)


def _to_plain_decimal(token: Column) -> Column:
    sign, integer, fraction, exponent = (
        regexp_extract(token, _NUMBER_PATTERN, n) for n in (1, 2, 3, 4)
    )
    shift = coalesce(exponent.try_cast("int"), lit(0))
    padding = repeat(lit("0"), F.abs(shift) + 1)
    point_pos = length(integer) + shift + F.abs(shift) + 2
    padded = overlay(
        concat(padding, integer, fraction, padding), lit("."), point_pos, 0
    )
    plain = regexp_replace(rtrim(padded, lit("0")), r"\A0+(?=[0-9])|\.\z", "")
    return when(token.rlike(_NUMBER_PATTERN), concat(sign, plain)).otherwise(token)


def _tag_if_long(token: Column) -> Column:
    return regexp_replace(
        token, _LONG_NUMBER_PATTERN, f'"{_OPENING_TAG}$0{_CLOSING_TAG}"'
    )


def _strip_number_tags(text: Column, quote: str = '"') -> Column:
    return replace(replace(text, lit(quote + _OPENING_TAG)), lit(_CLOSING_TAG + quote))


def _strip_number_tags_from_text(text: Column) -> Column:
    """Strip tags after a string cast, which quotes nested long numbers but not top-level ones."""
    return _strip_number_tags(_strip_number_tags(text), quote="")
