"""Shared helpers for parsing documents, extracting components and deduplicating by ID."""

import copy
import hashlib
import json
import re
from collections import defaultdict
from decimal import Decimal

ABSENT = object()
JSON_WHITESPACE = " \t\r\n"
KEY_PATH = "protocolSection.identificationModule.nctId"
STAMP_PATH = "derivedSection.miscInfoModule.versionHolder"
STATUS_PATH = "protocolSection.statusModule.overallStatus"
BROWSE_MODULES = ("conditionBrowseModule", "interventionBrowseModule")
BROWSE_ARRAYS = ("meshes", "ancestors", "browseLeaves", "browseBranches")
ARRAY_PATHS = [
    f"{module}.{array}" for module in BROWSE_MODULES for array in BROWSE_ARRAYS
]
COMPONENT_COLUMNS = {
    "core": "core_study_record",
    "derived": "derived_section_norm_json",
}


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text, parse_int=Decimal, parse_float=Decimal, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def canonical(value):
    if value is ABSENT:
        return None
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{canonical(k)}:{canonical(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, Decimal):
        formatted = format(value, "f")
        formatted = formatted.rstrip("0").rstrip(".") if "." in formatted else formatted
        return "0" if formatted == "-0" else formatted
    return json.dumps(value, ensure_ascii=False)


def get_path(value, path):
    for field in path.split("."):
        if not isinstance(value, dict) or field not in value:
            return ABSENT
        value = value[field]
    return value


def get_text(value, path):
    field_value = get_path(value, path)
    if field_value is None or field_value is ABSENT:
        return None
    return field_value if isinstance(field_value, str) else canonical(field_value)


def get_list(value, path):
    field_value = get_path(value, path)
    return field_value if isinstance(field_value, list) else []


def without(document, *paths):
    document = copy.deepcopy(document)
    for path in paths:
        parent_path, _, field = path.rpartition(".")
        parent = get_path(document, parent_path) if parent_path else document
        if isinstance(parent, dict):
            parent.pop(field, None)
    return document


def get_code_field(array_path):
    return "abbrev" if array_path.endswith("browseBranches") else "id"


def sort_browse_array(array, array_path):
    def sort_key(element):
        code = get_path(element, get_code_field(array_path))
        is_missing = code is None or code is ABSENT
        return is_missing, "" if is_missing else canonical(code), canonical(element)

    return sorted(array, key=sort_key)


def codes(document, array_path):
    array = get_list(document, f"derivedSection.{array_path}")
    return {get_text(element, get_code_field(array_path)) for element in array} - {None}


def component(text, component_name):
    document = parse(text)
    if document is None:
        return None
    if component_name == "core":
        return canonical(without(document, "derivedSection"))
    section = without(document, STAMP_PATH).get("derivedSection")
    for module in BROWSE_MODULES:
        if isinstance(get_path(section, module), dict):
            section[module] = {
                field: (
                    sort_browse_array(v, field)
                    if field in BROWSE_ARRAYS and isinstance(v, list)
                    else v
                )
                for field, v in section[module].items()
                if v is not None
            }
    return canonical({"derivedSection": section})


def components(text):
    return component(text, "core"), component(text, "derived")


def stamp(text):
    return get_text(parse(text), STAMP_PATH)


def build_envelope(text):
    value = canonical(get_path(parse(text), STAMP_PATH)) or "null"
    return '{"derivedSection":{"miscInfoModule":{"versionHolder":%s}}}' % value


def apply_merge_patch(target, patch):
    if not isinstance(patch, dict):
        return patch
    result = dict(target) if isinstance(target, dict) else {}
    for field, value in patch.items():
        if value is None:
            result.pop(field, None)
        else:
            result[field] = apply_merge_patch(result.get(field), value)
    return result


def leaves(value, prefix=""):
    flattened = {}
    for field, child in value.items():
        if isinstance(child, dict) and child:
            flattened.update(leaves(child, f"{prefix}{field}."))
        else:
            flattened[prefix + field] = child
    return flattened


def diff_leaves(old, new):
    old, new = leaves(old), leaves(new)
    for path in old.keys() | new.keys():
        before = canonical(old.get(path, ABSENT))
        after = canonical(new.get(path, ABSENT))
        if before != after:
            yield path, before, after


def iter_typed_values(value, path=""):
    """Recursively yield (path, JSON type name, value) for every node nested in ``value``."""
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        Decimal: "number",
        bool: "boolean",
    }
    if path:
        yield path, type_names.get(type(value), "null"), value
    if isinstance(value, dict):
        for field, child in value.items():
            yield from iter_typed_values(child, f"{path}.{field}" if path else field)
    if isinstance(value, list):
        for child in value:
            yield from iter_typed_values(child, path + "[]")


def md5(text):
    return None if text is None else hashlib.md5(text.encode()).hexdigest()


def bucket(key):
    return key[:7] if key and re.match("NCT[0-9]{4}", key) else "other"


def group_by(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def max_text_by_id(rows, column):
    """Return the lexicographic maximum of ``column`` for each non-null study ID."""
    return {
        key: max(
            (row[column] for row in group),
            key=lambda text: (text is not None, text or ""),
        )
        for key, group in group_by(rows, "nct_id").items()
        if key is not None
    }


def stored(tables, component_name):
    return max_text_by_id(
        tables[f"studies_{component_name}"], COMPONENT_COLUMNS[component_name]
    )


def listed(tables):
    return max_text_by_id(tables["study_snapshot"], "study_record")


def names(row, component_name):
    return COMPONENT_COLUMNS[component_name] in (row["columns_to_update"] or [])


def classify_change_pattern(core_changed, derived_changed, default="UNKNOWN"):
    return [[default, "DERIVED_ONLY"], ["CORE_ONLY", "BOTH"]][core_changed][
        derived_changed
    ]
