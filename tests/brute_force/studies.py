"""Brute-force reference implementations of queries on study attributes and relationships."""

import re
from collections import defaultdict
from datetime import date

from tests.brute_force import basics as b

IDENTIFICATION = "protocolSection.identificationModule"


def start_date(text):
    match = re.fullmatch("([0-9]{4})-([0-9]{2})(?:-([0-9]{2}))?", text or "")
    try:
        return date(*map(int, match.groups("1"))) if match else None
    except ValueError:
        return None


def study_summary_table(tables):
    for key, text in b.stored(tables, "core").items():
        if (document := b.parse(text)) is None:
            continue
        protocol = document.get("protocolSection")
        has_results = document.get("hasResults")
        enrollment = b.get_text(protocol, "designModule.enrollmentInfo.count") or ""
        yield (
            key,
            b.get_text(protocol, "identificationModule.briefTitle"),
            b.get_text(protocol, "statusModule.overallStatus"),
            b.get_text(protocol, "sponsorCollaboratorsModule.leadSponsor.name"),
            b.get_text(protocol, "designModule.studyType"),
            start_date(b.get_text(protocol, "statusModule.startDateStruct.date")),
            int(enrollment) if re.fullmatch("[0-9]{1,18}", enrollment) else None,
            len(b.get_list(protocol, "contactsLocationsModule.locations")),
            has_results if isinstance(has_results, bool) else None,
        )


def condition_intervention_pairs(tables):
    core = b.stored(tables, "core")
    flags_by_pair = defaultdict(list)
    for key, text in b.stored(tables, "derived").items():
        is_recruiting = (
            b.get_text(b.parse(core.get(key)), b.STATUS_PATH) == "RECRUITING"
        )
        for condition in b.codes(b.parse(text), "conditionBrowseModule.meshes"):
            for intervention in b.codes(
                b.parse(text), "interventionBrowseModule.meshes"
            ):
                flags_by_pair[condition, intervention].append(is_recruiting)
    return [(*pair, len(flags), sum(flags)) for pair, flags in flags_by_pair.items()]


def resolve_alias_chains(tables):
    alias_to_id = {}
    for row in tables["study_snapshot"] + tables["studies_core"]:
        key, text = row.values()
        for alias in b.get_list(b.parse(text), f"{IDENTIFICATION}.nctIdAliases"):
            if key is not None and isinstance(alias, str) and alias != key:
                alias_to_id[alias] = max(alias_to_id.get(alias, key), key)
    snapshot = b.listed(tables)
    for alias in alias_to_id:
        current_id, visited = alias, set()
        while current_id in alias_to_id and current_id not in visited:
            visited.add(current_id)
            current_id = alias_to_id[current_id]
        if current_id in visited:
            yield alias, None, None, False
        else:
            yield alias, current_id, len(visited), current_id in snapshot


def linked_study_groups(tables):
    groups = {key: {key} for key in b.listed(tables)}
    first_key_by_secondary_id = {}
    for row in tables["study_snapshot"]:
        key = row["nct_id"]
        for info in b.get_list(
            b.parse(row["study_record"]), f"{IDENTIFICATION}.secondaryIdInfos"
        ):
            if key is not None and (secondary_id := b.get_text(info, "id")):
                merged = (
                    groups[key]
                    | groups[first_key_by_secondary_id.setdefault(secondary_id, key)]
                )
                groups.update(dict.fromkeys(merged, merged))
    return [(key, min(group), len(group)) for key, group in groups.items()]


def study_detail_tables(tables):
    table_specs = {
        "sites": ("protocolSection.contactsLocationsModule.locations", "facility"),
        "interventions": (
            "protocolSection.armsInterventionsModule.interventions",
            "name",
        ),
        "conditions": ("protocolSection.conditionsModule.conditions", None),
        "keywords": ("protocolSection.conditionsModule.keywords", None),
        "outcomes": ("resultsSection.outcomeMeasuresModule.outcomeMeasures", "title"),
    }
    for key, text in b.stored(tables, "core").items():
        for table, (path, name_field) in table_specs.items():
            for position, element in enumerate(b.get_list(b.parse(text), path), 1):
                name = (
                    b.get_text(element, name_field)
                    if name_field
                    else b.get_text({"it": element}, "it")
                )
                element_type = (
                    b.get_text(element, "type")
                    if name_field in ("name", "title")
                    else None
                )
                site = element if table == "sites" else {}
                location = [b.get_text(site, "city"), b.get_text(site, "country")]
                coordinates = (
                    b.get_path(site, f"geoPoint.{axis}") for axis in ("lat", "lon")
                )
                location += [
                    float(n) if isinstance(n, b.Decimal) else None for n in coordinates
                ]
                yield table, key, position, name, element_type, *location
