"""Generate a small study registry of edge-case rows. All data is synthetic."""

import copy
import json
import random
from datetime import date, datetime, timedelta

from tests.brute_force import basics as b

CORE, DERIVED = b.COMPONENT_COLUMNS.values()
HOT_ID = "NCT10000000"
EDGE_CASE_IDS = [
    None,
    None,
    "",
    "nct10000001",
    "NCT10000001 ",
    "NCT10000001\n",
    "TEMP-7",
    "ﬁ",
    "😀",
]
STATUSES = ["RECRUITING", "COMPLETED", "SUSPENDED", "recruiting"]
DATES = [
    "2024-02-29",
    "2023-02-29",
    "2024-07",
    "2024",
    "2024-7-1",
    "2024-07-01T10:00",
    " 2024-07",
]
# Strings in angle brackets are serialized as unquoted JSON numbers.
NUMBERS = [
    "<1e3>",
    "<1.50>",
    "<-0.0>",
    "<2.5E-7>",
    "<12345678901234567890.1230>",
    "<10>",
    "<9>",
]
EDGE_CASE_VALUES = [
    *NUMBERS,
    *(
        None,
        True,
        False,
        1,
        0,
        "1",
        "",
        "null",
        [],
        {},
        [None],
        [[2, 1], {}],
        {"a": None},
    ),
    *('say "hi"\\\n\t', "é😀 ", "￿", '{"id": "pasted", "n": 1e3}', {"z": 1, "B": {}}),
]
# Deliberately invalid JSON documents.
INVALID_DOCUMENTS = [
    None,
    "",
    "[]",
    "7",
    '{"a":',
    '{"a":1} tail',
    "{'a':1}",
    '{"a":NaN}',
    "{},{}",
]


def make_study_json(
    nct_id,
    version_holder="2026-01-01",
    status="RECRUITING",
    conditions=("D1",),
    **identification,
):
    """Return a minimal study document as a JSON string."""
    document = {
        "protocolSection": {
            "identificationModule": {"nctId": nct_id, **identification},
            "statusModule": {"overallStatus": status},
        },
        "derivedSection": {
            "miscInfoModule": {"versionHolder": version_holder},
            "conditionBrowseModule": {"meshes": [{"id": code} for code in conditions]},
        },
    }
    return json.dumps(document)


class EdgeCaseRegistry:
    """Generates all tables for a data folder from a random seed."""

    def __init__(self, seed, size=60):
        self.random = random.Random(seed)
        self.ids = [f"NCT{1000 + i % 3}{i:04d}" for i in range(size)] + EDGE_CASE_IDS
        self.documents = {nct_id: self.document(nct_id) for nct_id in self.ids}

    def tables(self):
        return {
            "study_files": self.files(),
            "study_snapshot": self.snapshot(),
            "studies_core": self.stored("core"),
            "studies_derived": self.stored("derived"),
            "pending_upserts": self.with_repeats(
                [self.upsert(k) for k in self.some_ids(0.5) * 2]
            ),
            "pending_deletions": self.with_repeats(
                [self.deletion(k) for k in self.some_ids(0.2)]
            ),
            "pending_versions": [
                {"version_holder_json": b.build_envelope(make_study_json("", version))}
                for version in (None, "b", "a")
            ],
            "snapshot_history": self.history(),
            "change_log": self.log(),
        }

    def chance(self, probability):
        return self.random.random() < probability

    def pick(self, options):
        return copy.deepcopy(self.random.choice(options))

    def several(self, factory, max_count=3):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def some_ids(self, fraction):
        return [nct_id for nct_id in self.ids if self.chance(fraction)]

    def with_repeats(self, rows):
        rows = rows + [row for row in rows if self.chance(0.1)]
        self.random.shuffle(rows)
        return rows

    def term(self):
        code = self.pick(
            ["D1", "D2", "d2", "D10", "All", "é", "😀", "￿", "<10>", "<9>", "9"]
        )
        abbrev = self.pick("ABC")
        label_field = self.pick(["term", "name"])
        return {"id": code, "abbrev": abbrev, label_field: self.pick("xy")}

    def document(self, nct_id):
        randrange = self.random.randrange
        protocol = {
            "identificationModule": {
                "nctId": nct_id,
                "briefTitle": f"Title {randrange(6)}",
                "orgStudyIdInfo": {"id": randrange(3)},
                "nctIdAliases": self.several(lambda: self.pick(self.ids), 2),
                "secondaryIdInfos": self.several(
                    lambda: {"id": self.pick([randrange(70), ""])}
                ),
            },
            "statusModule": {
                "overallStatus": self.pick(STATUSES),
                "startDateStruct": {"date": self.pick(DATES)},
            },
            "conditionsModule": {"keywords": self.several(lambda: self.pick("abc"))},
            "designModule": {
                "enrollmentInfo": {"count": self.pick([5, "07", "9" * 19, *NUMBERS])}
            },
            "contactsLocationsModule": {
                "locations": self.several(lambda: {"city": randrange(3)}, 2)
            },
        }
        derived = {
            m: {array: self.several(self.term) for array in b.BROWSE_ARRAYS}
            for m in b.BROWSE_MODULES
        }
        document = {
            "protocolSection": protocol,
            "derivedSection": derived,
            "hasResults": False,
        }
        for _ in range(randrange(5)):
            document = self.edited(document)
        return document

    def edited(self, document):
        """Return a copy with one random mutation at any depth.

        The mutation deletes a value, sets an edge-case value or reverses an array.
        """
        document = parent = copy.deepcopy(document)
        while True:
            keys = (
                [*parent, "extra"] if isinstance(parent, dict) else range(len(parent))
            )
            key = self.random.choice(keys)
            child = parent.get(key) if isinstance(parent, dict) else parent[key]
            if isinstance(child, list) and self.chance(0.4):
                child.reverse()
            elif isinstance(child, (dict, list)) and child and self.chance(0.85):
                parent = child
                continue
            elif child is not None and self.chance(0.3):
                del parent[key]
            else:
                parent[key] = self.pick(EDGE_CASE_VALUES)
            return document

    def text(self, document, version_holder=None, plain=False):
        """Serialize a document to JSON, setting ``versionHolder`` if it has a derived section.

        Unless ``plain`` is set, randomize the formatting and occasionally skip the version.
        """
        document = copy.deepcopy(document)
        if isinstance(document.get("derivedSection"), dict) and (
            plain or self.chance(0.95)
        ):
            document["derivedSection"]["miscInfoModule"] = {
                "versionHolder": version_holder
            }
        format_options = [{}, {"indent": 2}, {"sort_keys": True, "ensure_ascii": False}]
        text = json.dumps(
            document, **format_options[0 if plain else self.random.randrange(3)]
        )
        text = text.replace('"<', "").replace('>"', "")
        return text if plain or self.chance(0.8) else f"\r\n {text}\t\n"

    def perhaps_edited(self, nct_id, probability=0.4):
        document = self.documents[nct_id]
        return self.edited(document) if self.chance(probability) else document

    def snapshot(self):
        nct_ids = self.some_ids(0.75) + self.some_ids(0.1) + [HOT_ID] * 25
        rows = [
            {
                "nct_id": nct_id,
                "study_record": self.text(self.perhaps_edited(nct_id), "2026-03-03"),
            }
            for nct_id in nct_ids
        ]
        for i, nct_id in enumerate(
            nct_id for nct_id in self.ids * 2 if nct_id not in nct_ids
        ):
            rekeyed_record = self.text(
                self.edited(self.perhaps_edited(nct_id)), "2026-03-03"
            )
            rows.append({"nct_id": f"NCT2000{i:04d}", "study_record": rekeyed_record})
        return self.with_repeats(
            rows + [{"nct_id": "NCT30000000", "study_record": "{}"}]
        )

    def component(self, nct_id, name, edit_probability=0.2):
        text = self.text(
            self.perhaps_edited(nct_id, edit_probability), "old", plain=True
        )
        if self.chance(0.12):
            return self.pick(INVALID_DOCUMENTS)
        return text if self.chance(0.08) else b.component(text, name)

    def stored(self, name):
        nct_ids = self.some_ids(0.8) + self.some_ids(0.1) + [HOT_ID] * 20
        rows = [
            {"nct_id": nct_id, b.COMPONENT_COLUMNS[name]: self.component(nct_id, name)}
            for nct_id in nct_ids
        ]
        return self.with_repeats(rows)

    def column_list(self):
        return self.pick(
            [[CORE], [CORE], [DERIVED], [DERIVED, CORE], [], [None, CORE], ["other"]]
        )

    def upsert(self, nct_id):
        return {
            "nct_id": nct_id,
            CORE: self.component(nct_id, "core") or "",
            DERIVED: self.component(nct_id, "derived") or "",
            "version_holder_json": b.build_envelope(make_study_json(nct_id, "a")),
            "operation_type": self.pick(["INSERT", "UPDATE", "update"]),
            "core_changed": True,
            "derived_changed": False,
            "columns_to_update": self.column_list(),
        }

    def deletion(self, nct_id):
        columns = self.pick([None, [CORE], [CORE, DERIVED]])
        return {
            "nct_id": nct_id,
            "operation_type": "DELETE",
            "columns_to_update": columns,
        }

    def history(self):
        versions_by_download = [
            [None],
            ["b"],
            ["c"],
            ["c"],
            ["d", "D"],
            ["a", None],
            [None],
            [7],
            ["e"],
            ["f"],
        ]
        rows, current_docs = [], dict(self.documents)
        for i, versions in enumerate(versions_by_download):
            download_date = date(2026, 1, 1) + timedelta(3 * i)
            for nct_id in self.some_ids(0.3):
                current_docs[nct_id] = self.pick(
                    [self.edited(current_docs[nct_id]), self.documents[nct_id]]
                )
            nct_ids = {5: self.some_ids(0.5), 7: [None] * 5}.get(i, self.some_ids(0.96))
            for nct_id in nct_ids + nct_ids[:1] * 10:
                text = self.text(current_docs[nct_id], self.pick(versions))
                rows.append(
                    {
                        "download_date": download_date,
                        "nct_id": nct_id,
                        "study_record": text,
                    }
                )
        return self.with_repeats(rows)

    def log(self):
        # Period boundaries, plus times in New York's DST gap and overlap.
        edge_case_times = [
            datetime(2025, 7, 1),
            datetime(2025, 10, 1),
            datetime(2025, 12, 30),
        ]
        edge_case_times += [datetime(2025, 3, 9, 2, 30), datetime(2025, 11, 2, 1, 30)]
        nct_ids = [self.pick(self.ids) for _ in range(500)] + [HOT_ID] * 250
        rows = []
        for change_id, nct_id in zip(
            self.random.sample(range(-50, 5000), len(nct_ids)), nct_ids
        ):
            random_time = datetime(2025, 1, 1) + timedelta(
                days=self.random.random() * 365
            )
            changed_at = self.pick(edge_case_times) if self.chance(0.4) else random_time
            changed_at += timedelta(microseconds=self.pick([0, 0, -1, 1, 2400 * 10**6]))
            operation = self.pick(["INSERT", "DELETE", *["UPDATE"] * 5])
            random_status_json = make_study_json(
                nct_id, status=self.pick(STATUSES[:3] + [None])
            )
            rows.append(
                {
                    "change_id": change_id,
                    "nct_id": nct_id,
                    "version_holder": self.pick([str(changed_at.date())] * 5 + [None]),
                    "operation_type": operation,
                    "columns_to_update": (
                        None if self.chance(0.05) else self.column_list()
                    ),
                    CORE: (
                        random_status_json
                        if self.chance(0.5)
                        else self.component(nct_id, "core")
                    ),
                    DERIVED: self.component(nct_id, "derived"),
                    "changed_at": changed_at,
                    "received_at": changed_at
                    + timedelta(self.pick([0, 1, 30]), 0, self.pick([0, 1])),
                }
            )
        return self.with_repeats(rows)

    def files(self):
        def sample_json(plain=False):
            return self.text(self.documents[self.pick(self.ids)], "2026-03-03", plain)

        path_templates = [
            "s/{}.json",
            "s/{}.json",
            "{}.json",
            "s/t/{}.json",
            "s/{}.JSON",
            "s/{}.json.bak",
        ]
        path_templates += [
            "_s/.{}.json",
            "NCT9999/x{}_NCT1001.json",
            "s/{0}-{0}.json",
            "s/{}.gz.json",
        ]
        rows = []
        for i in range(80):
            valid = [
                sample_json(),
                sample_json(),
                f"{sample_json(True)}\r\n \r\n{sample_json(True)}\n",
                " \n",
                "{}",
            ]
            invalid = [
                f"{sample_json(True)}\n{{\n",
                sample_json()[:-9],
                "﻿" + sample_json(),
                *INVALID_DOCUMENTS[1:],
            ]
            content = self.pick(valid if self.chance(0.7) else invalid)
            path = self.pick(path_templates).format(f"NCT100{i % 3}{i:04d}")
            rows.append({"file_path": path, "content": content})
        return rows
