"""Reference implementations of the change-log queries."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise
from statistics import mean

from tests.brute_force import basics as b

QUARTER_START = datetime(2025, 7, 1)
CUTOFF = datetime(2025, 10, 1)


def deduplicate_changes(tables):
    return list({row["change_id"]: row for row in tables["change_log"]}.values())


def changes(tables):
    valid_rows = [
        row for row in deduplicate_changes(tables) if row["nct_id"] is not None
    ]
    return sorted(valid_rows, key=lambda row: (row["changed_at"], row["change_id"]))


def group_changes_by_study(tables):
    return b.group_by(changes(tables), "nct_id").values()


def deletes(row):
    return row["operation_type"] == "DELETE"


def replay(tables, cutoff=datetime.max):
    """Map each non-deleted (component, study ID) to its latest change before ``cutoff``."""
    state = {}
    for row in changes(tables):
        for component in b.COMPONENT_COLUMNS if row["changed_at"] < cutoff else ():
            if deletes(row):
                state.pop((component, row["nct_id"]), None)
            elif b.names(row, component):
                state[component, row["nct_id"]] = row
    return state


def replica_rows(tables):
    for (component, key), row in replay(tables).items():
        yield component, key, row[b.COMPONENT_COLUMNS[component]], row[
            "change_id"
        ], row["version_holder"]


def daily_pattern_counts(tables):
    late_flags = defaultdict(list)
    for row in deduplicate_changes(tables):
        pattern = b.classify_change_pattern(
            b.names(row, "core"), b.names(row, "derived")
        )
        group_key = (row["changed_at"].date(), "DELETE" if deletes(row) else pattern)
        late_flags[group_key].append(
            row["received_at"] - row["changed_at"] > timedelta(hours=24)
        )
    return [
        (*group_key, len(flags), sum(flags)) for group_key, flags in late_flags.items()
    ]


def amended_after_cutoff(tables):
    """Map each study that exists at the cutoff to whether its core is updated in the next 90 days."""
    outcomes = {}
    for history in group_changes_by_study(tables):
        past = [row for row in history if row["changed_at"] < CUTOFF]
        if past and not deletes(past[-1]):
            window_rows = [
                r
                for r in history[len(past) :]
                if r["changed_at"] < CUTOFF + timedelta(90)
            ]
            updates = [row for row in window_rows if row["operation_type"] == "UPDATE"]
            outcomes[past[-1]["nct_id"]] = any(b.names(row, "core") for row in updates)
    return outcomes


def change_log_sequence_audit(tables):
    for history in group_changes_by_study(tables):
        previous_operation = None
        for row in history:
            if (row["operation_type"] == "INSERT") == (
                previous_operation in ("INSERT", "UPDATE")
            ):
                yield row["change_id"], row["nct_id"], row[
                    "operation_type"
                ], previous_operation
            previous_operation = row["operation_type"]


def state_as_of_version(tables):
    versioned_rows = [
        row for row in changes(tables) if row["version_holder"] is not None
    ]
    timestamps = [
        row["changed_at"]
        for row in versioned_rows
        if row["version_holder"] <= "2025-06-30"
    ]
    state = (
        replay(tables, max(timestamps) + timedelta(microseconds=1))
        if timestamps
        else {}
    )
    return [
        (*key, row[b.COMPONENT_COLUMNS[key[0]]], row["version_holder"])
        for key, row in state.items()
    ]


def squash_change_log(tables):
    old, new = (
        {
            key: row[b.COMPONENT_COLUMNS[key[0]]]
            for key, row in replay(tables, cutoff).items()
        }
        for cutoff in (QUARTER_START, CUTOFF)
    )
    for key in old.keys() | new.keys():
        if old.get(key, b.ABSENT) != new.get(key, b.ABSENT):
            operation = (
                "INSERT" if key not in old else "DELETE" if key not in new else "UPDATE"
            )
            yield *key, operation, new.get(key)


def expire_change_log(tables):
    baseline_ids = {row["change_id"] for row in replay(tables, CUTOFF).values()}
    for row in changes(tables):
        if row["changed_at"] >= CUTOFF:
            yield row["change_id"], row["nct_id"], "recent"
        elif row["change_id"] in baseline_ids:
            yield row["change_id"], row["nct_id"], "baseline"


def change_trend(tables):
    daily_groups = groupby(changes(tables), lambda row: row["changed_at"].date())
    by_day = {day: list(rows) for day, rows in daily_groups}
    active_flags, daily_counts = {}, []
    for offset in range((max(by_day) - min(by_day)).days + 1 if by_day else 0):
        day = min(by_day) + timedelta(offset)
        rows = by_day.get(day, [])
        active_flags.update((row["nct_id"], not deletes(row)) for row in rows)
        daily_counts.append(len(rows))
        operations = Counter(row["operation_type"] for row in rows)
        counts = [operations[operation] for operation in ("INSERT", "UPDATE", "DELETE")]
        writes = [
            sum(b.names(r, component) and not deletes(r) for r in rows)
            for component in b.COMPONENT_COLUMNS
        ]
        yield day, *counts, *writes, float(mean(daily_counts[-7:])), sum(
            active_flags.values()
        )


def most_changed_studies(tables):
    updates = [row for row in changes(tables) if row["operation_type"] == "UPDATE"]
    for month, rows in groupby(
        updates, lambda row: row["changed_at"].date().replace(day=1)
    ):
        by_study = b.group_by(rows, "nct_id")
        for rank, key in enumerate(
            sorted(by_study, key=lambda k: (-len(by_study[k]), k))[:10], 1
        ):
            core_updates = sum(b.names(row, "core") for row in by_study[key])
            yield month, rank, key, len(by_study[key]), core_updates


def changed_field_ranking(tables):
    keys_by_path = defaultdict(list)
    for history in group_changes_by_study(tables):
        for before, after in pairwise(history):
            old = b.parse(before["core_study_record"])
            new = b.parse(after["core_study_record"])
            if after["operation_type"] == "UPDATE" and None not in (old, new):
                for path, *_ in b.diff_leaves(old, new):
                    keys_by_path[path].append(after["nct_id"])
    for path, keys in keys_by_path.items():
        rank = 1 + sum(
            len(other_keys) > len(keys) for other_keys in keys_by_path.values()
        )
        yield path, len(keys), len(set(keys)), rank


def reverted_changes(tables):
    for history in group_changes_by_study(tables):
        for component, column in b.COMPONENT_COLUMNS.items():
            events = [row for row in history if deletes(row) or b.names(row, component)]
            for original, reverted, row in zip(events, events[1:], events[2:]):
                payloads = [
                    None if deletes(r) else r[column] for r in (original, reverted, row)
                ]
                if row["operation_type"] != "UPDATE" or None in payloads:
                    continue
                if payloads[0] == payloads[2] != payloads[1]:
                    seconds = (row["changed_at"] - reverted["changed_at"]) // timedelta(
                        seconds=1
                    )
                    yield row["change_id"], component, row["nct_id"], reverted[
                        "change_id"
                    ], seconds


def reinstated_studies(tables):
    for history in group_changes_by_study(tables):
        last_core = None
        for previous, row in pairwise(history):
            if not deletes(previous):
                last_core = previous["core_study_record"]
            elif not deletes(row):
                core = row["core_study_record"]
                is_unchanged = None if None in (core, last_core) else core == last_core
                days = (row["changed_at"].date() - previous["changed_at"].date()).days
                yield row["change_id"], row["nct_id"], previous[
                    "change_id"
                ], days, is_unchanged


def status_transitions(tables):
    def get_status(row):
        return (
            None
            if deletes(row)
            else b.get_text(b.parse(row["core_study_record"]), b.STATUS_PATH)
        )

    transitions = defaultdict(list)
    for history in group_changes_by_study(tables):
        status_rows = [row for row in history if get_status(row) is not None]
        for start, end in pairwise(
            next(run) for _, run in groupby(status_rows, get_status)
        ):
            days = (end["changed_at"] - start["changed_at"]) / timedelta(days=1)
            transitions[get_status(start), get_status(end)].append(
                (end["nct_id"], days)
            )
    for transition, occurrences in transitions.items():
        yield *transition, len(occurrences), len(dict(occurrences)), mean(
            days for _, days in occurrences
        )
