"""Aggregations over the condition and intervention terms the registry uses to index studies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    when,
)

from studymirror.functions.columns import record
from studymirror.functions.documents import codes
from studymirror.functions.json_values import PARSED_COLUMN, text_at, with_parsed
from studymirror.layout import (
    CONDITION_TERMS_PATH,
    INTERVENTION_TERMS_PATH,
    STATUS_PATH,
    STUDY_LAYOUT,
    DocumentLayout,
)
from studymirror.operators.documents import parse_per_study
from studymirror.operators.merge import deduplicate_feed, lookup_stored_rows
from studymirror.operators.skew import with_shuffle_hint
from studymirror.schema import CORE, DERIVED, DOCUMENT, KEY, PAYLOAD


def term_counts(
    derived: DataFrame, array_path: str = CONDITION_TERMS_PATH
) -> DataFrame:
    """Count the ``studies`` for each term ``code``."""
    studies = parse_per_study(
        derived, DERIVED.column, codes=codes(PARSED_COLUMN, array_path)
    )
    terms = studies.select(explode("codes").alias("code"))
    return terms.groupBy("code").agg(count("*").alias("studies"))


def compute_term_count_deltas(
    derived: DataFrame, feed: DataFrame, array_path: str = CONDITION_TERMS_PATH
) -> DataFrame:
    """Compute a feed's net ``change`` to ``term_counts``, parsing only studies in the feed."""
    stored = lookup_stored_rows(derived.select(KEY, DERIVED.column), feed)
    delta_structs = array(
        record(text=col(DERIVED.column), change=lit(-1)),
        record(text=when(~col("deletes"), col(PAYLOAD)), change=lit(1)),
    )
    payloads = (
        deduplicate_feed(feed)
        .join(with_shuffle_hint(stored), KEY, "left")
        .select(inline(delta_structs))
    )
    term_code = explode(codes(PARSED_COLUMN, array_path)).alias("code")
    terms = with_parsed(payloads, "text").select(term_code, "change")
    return terms.groupBy("code").agg(F.sum("change").alias("change"))


def count_browse_term_changes(
    snapshot: DataFrame, derived: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Count the studies that gained, lost or kept each term, omitting terms with no changes."""
    paths = list(layout.unordered_arrays)
    terms = array(*(codes(PARSED_COLUMN, path, layout) for path in paths))
    old_terms = parse_per_study(derived, DERIVED.column, old=terms)
    new_terms = parse_per_study(snapshot, DOCUMENT, new=terms)
    codes_by_change = {
        "gained": array_except("new", "old"),
        "lost": array_except("old", "new"),
        "kept": array_intersect("old", "new"),
    }
    change_structs = array(
        *(
            record(fate=lit(change), codes=term_codes)
            for change, term_codes in codes_by_change.items()
        )
    )
    return (
        new_terms.join(with_shuffle_hint(old_terms), KEY)
        .select(inline(arrays_zip(lit(paths).alias("array_path"), "old", "new")))
        .select("array_path", inline(change_structs))
        .select("array_path", "fate", explode("codes").alias("code"))
        .groupBy("array_path", "code")
        .agg(
            *(
                count_if(col("fate") == change).alias(change)
                for change in codes_by_change
            )
        )
        .filter(col("gained") + col("lost") > 0)
    )


def count_condition_intervention_pairs(
    core: DataFrame, derived: DataFrame
) -> DataFrame:
    """Count total and recruiting studies for each co-occurring condition and intervention."""
    terms = parse_per_study(
        derived,
        DERIVED.column,
        conditions=codes(PARSED_COLUMN, CONDITION_TERMS_PATH),
        interventions=codes(PARSED_COLUMN, INTERVENTION_TERMS_PATH),
    )
    is_recruiting = text_at(PARSED_COLUMN, STATUS_PATH) == "RECRUITING"
    recruiting_flags = parse_per_study(core, CORE.column, is_recruiting=is_recruiting)
    # Pairs are generated per study and partially aggregated in each task, so even a common
    # condition shuffles few rows.
    return (
        terms.join(with_shuffle_hint(recruiting_flags), KEY, "left")
        .withColumn("condition_code", explode("conditions"))
        .withColumn("intervention_code", explode("interventions"))
        .groupBy("condition_code", "intervention_code")
        .agg(count("*").alias("studies"), count_if("is_recruiting").alias("recruiting"))
    )
