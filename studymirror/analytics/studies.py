"""Flatten commonly queried study fields into typed columns and tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    regexp_substr,
    transform,
    when,
)

from studymirror.functions.columns import record
from studymirror.functions.json_values import (
    PARSED_COLUMN,
    as_text,
    canonical,
    array_elements,
    is_of_type,
    member,
    text_at,
)
from studymirror.operators.documents import parse_per_study
from studymirror.schema import CORE, KEY

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}(?:-[0-9]{2})?\z"
_COUNT_PATTERN = r"\A[0-9]{1,18}\z"


def build_study_summary(core: DataFrame) -> DataFrame:
    """Return one typed row per stored core document. Malformed values become null."""

    def get_protocol_field(path: str) -> Column:
        return member(PARSED_COLUMN, f"protocolSection.{path}")

    def extract_match(path: str, pattern: str) -> Column:
        return regexp_substr(as_text(get_protocol_field(path)), lit(pattern))

    site_count = array_size(
        array_elements(get_protocol_field("contactsLocationsModule.locations"))
    )
    has_results = member(PARSED_COLUMN, "hasResults")
    columns = {
        "brief_title": as_text(get_protocol_field("identificationModule.briefTitle")),
        "overall_status": as_text(get_protocol_field("statusModule.overallStatus")),
        "lead_sponsor": as_text(
            get_protocol_field("sponsorCollaboratorsModule.leadSponsor.name")
        ),
        "study_type": as_text(get_protocol_field("designModule.studyType")),
        "start_date": extract_match(
            "statusModule.startDateStruct.date", _DATE_PATTERN
        ).try_cast("date"),
        "enrollment": extract_match(
            "designModule.enrollmentInfo.count", _COUNT_PATTERN
        ).cast("long"),
        "site_count": coalesce(site_count, lit(0)),
        "has_results": when(
            is_of_type(has_results, "BOOLEAN"), has_results.try_cast("boolean")
        ),
    }
    return parse_per_study(core, CORE.column, **columns)


def extract_study_details(core: DataFrame) -> DataFrame:
    """Extract sites, interventions and other lists from each core document as typed arrays."""

    def extract_structs(path: str, **extractors: Callable[[Column], Column]) -> Column:
        array = array_elements(member(PARSED_COLUMN, path))
        return transform(
            array,
            lambda x: record(
                **{name: extract(x) for name, extract in extractors.items()}
            ),
        )

    def string_field(path: str) -> Callable[[Column], Column]:
        return lambda element: text_at(element, path)

    def double_field(path: str) -> Callable[[Column], Column]:
        return lambda element: canonical(member(element, path)).try_cast("double")

    return parse_per_study(
        core,
        CORE.column,
        sites=extract_structs(
            "protocolSection.contactsLocationsModule.locations",
            name=string_field("facility"),
            city=string_field("city"),
            country=string_field("country"),
            latitude=double_field("geoPoint.lat"),
            longitude=double_field("geoPoint.lon"),
        ),
        interventions=extract_structs(
            "protocolSection.armsInterventionsModule.interventions",
            name=string_field("name"),
            kind=string_field("type"),
        ),
        conditions=extract_structs(
            "protocolSection.conditionsModule.conditions", name=as_text
        ),
        keywords=extract_structs(
            "protocolSection.conditionsModule.keywords", name=as_text
        ),
        outcomes=extract_structs(
            "resultsSection.outcomeMeasuresModule.outcomeMeasures",
            name=string_field("title"),
            kind=string_field("type"),
        ),
    )


def build_detail_tables(details: DataFrame) -> dict[str, DataFrame]:
    """Explode each ``extract_study_details`` array into a table with a 1-based ``position``."""
    position = (col("pos") + 1).alias("position")
    return {
        name: details.select(KEY, posexplode(name)).select(KEY, position, "col.*")
        for name in details.drop(KEY).columns
    }
