"""Data quality checks for the raw archive: validation, reconciliation and revision detection."""

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.functions.text import parse_timestamp
from airlattice.operators.merge import flag_stored_matches
from airlattice.operators.records import TIME_SPAN, filter_to_time_spans
from airlattice.operators.responses import (
    ARCHIVE_PREFIX,
    archive_records,
    inspect_objects,
)
from airlattice.runtime import materialize
from airlattice.schemas import LOCATION, MAIN_INDEX, READING_KEY


def audit_objects(objects: DataFrame, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Add each object's replayability ``verdict``, location, and entry and record counts."""
    is_record = (
        f"size(entry.indexes) > 0 AND {parse_timestamp('entry.dateTime')} IS NOT NULL"
    )
    record_count = f"bigint(size(filter(hours, entry -> {is_record})))"
    with_counts = inspect_objects(objects, prefix).selectExpr(
        "*",
        "if(verdict IS NULL, bigint(size(hours)), NULL) AS hour_entries",
        f"if(verdict IS NULL, {record_count}, NULL) AS record_count",
    )
    return with_counts.selectExpr(
        *objects.columns,
        "coalesce(verdict, if(record_count = 0, 'no_records', 'ok')) AS verdict",
        *(f"if(verdict <> 'bad_body', NULL, {name}) AS {name}" for name in LOCATION),
        "hour_entries",
        "record_count",
    )


def reconcile(
    objects: DataFrame, readings: DataFrame, prefix: str = ARCHIVE_PREFIX
) -> DataFrame:
    """Count each object's records that match, differ from or are missing from ``readings``."""
    value_expr = "struct(aqi, aqi_code) AS value"
    records = materialize(
        archive_records(objects, prefix).selectExpr(
            "object_name", *READING_KEY, value_expr
        )
    )
    stored = filter_to_time_spans(readings, records.selectExpr(*TIME_SPAN).collect())

    def count_matches(flag: str, match_columns: list[str]) -> DataFrame:
        flagged = flag_stored_matches(
            records,
            stored.selectExpr("*", value_expr),
            {flag: "true"},
            match_columns,
            salted=True,
        )
        return flagged.groupBy("object_name").agg(
            *exprs(f"count_if({flag}) AS {flag}", f"count_if(NOT {flag}) AS not_{flag}")
        )

    counts = count_matches("equal", match_columns=["value"]).join(
        count_matches("stored", match_columns=[]), "object_name"
    )
    return counts.selectExpr(
        "object_name",
        "equal AS matching_records",
        "stored - equal AS differing_records",
        "not_stored AS missing_records",
        "not_stored > 0 AS needs_replay",
    )


def find_revisions(objects: DataFrame, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Return the hours whose main-index value differs between the first and latest response.

    The readings table keeps the first value ingested, so it never reflects these corrections.
    Ties on ``updated_at`` are broken by taking the highest value.
    """
    is_measured = f"aqi_code = '{MAIN_INDEX}' AND aqi IS NOT NULL"
    measured = archive_records(objects, prefix).where(is_measured)
    versions = measured.groupBy(*READING_KEY).agg(
        *exprs(
            "min(updated_at) AS first_seen",
            "max(struct(-unix_micros(updated_at), aqi)).aqi AS first_aqi",
            "max(updated_at) AS last_seen",
            "max(struct(updated_at, aqi)).aqi AS latest_aqi",
        )
    )
    return versions.where("first_aqi <> latest_aqi")
