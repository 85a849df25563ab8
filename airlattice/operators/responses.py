"""Parse archived objects and response bodies into flattened records."""

from pyspark.sql import DataFrame

from airlattice.functions import evaluate_once, sql_string_literal
from airlattice.functions.json_text import parse_strict_object
from airlattice.functions.text import DECIMAL, parse_timestamp, parse_integer
from airlattice.operators.records import HAS_LOCATION, clean_records
from airlattice.schemas import LOCATION, MAIN_INDEX

ARCHIVE_PREFIX = "raw_responses/"

# Read aqi as a string so that one invalid value does not invalidate the whole response.
RESPONSE_FIELDS = (
    "hoursInfo array<struct<dateTime string, "
    "indexes array<struct<code string, aqi string, category string>>>>"
)

# Spark parses numbers with a fraction or exponent as doubles, so quote them to preserve precision.
# Matching the literal "aqi" key is much faster than matching all its Unicode-escaped variants.
_COLON = r"[ \t\n\r]*+:[ \t\n\r]*+"
_FLOAT_VALUE_PATTERN = (
    _COLON + r"(-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)
_PLAIN, _ESCAPED = (
    f"""regexp_replace(body, {sql_string_literal(key_pattern + _FLOAT_VALUE_PATTERN)}, '"aqi":"$1"')"""
    for key_pattern in ('"aqi"', r'"(?:a|\\u0061)(?:q|\\u0071)(?:i|\\u0069)"')
)
_LOSSLESS_BODY = (
    f"if(contains(body, {sql_string_literal(r'\u00')}), {_ESCAPED}, {_PLAIN})"
)
_IS_WELL_FORMED = """_document IS NOT NULL AND exists(
    _document.hoursInfo, entry -> entry IS NULL OR exists(entry.indexes, index -> index IS NULL)
) IS NOT TRUE"""
_OBJECT_NAME_PATTERN = sql_string_literal(rf"(?:\A|/)({DECIMAL})_({DECIMAL})\.json\z")
_IS_VALID_HOUR = "datetime <> '' AND size(indexes) > 0"
_IS_REJECTED = "verdict IN ('bad_name', 'bad_body')"


def parse_path_coordinates(objects: DataFrame) -> DataFrame:
    """Add coordinates parsed from the ``<latitude>_<longitude>.json`` name suffix, or nulls."""
    return objects.selectExpr(
        "*",
        *(
            f"try_cast(regexp_extract(object_name, {_OBJECT_NAME_PATTERN}, {group}) AS double) AS {name}"
            for group, name in enumerate(LOCATION, start=1)
        ),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each JSON ``body`` into an ``hours`` array. The array is null if any part of the body
    is malformed, and empty if the body is well-formed but has no entries."""
    hours_expr = f"if({_IS_WELL_FORMED}, coalesce(_document.hoursInfo, array()), NULL)"
    return (
        responses.selectExpr("*", f"{evaluate_once(_LOSSLESS_BODY)} AS _exact")
        .selectExpr(
            "*",
            f"{evaluate_once(parse_strict_object('_exact', RESPONSE_FIELDS))} AS _document",
        )
        .selectExpr(*responses.columns, f"{hours_expr} AS hours")
    )


def keep_preferred_indexes(parsed: DataFrame, code: str = MAIN_INDEX) -> DataFrame:
    """Prune each entry of ``hours`` to the index that ``flatten_responses`` would select."""
    index_expr = f"slice(entry.indexes, {_preferred_index_position(code, 'entry.indexes')} + 1, 1)"
    hours_expr = f"transform(hours, entry -> struct(entry.dateTime AS dateTime, {index_expr} AS indexes))"
    return parsed.selectExpr("* EXCEPT (hours)", f"{hours_expr} AS hours")


def explode_hours(parsed: DataFrame) -> DataFrame:
    """Explode ``hours`` into rows with ``hour_pos``, a ``datetime`` string and ``indexes``."""
    keep_cols = parsed.drop("hours", "body").columns
    entries = parsed.selectExpr(*keep_cols, "posexplode(hours) AS (hour_pos, entry)")
    return entries.selectExpr(
        *keep_cols, "hour_pos", "entry.dateTime AS datetime", "entry.indexes"
    )


def filter_valid_hours(hours: DataFrame) -> DataFrame:
    """Drop entries that have no timestamp or no indexes."""
    return hours.where(_IS_VALID_HOUR)


def select_preferred_index(hours: DataFrame, code: str = MAIN_INDEX) -> DataFrame:
    """Select each entry's first index matching ``code`` exactly, defaulting to its first index."""
    preferred = hours.selectExpr(
        "* EXCEPT (indexes)",
        f"get(indexes, {_preferred_index_position(code)}) AS chosen",
    )
    return preferred.selectExpr(
        "* EXCEPT (chosen)", "chosen.aqi", "chosen.code AS aqi_code", "chosen.category"
    )


def flatten_responses(parsed: DataFrame) -> DataFrame:
    """Flatten parsed responses into one untyped record per valid entry."""
    return select_preferred_index(filter_valid_hours(explode_hours(parsed))).drop(
        "hour_pos"
    )


def flatten_with_receipts(
    parsed: DataFrame, *keep_cols: str, usable: str = "true"
) -> DataFrame:
    """Flatten the responses matching ``usable``, and emit one ``receipt`` row for every response.

    The ``receipt`` struct holds all response columns except ``hours``; records carry only
    ``keep_cols``. This lets one materialized parse feed both the merge and the quarantine.
    """
    hours_expr = f"array_prepend(if({usable} AND hours IS NOT NULL, hours, array()), NULL) AS hours"
    entries = explode_hours(
        parsed.selectExpr(*keep_cols, "struct(* EXCEPT (hours)) AS receipt", hours_expr)
    )
    rows = select_preferred_index(entries.where(f"hour_pos = 0 OR {_IS_VALID_HOUR}"))
    receipt_expr = "if(hour_pos = 0, receipt, NULL) AS receipt"
    return rows.selectExpr("* EXCEPT (hour_pos, receipt)", receipt_expr)


def inspect_objects(objects: DataFrame, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Parse names and bodies, and add ``verdict``, the reason an object is excluded from replay.

    Valid objects have a null verdict, and keep the much smaller ``hours`` instead of ``body``.
    """
    verdict_expr = f"""CASE
        WHEN NOT startswith(object_name, {sql_string_literal(prefix)}) THEN 'outside_prefix'
        WHEN NOT endswith(object_name, '.json') THEN 'not_json'
        WHEN NOT ({HAS_LOCATION}) THEN 'bad_name'
        WHEN hours IS NULL THEN 'bad_body'
    END"""
    return (
        parse_responses(parse_path_coordinates(objects))
        .selectExpr("*", f"{verdict_expr} AS verdict")
        .selectExpr("* EXCEPT (body)", f"if({_IS_REJECTED}, body, NULL) AS body")
    )


def filter_rejected_objects(inspected: DataFrame) -> DataFrame:
    """Return the inspected objects that are in scope for replay but have a bad name or body."""
    return inspected.where(_IS_REJECTED).hint("rebalance")


def filter_by_prefix(objects: DataFrame, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Return the objects whose name starts with ``prefix``."""
    return objects.where(f"startswith(object_name, {sql_string_literal(prefix)})")


def parse_usable_objects(objects: DataFrame, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Parse the objects under ``prefix`` that have a valid name. Other bodies are never parsed."""
    with_location = parse_path_coordinates(filter_by_prefix(objects, prefix)).where(
        HAS_LOCATION
    )
    return parse_responses(with_location).drop("body")


def archive_records(objects: DataFrame, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Return an archive's cleaned records, including duplicates, each with its source object."""
    return clean_records(flatten_responses(parse_usable_objects(objects, prefix)))


def extract_timestamped_entries(
    objects: DataFrame, prefix: str = ARCHIVE_PREFIX
) -> DataFrame:
    """Return the archive entries that have a valid timestamp, each with all its ``indexes``."""
    entries = explode_hours(parse_usable_objects(objects, prefix))
    return entries.selectExpr(
        "* EXCEPT (datetime)",
        f"{evaluate_once(parse_timestamp('datetime'))} AS datetime",
    ).where("datetime IS NOT NULL")


def explode_all_indexes(objects: DataFrame, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Return one row per archived hour and index, flagging the index that ingestion selects."""
    entries = extract_timestamped_entries(objects, prefix).selectExpr(
        "*", f"{_preferred_index_position(MAIN_INDEX)} AS preferred_pos"
    )
    return entries.selectExpr(
        "*", "posexplode(indexes) AS (index_pos, index)"
    ).selectExpr(
        "object_name",
        "hour_pos",
        "index_pos",
        *LOCATION,
        "datetime",
        f"{parse_integer('index.aqi')} AS aqi",
        "index.code AS aqi_code",
        "index.category",
        "index_pos = preferred_pos AS is_preferred",
    )


def _preferred_index_position(code: str, indexes_col: str = "indexes") -> str:
    return f"int(greatest(array_position({indexes_col}.code, {sql_string_literal(code)}), 1) - 1)"
