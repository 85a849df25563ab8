"""Convert flattened text records into clean, typed readings."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from airlattice.functions import evaluate_once
from airlattice.functions.clock import time_literal
from airlattice.functions.geo import COORDINATE_PLACES, round_coordinate
from airlattice.functions.text import parse_timestamp, parse_integer
from airlattice.schemas import LOCATION, READING_KEY

HAS_LOCATION = " AND ".join(f"{name} IS NOT NULL" for name in LOCATION)
HAS_KEY = " AND ".join(f"{name} IS NOT NULL" for name in READING_KEY)
# Min and max timestamps as epoch microseconds, since Python datetimes only cover years 1 to 9999.
TIME_SPAN = (
    "unix_micros(min(datetime)) AS first",
    "unix_micros(max(datetime)) AS last",
)

_CAST_EXPRS = evaluate_once(parse_timestamp("datetime"), parse_integer("aqi"))


def union_record_batches(*batches: DataFrame) -> DataFrame:
    """Union record batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)


def coerce_reading_types(records: DataFrame) -> DataFrame:
    """Cast ``datetime`` and ``aqi``; invalid timestamps and non-integer values become null."""
    return records.selectExpr(
        "* EXCEPT (datetime, aqi)", f"{_CAST_EXPRS} AS (datetime, aqi)"
    )


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null coordinate or timestamp. Rows with a null AQI are kept."""
    return df.where(HAS_KEY)


def clean_records(records: DataFrame) -> DataFrame:
    """Cast records to the reading types and drop those with null keys."""
    return drop_null_keys(coerce_reading_types(records))


def record_problems(records: DataFrame) -> DataFrame:
    """Return the raw records that cleaning drops or whose AQI it nulls, with the ``reason``."""
    reason_expr = f"""CASE
        WHEN NOT ({HAS_LOCATION}) THEN 'no_coordinate'
        WHEN coalesce(datetime, '') = '' THEN 'no_time'
        WHEN _time IS NULL THEN 'bad_time'
        WHEN aqi IS NOT NULL AND _value IS NULL THEN 'bad_aqi'
    END"""
    return (
        records.selectExpr("*", f"{_CAST_EXPRS} AS (_time, _value)")
        .selectExpr(*records.columns, f"{reason_expr} AS reason")
        .where("reason IS NOT NULL")
        .selectExpr("*", "reason <> 'bad_aqi' AS is_dropped")
    )


def round_coordinates(df: DataFrame, scale: int = COORDINATE_PLACES) -> DataFrame:
    """Round coordinates half to even, so different representations of a point compare equal."""
    return df.withColumns(
        {name: F.expr(round_coordinate(name, scale)) for name in LOCATION}
    )


def filter_period(readings: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Keep the readings between ``start`` and ``end``, inclusive."""
    return readings.where(
        f"datetime >= {time_literal(start)} AND datetime <= {time_literal(end)}"
    )


def filter_to_time_spans(readings: DataFrame, spans: Sequence[Row]) -> DataFrame:
    """Keep readings in the overall range of the ``TIME_SPAN`` results, or none if all are empty."""
    bounds = [
        bound
        for span in spans
        for bound in (span.first, span.last)
        if bound is not None
    ]
    start, end = (
        f"timestamp_micros({agg_fn(bounds, default='NULL')})" for agg_fn in (min, max)
    )
    return readings.where(f"datetime >= {start} AND datetime <= {end}")
