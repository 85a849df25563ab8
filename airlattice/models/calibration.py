"""Calibration of local air-quality indexes against the main index."""

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.functions.text import parse_integer
from airlattice.models.features import clamp_to_index_range
from airlattice.operators.joins import broadcast_if_small
from airlattice.operators.responses import ARCHIVE_PREFIX, extract_timestamped_entries
from airlattice.runtime import materialize
from airlattice.schemas import MAIN_INDEX, READING_KEY


def fit_local_indexes(objects: DataFrame, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Fit a linear regression of the main index on each local index, using hours that have both."""
    main_position = f"int(array_position(indexes.code, '{MAIN_INDEX}')) - 1"
    raw_pairs = (
        extract_timestamped_entries(objects, prefix)
        .where("size(indexes) > 1")
        .selectExpr(f"get(indexes, {main_position}).aqi AS main_aqi", "inline(indexes)")
        .where(f"code <> '{MAIN_INDEX}'")
    )
    pairs = raw_pairs.selectExpr(
        "code AS aqi_code",
        f"{parse_integer('aqi')} AS x",
        f"{parse_integer('main_aqi')} AS y",
    )
    rss = "greatest(regr_syy(y, x) - regr_slope(y, x) * regr_sxy(y, x), 0)"
    coefficients = pairs.groupBy("aqi_code").agg(
        *exprs(
            "regr_count(y, x) AS pair_count",
            "regr_slope(y, x) AS slope",
            "regr_intercept(y, x) AS intercept",
            f"sqrt(try_divide({rss}, regr_count(y, x))) AS rmse",
            "min(nvl2(y, x, NULL)) < max(nvl2(y, x, NULL)) AS varies",
        )
    )
    return coefficients.where("varies").drop("varies")


def calibrate_fallbacks(readings: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Convert each distinct reading of a calibrated local index to the main index scale."""
    fallbacks = readings.where(f"aqi_code <> '{MAIN_INDEX}' AND aqi IS NOT NULL")
    return (
        fallbacks.select(*READING_KEY, "aqi_code", "aqi")
        .distinct()
        .join(broadcast_if_small(materialize(coefficients)), "aqi_code")
        .selectExpr(
            *READING_KEY,
            "aqi_code",
            "aqi AS local_aqi",
            f"{clamp_to_index_range('intercept + slope * aqi')} AS calibrated_aqi",
        )
    )
