"""Imputation of the main index for stored hours that lack a usable value."""

from pyspark.sql import DataFrame

from airlattice.functions import exprs, evaluate_once
from airlattice.functions.clock import hour_start
from airlattice.functions.geo import geohash
from airlattice.models.features import (
    fit_linear,
    usual_at,
    value_at,
    with_adjacent_days,
    clamp_to_index_range,
)
from airlattice.operators.joins import salted_join
from airlattice.operators.series import (
    IS_USABLE,
    for_each_hour,
    pack_days,
    unpack_hours,
)
from airlattice.operators.sites import SITE_WINDOW
from airlattice.runtime import materialize
from airlattice.schemas import LOCATION, MAIN_INDEX_MAX

# Sentinel for an hour that has readings but no usable value.
_NO_VALUE = -1
_HOURS_AWAY = range(1, 7)
_AREA_GEOHASH_LENGTH = 5


def impute_hours(readings: DataFrame, holdout_interval: int = 10) -> DataFrame:
    """Impute the unusable hours, plus a holdout sample of usable hours for measuring error.

    Each estimate is the location's daily profile value, adjusted by the residuals of nearby
    hours. Locations with no measurements fall back to their area's mean for that hour.
    Held-out values are masked before fitting to avoid leakage.
    """
    days = materialize(_days_with_context(readings, holdout_interval))
    global_mean_expr = f"coalesce(avg({value_at(0)}), {MAIN_INDEX_MAX / 2}d)"
    global_mean = unpack_hours(days).selectExpr(global_mean_expr).first()[0]

    def residual_at(offset: int) -> str:
        return f"({value_at(offset)} - {usual_at(offset)})"

    previous_residual, next_residual = (
        f"coalesce({', '.join(residual_at(direction * distance) for distance in _HOURS_AWAY)})"
        for direction in (-1, 1)
    )
    residual_exprs = [
        "*",
        f"{previous_residual} AS before",
        f"{next_residual} AS after",
    ]
    features = [
        "(before + after) / 2",
        "if(before IS NULL OR after IS NULL, coalesce(before, after), 0)",
        *(f"{residual_at(-n)} + {residual_at(n)} - before - after" for n in (2, 3)),
    ]
    observed = (
        unpack_hours(days)
        .where(f"{value_at(0)} IS NOT NULL")
        .selectExpr(*residual_exprs)
    )
    correction = fit_linear(observed, features, residual_at(0))

    missing = unpack_hours(_add_area_means(days)).where(f"{value_at(0)} IS NULL")
    estimate = f"coalesce({usual_at(0)} + {correction}, area_means[hour_of_day], {global_mean!r}d)"
    return missing.selectExpr(*residual_exprs).selectExpr(
        *LOCATION,
        f"{hour_start('hour')} AS hour_start",
        f"aqi <> {_NO_VALUE} AS is_held_out",
        f"nullif(aqi, {_NO_VALUE}) AS actual_aqi",
        f"{clamp_to_index_range(estimate)} AS estimated_aqi",
    )


def _days_with_context(readings: DataFrame, holdout_interval: int) -> DataFrame:
    """Build daily rows with held-out values in ``hours`` but not in ``around`` or ``usual``."""
    stored = pack_days(readings, f"if({IS_USABLE}, aqi, {_NO_VALUE})").selectExpr(
        "*",
        "unix_date(utc_day) * 24L + floor(latitude * 1000) + floor(longitude * 1000) AS draw",
    )
    is_masked = f"(draw + h) % {holdout_interval} = 0 OR aqi = {_NO_VALUE}"
    masked_hours = f"transform(hours, (aqi, h) -> if({is_masked}, NULL, aqi))"
    days = with_adjacent_days(
        stored.selectExpr(
            *LOCATION, "utc_day", "hours AS stored", f"{masked_hours} AS hours"
        )
    )
    over_clause = f"OVER ({SITE_WINDOW})"
    totals = days.selectExpr(
        "*",
        f"array({for_each_hour(f'coalesce(sum(hours[{{h}}]) {over_clause}, 0)')}) AS sums",
        f"array({for_each_hour(f'count(hours[{{h}}]) {over_clause}')}) AS counts",
    )
    total, count = (
        f"aggregate({name}, 0L, (a, b) -> a + b)" for name in ("sums", "counts")
    )
    # Smooth sparse profiles by adding two pseudo-observations of the location's mean to each hour.
    profile = (
        "zip_with(sums, counts, (total, n) -> float((total + 2 * level) / (n + 2)))"
    )
    with_level = totals.selectExpr(
        "*", f"{evaluate_once(f'try_divide({total}, {count})')} AS level"
    )
    return with_level.selectExpr(
        *LOCATION, "utc_day", "stored AS hours", "around", f"{profile} AS usual"
    )


def _add_area_means(days: DataFrame) -> DataFrame:
    """Add ``area_means``: hourly means of the unmasked values for the same geohash and day."""
    keys = ["area", "utc_day"]
    with_area = days.selectExpr(
        "*", f"{geohash(*LOCATION, _AREA_GEOHASH_LENGTH)} AS area"
    )
    means = f"array({for_each_hour('float(avg(around[24 + {h}]))')}) AS area_means"
    return salted_join(with_area, with_area.groupBy(*keys).agg(*exprs(means)), keys)
