"""Location scores adjusted for differences in which hours were measured."""

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.operators.joins import broadcast_if_small
from airlattice.operators.series import (
    DAY_HOUR_COUNT,
    DAY_TOTAL,
    daily_values,
    for_each_hour,
)
from airlattice.operators.sites import SITE_WINDOW, SITE_KEY, partition_by_site
from airlattice.runtime import cached, materialize


def coverage_adjusted_scores(readings: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate location means net of region-wide hourly effects, by alternating least squares.

    The series are partitioned by location in a single shuffle. Each iteration transfers only the
    effects, which have one row per day.
    """
    series = partition_by_site(daily_values(readings)).selectExpr(
        "*", f"{DAY_HOUR_COUNT} AS n"
    )
    series = series.sortWithinPartitions(*SITE_KEY)
    residual_sum = for_each_hour("coalesce(hours[{h}] - effects[{h}], 0)", " + ")
    level = f"sum({residual_sum}) OVER ({SITE_WINDOW}) / sum(n) OVER ({SITE_WINDOW}) AS level"
    effect_aggs = exprs(f"array({for_each_hour('avg(hours[{h}] - level)')}) AS effects")

    with cached(series):
        dates = series.select("utc_day").distinct()
        effects = materialize(dates.selectExpr("*", "array_repeat(0d, 24) AS effects"))
        hour_count = 24 * effects.count()

        def join_effects(effects: DataFrame) -> DataFrame:
            return series.join(broadcast_if_small(effects, hour_count), "utc_day")

        for _ in range(iterations - 1):
            with_level = join_effects(effects).selectExpr("utc_day", "hours", level)
            effects = materialize(with_level.groupBy("utc_day").agg(*effect_aggs))
        score_aggs = exprs(
            "sum(n) AS hour_count",
            f"sum({DAY_TOTAL}) / sum(n) AS raw_mean",
            f"sum({residual_sum}) / sum(n) AS adjusted_mean",
        )
        return materialize(
            join_effects(effects).groupBy(*SITE_KEY).agg(*score_aggs).drop("site")
        )
