"""Six-hour forecasts of the AQI and of the probability that air quality becomes poor.

Both models are trained on hours before a cutoff and backtested on the hours after it. To avoid
leakage, features use only data available at prediction time.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from airlattice.functions.clock import epoch_hour, hour_start, time_literal
from airlattice.models.features import (
    DAY_WINDOW,
    fit_linear,
    fit_logistic,
    usual_at,
    value_at,
    with_adjacent_days,
    clamp_to_index_range,
)
from airlattice.operators.series import daily_values, for_each_hour, unpack_hours
from airlattice.runtime import materialize
from airlattice.schemas import LOCATION, POOR_AQI_THRESHOLD

HORIZON_HOURS = 6


def backtest_forecast(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return six-hour-ahead forecasts made from the cutoff on, with a persistence baseline."""
    baseline = value_at(-HORIZON_HOURS)
    samples = _hours_with_history(readings).where(f"{baseline} IS NOT NULL")
    features = [
        f"{usual_at(0)} - {baseline}",
        *(f"{usual_at(0)} - {usual_at(-lag)}" for lag in (1, 23, 6, 7, 12, 18)),
        *(f"{value_at(-lag)} - {baseline}" for lag in (7, 8, 9, 12, 18, 23, 24)),
    ]
    cutoff_hour = epoch_hour(time_literal(cutoff))
    delta = fit_linear(
        samples.where(f"hour < {cutoff_hour}"), features, f"aqi - {baseline}"
    )
    return samples.where(f"hour >= {cutoff_hour} + {HORIZON_HOURS}").selectExpr(
        *LOCATION,
        f"{hour_start('hour')} AS hour_start",
        "aqi AS actual_aqi",
        f"bigint({baseline}) AS baseline_aqi",
        f"{clamp_to_index_range(f'{baseline} + {delta}')} AS predicted_aqi",
    )


def backtest_warning(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that acceptable air turns poor in each six hours after the cutoff."""
    leads = range(1, HORIZON_HOURS + 1)
    has_label = " AND ".join(f"{value_at(lead)} IS NOT NULL" for lead in leads)
    samples = (
        _hours_with_history(readings)
        .where(
            f"hour_of_day % {HORIZON_HOURS} = 0 AND aqi >= {POOR_AQI_THRESHOLD} AND {has_label}"
        )
        .selectExpr(
            "*",
            f"least({', '.join(map(value_at, leads))}) < {POOR_AQI_THRESHOLD} AS turned_poor",
        )
    )
    profile_min = f"least({', '.join(map(usual_at, leads))})"
    features = [
        f"aqi - {POOR_AQI_THRESHOLD}",
        f"sqrt(aqi - {POOR_AQI_THRESHOLD})",
        f"{profile_min} - aqi",
        f"{profile_min} - {usual_at(0)}",
        f"least({', '.join(value_at(lead - 24) for lead in leads)}) - aqi",
        *(f"{value_at(-lag)} - aqi" for lag in (1, 2, 3, 6, 24)),
        *(f"{usual_at(-lag)} - {usual_at(0)}" for lag in (1, 3, 6)),
    ]
    cutoff_hour = epoch_hour(time_literal(cutoff))
    training_samples = samples.where(f"hour + {HORIZON_HOURS} < {cutoff_hour}")
    return samples.where(f"hour >= {cutoff_hour}").selectExpr(
        *LOCATION,
        f"{hour_start('hour')} AS hour_start",
        "aqi AS current_aqi",
        "turned_poor",
        f"{fit_logistic(training_samples, features, 'turned_poor')} AS probability",
    )


def _hours_with_history(readings: DataFrame) -> DataFrame:
    # End the window two days back so the profile cannot leak future data at any hour of the day.
    over_clause = (
        f"OVER ({DAY_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)"
    )
    profile = for_each_hour(f"float(avg(hours[{{h}}]) {over_clause})")
    days = with_adjacent_days(daily_values(readings)).selectExpr(
        "*", f"array({profile}) AS usual"
    )
    return unpack_hours(materialize(days))
