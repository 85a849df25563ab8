"""Weighted aggregates over value counts, where ``weight`` is the frequency of each value."""

from airlattice.schemas import EXCELLENT_AQI_THRESHOLD


def count_non_null() -> str:
    """Return the number of values as the sum of their weights."""
    return "sum(weight)"


def aqi_mean() -> str:
    """Return the unrounded mean AQI. The sum uses doubles so stored values cannot overflow it."""
    return "(sum(double(aqi) * weight) / sum(weight))"


def share_above_threshold(threshold: int = EXCELLENT_AQI_THRESHOLD) -> str:
    """Return the fraction of values greater than or equal to ``threshold``."""
    return f"(sum(if(aqi >= {threshold}, weight, 0)) / sum(weight))"


def percentile(percent: int, value: str = "aqi") -> str:
    """Return the exact nearest-rank percentile, at ascending position ``ceil(n * percent / 100)``.

    Requires the cumulative counts provided by ``operators.stats.summarize``.
    """
    return f"min(if(running_weight * 100 >= total_weight * {percent}, {value}, NULL))"


def aqi_percentiles() -> list[str]:
    """Return the 50th, 10th and 1st AQI percentiles, aliased to their published column names."""
    return [f"{percentile(percent)} AS p{percent:02d}_aqi" for percent in (50, 10, 1)]


def map_measures() -> list[str]:
    """Return the map's six aggregates, aliased to their published column names."""
    return [
        *aqi_percentiles(),
        f"{aqi_mean()} AS avg_aqi",
        f"{share_above_threshold()} AS share_ge80",
        f"{count_non_null()} AS point_count",
    ]
