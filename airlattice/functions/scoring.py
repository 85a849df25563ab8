"""Expressions for the map's location ranking and top-percent slider."""

# Minimum sample size for a reliable location, and the sort key penalty applied below it.
CONFIDENT_POINTS = 100
LOW_CONFIDENCE_PENALTY = 10**11
KEY_LIMIT = 2**63 - 1
# Default value of the map's slider.
DEFAULT_TOP_PERCENT = 25


def sort_key(min_points: int = CONFIDENT_POINTS, saturate: bool = False) -> str:
    """Build a numeric sort key for ranking locations from the columns of a statistics row.

    The key packs two digits each for p50, p10, p01, the mean and the count. Locations with fewer
    than ``min_points`` values rank below all those with enough data. Null metrics count as 0.
    Extreme values that overflow the 64-bit key raise an error. Jobs that must not fail set
    ``saturate`` to clamp the key to +/- ``KEY_LIMIT`` instead, and report how many were clamped.
    """
    fields = ("p50_aqi", "p10_aqi", "p01_aqi", "round(avg_aqi)")
    count = "coalesce(point_count, 0)"
    packed = "0"
    for field in fields:
        packed = f"({packed} + coalesce(try_cast({field} AS decimal(20, 0)), 0)) * 100"
    penalty = f"if({count} < {min_points}, {LOW_CONFIDENCE_PENALTY}L, 0L)"
    exact_key = f"{packed} + (least({count}, 99) - {penalty})"
    if saturate:
        return f"bigint(greatest(least({exact_key}, {KEY_LIMIT}L), -{KEY_LIMIT}L))"
    error_message = "'a sort key overflows; look for absurd values in the readings'"
    return f"coalesce(try_cast({exact_key} AS bigint), raise_error({error_message}))"


def shown_count(location_count: str, percent: int | str) -> str:
    """Return the number of visible locations. Uses doubles like the map, so 7% of 100 is 8."""
    return f"ceil({location_count} * (({percent}) / 100d))"


def is_shown(percent: int | str) -> str:
    """Check whether a ranked row is visible on the map at the given slider setting."""
    return f"(location_rank <= {shown_count('location_count', percent)})"


def min_percent() -> str:
    """Return the lowest slider setting at which a ranked row is visible.

    The exact value has a closed form; the map's floating-point error can lower it by at most one.
    """
    exact_percent = "((location_rank - 1) * 100 div location_count + 1)"
    return f"int(if({is_shown(f'{exact_percent} - 1')}, {exact_percent} - 1, {exact_percent}))"
