"""The hour-of-day profile is computed from readings packed into daily rows."""

from airlattice.operators.series import hour_of_day_profile
from airlattice.schemas import READINGS
from tests.support import at, frame, collect_sorted_rows


def test_computes_hourly_stats_and_ranks_without_window_operator(spark, capsys):
    aqi_by_hour = {0: [50], 7: range(0, 101, 10), 23: [90, 80]}
    rows = [
        (1.0, 2.0, at(f"2024-01-{day:02d}T{hour:02d}:00"), aqi, "uAQI", None)
        for hour, series in aqi_by_hour.items()
        for day, aqi in enumerate(series, start=1)
    ]
    profile_df = hour_of_day_profile(frame(spark, rows * 2, READINGS))
    assert collect_sorted_rows(profile_df) == [
        (1.0, 2.0, 0, 1, 50.0, 50, 0.0, 2),
        (1.0, 2.0, 7, 11, 50.0, 10, 3 / 11, 3),
        (1.0, 2.0, 23, 2, 85.0, 80, 1.0, 1),
    ]
    profile_df.explain()
    assert "Window" not in capsys.readouterr().out
