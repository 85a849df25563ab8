"""Tests that count-based top-k selection matches a full sort."""

import math
from random import Random

import pytest

from airlattice.operators import ranking, selection
from airlattice.operators.ranking import top_percent_locations
from airlattice.operators.selection import select_top_k
from tests.support import frame, collect_sorted_rows

STATS_SCHEMA = "timeframe string, latitude double, longitude double, sort_key bigint"


@pytest.mark.parametrize("percent", [1, 7, 50, 100])
def test_top_percent_matches_full_sort(spark, monkeypatch, percent):
    monkeypatch.setattr(selection, "BINS", 16)
    rng = Random(percent)
    keys_by_timeframe = {
        "spread": [rng.getrandbits(40) - 10**11 for _ in range(900)],
        "tied": rng.choices([None, 0, 5], k=700),
        "extreme": [*range(-(2**63), 150 - 2**63), *range(2**63 - 150, 2**63)],
        "hundred": range(100),
        "alone": [3],
    }
    rows, expected = [], []
    for timeframe, sort_keys in keys_by_timeframe.items():
        group = [
            (timeframe, float(n % 3), rng.random(), key)
            for n, key in enumerate(sort_keys)
        ]
        sorted_rows = sorted(group, key=lambda row: (-(row[3] or 0), row[1:3]))
        top_rows = sorted_rows[: math.ceil(len(group) * (percent / 100))]
        rows += group
        expected += [(*row, rank, len(group)) for rank, row in enumerate(top_rows, 1)]
    assert collect_sorted_rows(
        top_percent_locations(frame(spark, rows, STATS_SCHEMA), percent)
    ) == sorted(expected)
    assert percent != 7 or sum(row[0] == "hundred" for row in expected) == 8


def test_top_percent_sorts_only_selected_rows(spark, monkeypatch):
    row_counts = []
    number_rows = ranking.number_rows
    stash_observed = selection.stash_observed

    def assert_no_sort_aggregate(state_df, *aggregates):
        assert (
            "SortAggregate"
            not in state_df._jdf.queryExecution().executedPlan().toString()
        )
        return stash_observed(state_df, *aggregates)

    def number_rows_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return number_rows(df, *args, **kwargs)

    monkeypatch.setattr(ranking, "number_rows", number_rows_spy)
    monkeypatch.setattr(selection, "stash_observed", assert_no_sort_aggregate)
    monkeypatch.setattr(ranking, "RANKED_PER_TASK", 0)
    stats_df = spark.range(200_000).selectExpr(
        "'T' AS timeframe",
        "id / 1e4 AS latitude",
        "0d AS longitude",
        "id % 3 AS sort_key",
    )
    assert top_percent_locations(stats_df, 2).count() == 4000
    assert row_counts == [4000]


def test_top_k_handles_nulls_non_finite_keys_and_ties(spark, monkeypatch):
    monkeypatch.setattr(selection, "BINS", 2)
    sorted_values = [
        None,
        -math.inf,
        -1e308,
        0.0,
        5e-324,
        1.0,
        1.0,
        1.0,
        1e308,
        math.inf,
        math.nan,
    ]
    rows = [
        (k, value) for k in range(1, len(sorted_values) + 1) for value in sorted_values
    ]
    values_df = frame(
        spark, [*rows, (None, 2.0), (None, 3.0)], "wish int, value double"
    )
    top_k_df, max_group_size = select_top_k(
        values_df, ["wish"], ["value"], "nvl(_group.wish, 1)"
    )
    group_sizes = [
        count for _, count in collect_sorted_rows(top_k_df.groupBy("wish").count())
    ]
    assert (group_sizes, max_group_size) == ([1, 2, 3, 4, 5, 8, 8, 8, 9, 10, 11, 1], 11)
    assert select_top_k(values_df.limit(0), [], ["value"], "1").rows.count() == 0
