"""Tests for physical plan properties that matter at scale."""

import re
from types import SimpleNamespace

import pytest

from airlattice import runtime
from airlattice.queries.catalog import all_queries
from tests.support import shared_dataset


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name):
        all_queries()[name](spark, shared_dataset("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan):
    """Return the plan's operator names in bottom-up order, starting at the scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "location_stats",
        "rolling_day_mean",
        "poor_air_episodes",
        "stuck_value_runs",
        "hour_of_day_profile",
        "fill_short_gaps",
        "reading_anomalies",
        "coverage_gaps",
        "period_completeness",
    ],
)
def test_plan_has_one_scan_partial_aggregation_and_two_shuffles(plan_of, name):
    plan = plan_of(name)
    operators = get_plan_operators(plan)
    assert operators.count("Scan") == 1
    assert operators.count("Exchange") == 2
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert "category" not in plan
    assert not re.search("Python|Arrow|Pandas", plan)


def test_filters_are_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters.*EqualTo\(aqi_code,uAQI\)", plan_of("rolling_day_mean")
    )
    assert re.search(r"PushedFilters.*LessThan\(datetime", plan_of("gap_refetch_plan"))
    assert re.search(r"PushedFilters.*StringStartsWith", plan_of("archive_all_indexes"))


@pytest.mark.parametrize("name", ["archive_all_indexes", "calibrate_local_indexes"])
def test_response_bodies_are_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_attempts_are_limited_before_the_shuffle(plan_of):
    operators = get_plan_operators(plan_of("fetch_history"))
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_defaults_do_not_override_user_config(spark, settings):
    settings({"spark.sql.files.openCostInBytes": "12345"})
    assert (
        runtime.apply_session_defaults(spark).conf.get(
            "spark.sql.files.openCostInBytes"
        )
        == "12345"
    )
