"""Find clean-air zones and spatiotemporal pollution events using connected components."""

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.functions.geo import is_valid_coordinate
from airlattice.functions.scoring import DEFAULT_TOP_PERCENT
from airlattice.operators.components import connected_components
from airlattice.operators.grid import Grid
from airlattice.operators.joins import salted_join
from airlattice.operators.neighbours import NEIGHBOUR_RADIUS_M
from airlattice.operators.ranking import top_percent_locations
from airlattice.operators.series import daily_values
from airlattice.operators.spatial import linked_cells
from airlattice.runtime import materialize
from airlattice.schemas import LOCATION, POOR_AQI_THRESHOLD


def clean_air_zones(
    stats: DataFrame,
    percent: int = DEFAULT_TOP_PERCENT,
    radius_m: int = NEIGHBOUR_RADIUS_M,
) -> DataFrame:
    """Group one timeframe's top locations into contiguous zones, identified by their best rank."""
    top = top_percent_locations(
        stats.select(*LOCATION, "sort_key", "p50_aqi"), percent, within=()
    )
    top = materialize(top.select(*LOCATION, "location_rank", "p50_aqi"))
    members = Grid.for_linking(radius_m).locate(top)
    edges = linked_cells(members, radius_m).toDF("a", "b")
    members = materialize(
        _with_component(members.withColumnRenamed("cell", "node"), edges)
    )
    zones = members.groupBy("component").agg(
        *exprs(
            "min(location_rank) AS zone_id",
            "count(*) AS zone_size",
            "min(p50_aqi) AS zone_min_p50",
        )
    )
    with_zones = salted_join(members, zones, ["component"]).drop(
        "component", "node", "p50_aqi"
    )
    # A location with invalid coordinates has no neighbours, so it forms a singleton zone.
    invalid_locations = top.where(f"NOT {is_valid_coordinate()}").selectExpr(
        "* EXCEPT (p50_aqi)",
        "location_rank AS zone_id",
        "1L AS zone_size",
        "p50_aqi AS zone_min_p50",
    )
    return with_zones.unionByName(invalid_locations)


def poor_air_events(
    readings: DataFrame, min_poor_hours: int = 6, radius_m: int = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Group poor-AQI days into events that span neighbouring locations and consecutive days."""
    grid = Grid.for_linking(radius_m)
    poor_days = materialize(
        grid.locate(daily_values(readings))
        .where(
            f"size(filter(hours, aqi -> aqi < {POOR_AQI_THRESHOLD})) >= {min_poor_hours}"
        )
        .selectExpr("* EXCEPT (hours)", "bigint(array_min(hours)) AS worst_aqi")
    )

    def build_node_id(cell_col: str, day_col: str = "utc_day") -> str:
        return f"(unix_date({day_col}) * {grid.cell_count}L + {cell_col})"

    spatial_edges = linked_cells(poor_days, radius_m, by=["utc_day"]).selectExpr(
        f"{build_node_id('home_cell')} AS a", f"{build_node_id('near_cell')} AS b"
    )
    window = "PARTITION BY latitude, longitude ORDER BY utc_day"
    temporal_edges = (
        poor_days.selectExpr("*", f"lead(utc_day) OVER ({window}) AS next_day")
        .where("datediff(next_day, utc_day) = 1")
        .selectExpr(
            f"{build_node_id('cell')} AS a", f"{build_node_id('cell', 'next_day')} AS b"
        )
    )
    members = _with_component(
        poor_days.selectExpr("*", f"{build_node_id('cell')} AS node"),
        spatial_edges.unionByName(temporal_edges),
    )
    per_location = members.groupBy("component", *LOCATION).agg(
        *exprs(
            "min(utc_day) AS first_day",
            "max(utc_day) AS last_day",
            "count(*) AS days",
            "min(worst_aqi) AS worst_aqi",
        )
    )
    events = per_location.groupBy("component").agg(
        *exprs(
            "min(struct(first_day, latitude, longitude)) AS origin",
            "max(last_day) AS last_day",
            "count(*) AS location_count",
            "sum(days) AS location_days",
            "min(worst_aqi) AS worst_aqi",
        )
    )
    return events.selectExpr("origin.*", "* EXCEPT (component, origin)")


def _with_component(members: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = salted_join(members, connected_components(edges), ["node"], "left")
    return labelled.selectExpr(
        *members.columns, "coalesce(component, node) AS component"
    )
