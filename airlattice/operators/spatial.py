"""Exact distance searches as equi-joins on a grid, also valid at the poles and the antimeridian.

*Probes* are the query points, matched against *targets*. Both have ``latitude`` and ``longitude``;
the target's are returned as ``near_latitude`` and ``near_longitude``. The ``by`` columns are extra
join keys. Distances are great-circle distances in whole metres, and radii are inclusive.

Dense cells (more than ``CROWD_SIZE`` targets) are recursively subdivided, and each part is pruned
or aggregated by its bounding box where possible, which avoids a full cross product in hotspots.
Searches scan their inputs more than once, so pass DataFrames that are cheap to read.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.functions.geo import (
    EARTH_RADIUS_M,
    haversine_distance_m,
    round_to_metres,
)
from airlattice.operators.grid import Grid
from airlattice.operators.joins import salted_join
from airlattice.runtime import materialize, stash
from airlattice.schemas import LOCATION

CROWD_SIZE = 256

_PARTS_PER_AXIS = 4
_DISTANCE = round_to_metres(
    haversine_distance_m("latitude", "longitude", "near_latitude", "near_longitude")
)
_AS_TARGET = {"latitude": "near_latitude", "longitude": "near_longitude"}

# Groups targets by the given key columns and reduces each group to a few representative rows.
Aggregator = Callable[[DataFrame, list[str]], DataFrame]


def join_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: int,
    by: Sequence[str] = (),
    copy_probes: bool = False,
) -> DataFrame:
    """Join probes to all targets in range and add ``distance_m``. Use when every pair is needed.

    Targets are replicated to neighbouring cells, so a probe's pairs are produced in one task and
    can be aggregated there. If targets are the much larger side, set ``copy_probes`` to replicate
    the probes instead. Skewed cells are salted across several tasks.
    """
    grid = Grid.for_search(radius_m)
    if copy_probes:
        probes = grid.cover(probes, radius_m)
        targets = grid.locate(targets)
    else:
        probes = grid.locate(probes)
        targets = grid.cover(targets, radius_m)
    join_keys = [*by, "cell"]
    tagged_keys = probes.selectExpr(*join_keys, "true AS is_probe").union(
        targets.selectExpr(*join_keys, "false")
    )
    pair_counts = tagged_keys.groupBy(*join_keys).agg(
        *exprs("count_if(is_probe) * count_if(NOT is_probe) AS load")
    )
    pairs = salted_join(
        probes, targets.withColumnsRenamed(_AS_TARGET), join_keys, loads=pair_counts
    )
    return _filter_within_radius(pairs.drop("cell"), radius_m)


def aggregated_pairs_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: int,
    digest: Aggregator,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like ``join_within_radius``, but boxes fully in range may be pre-aggregated by ``digest``."""
    return _search_boxes(
        probes, targets, radius_m, by, f"_farthest_m > {radius_m}", digest
    )


def totals_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: int,
    value: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``near_count`` and ``near_total`` for each distinct probe with targets in range."""
    sum_exprs = exprs("sum(near_count) AS near_count", "sum(near_total) AS near_total")

    def aggregate_totals(box_targets: DataFrame, keys: list[str]) -> DataFrame:
        representative_point = exprs(
            "min(struct(near_latitude, near_longitude)) AS _at"
        )
        return (
            box_targets.groupBy(*keys)
            .agg(*sum_exprs, *representative_point)
            .select("*", "_at.*")
            .drop("_at")
        )

    weighted_targets = targets.selectExpr(
        *by, *LOCATION, "1L AS near_count", f"{value} AS near_total"
    )
    pairs = aggregated_pairs_within_radius(
        probes, weighted_targets, radius_m, aggregate_totals, by
    )
    return pairs.groupBy(*probes.columns).agg(*sum_exprs)


def nearest_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radii_m: Sequence[int],
    probe_id: str,
    tie_break: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Find each probe's nearest target within the last radius; ties use the lowest ``tie_break``.

    Only probes with no match at one radius are retried with the next, larger one.
    """
    target_cols = [
        _AS_TARGET.get(name, name) for name in targets.drop(tie_break, *by).columns
    ]
    nearest_agg = exprs(
        f"min(struct(distance_m, {tie_break}, {', '.join(target_cols)})) AS nearest"
    )
    may_be_nearest = f"_nearest_m <= min(_farthest_m) OVER (PARTITION BY {probe_id})"
    matches = []
    for radius_m in radii_m:
        if matches:
            matches[-1] = materialize(matches[-1])
            probes = materialize(probes.join(matches[-1], probe_id, "left_anti"))
        candidates = _search_boxes(probes, targets, radius_m, by, may_be_nearest)
        matches.append(candidates.groupBy(probe_id).agg(*nearest_agg))
    return reduce(DataFrame.unionByName, matches).select(probe_id, "nearest.*")


def linked_cells(points: DataFrame, radius_m: int, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(home_cell, near_cell)`` edges for ``Grid.for_linking`` cells with points in range.

    A connected-components search can use cells in place of their points, which leaves only a few
    edges per cell at any density. The result may contain duplicate edges.
    """

    def deduplicate_by_cell(box_targets: DataFrame, keys: list[str]) -> DataFrame:
        return box_targets.dropDuplicates([*keys, "near_cell"])

    probes = points.selectExpr(*by, *LOCATION, "cell AS home_cell")
    targets = points.selectExpr(*by, *LOCATION, "cell AS near_cell")
    pairs = aggregated_pairs_within_radius(
        probes, targets, radius_m, deduplicate_by_cell, by
    )
    return pairs.where("home_cell < near_cell").select(*by, "home_cell", "near_cell")


def _search_boxes(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: int,
    by: Sequence[str],
    expand_condition: str,
    digest: Aggregator | None = None,
) -> DataFrame:
    """Search boxes matching ``expand_condition``; aggregate the others with ``digest``, if given.

    The condition can reference the distance bounds from ``_near_boxes``. At each level, a ``cell``
    holds up to 16 boxes, and the dense ones become the cells of the next level.
    """
    grid = Grid.for_search(radius_m)
    join_keys = [*by, "cell"]
    box_keys = [*by, "cell", "_box"]
    box_targets = (
        grid.locate(targets)
        .withColumnsRenamed(_AS_TARGET)
        .selectExpr("*", "cell AS _box")
    )
    if _bounding_boxes(box_targets, box_keys).where("_is_crowd").isEmpty():
        return join_within_radius(probes, targets, radius_m, by)

    box_as_cell = ["* EXCEPT (cell, _box)", "_box AS cell"]
    probe_cells = grid.cover(probes, radius_m)
    candidates = []
    while True:
        boxes = materialize(_bounding_boxes(box_targets, box_keys))
        if digest:
            box_aggregates = boxes.join(digest(box_targets, box_keys), box_keys)
            candidates.append(
                _near_boxes(probe_cells, box_aggregates, join_keys, radius_m).where(
                    f"NOT {expand_condition}"
                )
            )
        to_expand = stash(
            _near_boxes(probe_cells, boxes, join_keys, radius_m)
            .selectExpr(
                *probes.columns,
                "_box AS cell",
                "_is_crowd",
                f"{expand_condition} AS _enters",
            )
            .where("_enters")
        )
        leaf_probes = to_expand.where("NOT _is_crowd")
        candidates.append(
            salted_join(leaf_probes, box_targets.selectExpr(*box_as_cell), join_keys)
        )

        probe_cells = to_expand.where("_is_crowd").select(probe_cells.columns)
        if probe_cells.isEmpty():
            break
        dense_targets = salted_join(box_targets, boxes.where("_is_crowd"), box_keys)
        subdivided = dense_targets.selectExpr(
            *box_as_cell, f"concat(_box, '/', {_sub_box_index()}) AS _box"
        )
        box_targets = stash(subdivided.select(box_targets.columns))

    columns = probes.columns + box_targets.drop(*box_keys).columns
    return _filter_within_radius(
        reduce(DataFrame.union, (pairs.select(columns) for pairs in candidates)),
        radius_m,
    )


def _filter_within_radius(pairs: DataFrame, radius_m: int) -> DataFrame:
    return pairs.selectExpr("*", f"{_DISTANCE} AS distance_m").where(
        f"distance_m <= {radius_m}"
    )


def _bounding_boxes(targets: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each target group's bounding box and flag the dense boxes that can be subdivided."""
    boxes = targets.groupBy(*keys).agg(
        *exprs(
            "count(*) AS _size",
            "min(near_latitude) AS _south",
            "max(near_latitude) AS _north",
            "min(near_longitude) AS _west",
            "max(near_longitude) AS _east",
        )
    )
    has_extent = "(_south < _north OR _west < _east)"
    return boxes.selectExpr("*", f"_size > {CROWD_SIZE} AND {has_extent} AS _is_crowd")


def _near_boxes(
    probe_cells: DataFrame, boxes: DataFrame, join_keys: list[str], radius_m: int
) -> DataFrame:
    """Join probes to boxes that may be in range, with distance bounds for any point in the box."""
    centre_distance = haversine_distance_m(
        "latitude", "longitude", "((_south + _north) / 2)", "((_west + _east) / 2)"
    )
    max_longitude_scale = "cos(radians(greatest(_south, -_north, 0)))"
    half_diagonal = (
        f"radians(hypot(_north - _south, (_east - _west) * {max_longitude_scale})) / 2"
    )
    with_slack = boxes.selectExpr(
        "*", f"{half_diagonal} * {EARTH_RADIUS_M} + 1e-6 AS _slack_m"
    )
    with_bounds = salted_join(probe_cells, with_slack, join_keys).selectExpr(
        "*",
        f"{round_to_metres(f'{centre_distance} - _slack_m')} AS _nearest_m",
        f"{round_to_metres(f'{centre_distance} + _slack_m')} AS _farthest_m",
    )
    return with_bounds.where(f"_nearest_m <= {radius_m}")


def _sub_box_index() -> str:
    def axis_index(value: str, low: str, high: str) -> str:
        fraction = f"coalesce(try_divide({value} - {low}, {high} - {low}), 0)"
        return f"least(floor({fraction} * {_PARTS_PER_AXIS}), {_PARTS_PER_AXIS - 1})"

    row = axis_index("near_latitude", "_south", "_north")
    return (
        f"{row} * {_PARTS_PER_AXIS} + {axis_index('near_longitude', '_west', '_east')}"
    )
