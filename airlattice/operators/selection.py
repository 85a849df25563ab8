"""Per-group top-k selection by iterative histogram refinement, without sorting each group.

The k-th row lies between a lower and an upper key bound. Each pass counts the rows within the
bounds into bins, using map-side aggregation, and keeps the bin that contains the k-th row. Bins
span the first key field on which the bounds differ, so ties of any size fall through to the next.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import IntegralType, StructField

from airlattice.functions import exprs
from airlattice.operators.joins import broadcast_if_small
from airlattice.runtime import stash_observed

BINS = 4096

_IS_OPEN = "_need < _held AND _low < _high"


class TopKResult(NamedTuple):
    """The selected ``rows`` with their ``group_size``; ``most`` is the maximum kept per group."""

    rows: DataFrame
    most: int


def select_top_k(
    rows: DataFrame, groups: Sequence[str], sort_keys: Sequence[str], k_expr: str
) -> TopKResult:
    """Select each group's first k rows by the numeric ``sort_keys``, ascending with nulls first.

    ``k_expr`` computes k, which must be at least 1, from ``group_size``. Rows that tie with the
    k-th row on every key are also kept. ``rows`` is scanned once per pass, so materialize it first.
    Each pass narrows a key's range by a factor of about ``BINS``; a few handle billions of rows.
    """
    # Wrap the group columns in a struct to make the join key null-safe.
    group_expr = f"struct({', '.join(groups) or '0 AS everything'}) AS _group"
    keyed = rows.selectExpr(
        "*", group_expr, *(f"{key} AS _key_{i}" for i, key in enumerate(sort_keys))
    )
    key_fields = keyed.schema.fields[-len(sort_keys) :]
    state = keyed.groupBy("_group").agg(
        *_bound_aggregates(key_fields), *exprs("count(*) AS group_size")
    )
    state = state.selectExpr("*", f"bigint({k_expr}) AS _need")
    while True:
        state, metrics = stash_observed(
            state,
            "count(*) AS groups",
            f"count_if({_IS_OPEN}) AS open",
            f"nvl(max(bigint({k_expr}) - _need + _held), 0) AS most",
        )
        if not metrics.open:
            break
        unresolved = keyed.join(
            broadcast_if_small(state.where(_IS_OPEN), metrics.open), "_group"
        )
        state = state.where(f"NOT ({_IS_OPEN})").unionByName(
            _refine_bounds(unresolved, key_fields)
        )
    with_bounds = keyed.join(broadcast_if_small(state, metrics.groups), "_group")
    selected = with_bounds.where(f"{_key_struct(key_fields)} <= _high")
    return TopKResult(selected.select(*rows.columns, "group_size"), metrics.most)


def _key_struct(key_fields: Sequence[StructField], value: str = "{0}") -> str:
    field_exprs = (
        f"{value.format(field.name)} AS {field.name}" for field in key_fields
    )
    return f"struct({', '.join(field_exprs)})"


def _bound_aggregates(key_fields: Sequence[StructField]) -> list[Column]:
    """Build the count and per-field bound aggregates; min/max on a struct would force a sort."""
    low = _key_struct(key_fields, "if(count({0}) = count(*), min({0}), NULL)")
    high = _key_struct(key_fields, "max({0})")
    return exprs("count(*) AS _held", f"{low} AS _low", f"{high} AS _high")


def _refine_bounds(
    unresolved: DataFrame, key_fields: Sequence[StructField]
) -> DataFrame:
    """Narrow each group's bounds to the bin containing the row at remaining rank ``_need``."""
    cases = " ".join(map(_bin_case, key_fields))
    # Once few rows remain, each distinct key gets its own bin, which ends the search.
    bin_exprs = (
        f"CASE {cases} END AS _bin",
        f"if(_held <= {BINS}, {_key_struct(key_fields)}, NULL) AS _own",
    )
    preceding_count = (
        "sum(_held) OVER (PARTITION BY _group ORDER BY _low) - _held AS _earlier"
    )
    return (
        unresolved.where(f"{_key_struct(key_fields)} BETWEEN _low AND _high")
        .groupBy("_group", "group_size", "_need", *exprs(*bin_exprs))
        .agg(*_bound_aggregates(key_fields))
        .selectExpr("*", preceding_count)
        .where("_earlier < _need AND _need <= _earlier + _held")
        .selectExpr(
            "_group",
            "group_size",
            "_held",
            "_low",
            "_high",
            "_need - _earlier AS _need",
        )
    )


def _bin_case(part: StructField) -> str:
    """Bin a key field. Each bound gets its own bin to ensure progress even with infinite keys."""
    value = part.name
    low = f"_low.{part.name}"
    high = f"_high.{part.name}"

    def offset_from_low(column: str) -> str:
        approx = f"double({column}) - {low}"
        exact = f"if(double({high}) - {low} < 1e18, double(bigint({column}) - {low}), {approx})"
        return exact if isinstance(part.dataType, IntegralType) else approx

    offset = offset_from_low(value)
    width = offset_from_low(high)
    interior_bin = f"floor(nvl(nanvl(try_divide({offset}, {width}), 0), 0) * {BINS})"
    return f"""WHEN NOT {low} <=> {high} THEN CASE
        WHEN {value} <=> {low} THEN -1 WHEN {value} <=> {high} THEN {BINS + 1} ELSE {interior_bin} END"""
