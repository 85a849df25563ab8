"""Helpers for building test data, running DuckDB SQL over a dataset and comparing results."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airlattice import runtime
from airlattice.jobs import publish
from airlattice.operators import (
    components,
    joins,
    ordering,
    ranking,
    selection,
    spatial,
)
from airlattice.sources import single_file
from airlattice.sources.dataset import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse an ISO timestamp without a time zone as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from row tuples and a flat Spark DDL schema."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    columns = [[row[position] for row in rows] for position in range(len(fields))]
    return pa.table(columns, pa.schema(fields))


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from row tuples and a flat Spark DDL schema."""
    return spark.createDataFrame(to_arrow_table(rows, schema))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    return [tuple(row.values()) for row in _sort_table(df).to_pylist()]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def huge_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths: salting, dense cells, range partitioning and no broadcasts."""
    with (
        patch.multiple(joins, ROWS_PER_SALT=20, BROADCAST_ROWS=0),
        patch.multiple(spatial, CROWD_SIZE=6),
        patch.multiple(components, EDGES_PER_TASK=20),
        patch.multiple(publish, RECOUNTED_BYTES=0),
        patch.multiple(ordering, NUMBERED_PER_TASK=0),
        patch.multiple(ranking, RANKED_PER_TASK=0),
        patch.multiple(runtime, SMALL_TABLE_BYTES=0),
        patch.multiple(selection, BINS=8),
        patch.multiple(single_file, ROWS_PER_PART=40),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "3"),
    ):
        yield


def shared_dataset(name: str) -> str:
    """Return the directory of a shared test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the dataset's tables as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = f"{data_dir}/{table}.parquet"
            if os.path.exists(path):
                path_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{path_glob}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and unordered rows. Non-coordinate floats use a tolerance."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(actual_col.type) and "itude" not in name:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            row_index = next(
                n for n, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            actual_row, expected_row = (
                table.slice(row_index, 1).to_pylist() for table in (actual, expected)
            )
            raise AssertionError(f"{name} differs: {actual_row} != {expected_row}")


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            (
                pa.timestamp("us", "UTC")
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]
    sort_fields = sorted(
        fields, key=lambda f: pa.types.is_floating(f[1]) and "itude" not in f[0]
    )
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
