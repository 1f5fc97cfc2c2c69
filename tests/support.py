"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from millage.plain_sql import plain_sql
from millage.sources.schemas import SCHEMAS


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named source table in ``folder``. Omitted columns are null."""
    for name, records in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, which Spark ignores, then rename it so a running stream never reads a partial file.
        pq.write_table(_to_arrow_table(name, records), table_dir / ".draft")
        (table_dir / ".draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def make_source_df(
    spark: SparkSession, table_name: str, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the named source table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = spark.createDataFrame([], schema).schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, sorted for order-independent comparison."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return in_order(tuple(row.values()) for row in table.to_pylist())


def in_order(records: Iterable[tuple]) -> list[tuple]:
    """Sort tuples using the same ordering as ``rows``."""
    return sorted(records, key=lambda row: [_sort_key(value) for value in row])


def assert_matches_sql(result: DataFrame, data_dir: str | Path, job_name: str) -> None:
    """Assert that a job's columns and rows match its reference SQL, within floating-point tolerance."""
    expected = run_sql(data_dir, plain_sql(job_name))
    assert result.columns == expected.column_names
    actual_rows = rows(result)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in expected_row
        )
        assert (
            actual_row == expected_row or actual_row == approx_row
        ), f"{actual_row} is not {expected_row}"


def great_circle_metres(lat1: float, lon1: float, lat2: float, lon2: float) -> int:
    """Return the great-circle distance, rounded to the nearest metre."""
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return round(2 * 6371008.8 * math.asin(math.sqrt(min(haversine, 1))))


def group_by_label(labelled_items: Iterable[tuple]) -> set[frozenset]:
    """Group ``(item, label)`` pairs into sets of items that share a label."""
    groups = defaultdict(set)
    for item, label in labelled_items:
        groups[label].add(item)
    return set(map(frozenset, groups.values()))


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of the undirected graph defined by ``edges``."""
    component_by_node: dict = {}
    for a, b in edges:
        component_a = component_by_node.setdefault(a, {a})
        component_b = component_by_node.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            component_by_node.update(dict.fromkeys(component_b, component_a))
    return set(map(frozenset, component_by_node.values()))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, including adaptive query execution changes if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


# Disable partition coalescing and auto-broadcast so small inputs run like large ones: many partitions, shuffle joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _to_arrow_table(table_name: str, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table_name]))


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1, float(f"{value:.7e}"))
    if isinstance(value, int | Decimal | str | datetime):
        return (1, value)
    return (1, repr(value))
