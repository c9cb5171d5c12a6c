"""Shared test helpers. Rows are plain dicts or tuples, with timestamps in epoch microseconds."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import tables as recorded_tables
from tidemark.sources.tables import SourceTable

SECOND = 1_000_000
MINUTE = 60 * SECOND
HALF_HOUR = 30 * MINUTE
BASE_TIMESTAMP = 1_767_225_600 * SECOND  # 2026-01-01T00:00:00Z

Row = dict[str, Any]

TABLES = [
    table for table in vars(recorded_tables).values() if isinstance(table, SourceTable)
]
_TYPES = {
    "boolean": pa.bool_(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def micros_at(seconds: float) -> int:
    """Convert an offset in seconds from BASE_TIMESTAMP to epoch microseconds."""
    return BASE_TIMESTAMP + round(seconds * SECOND)


def make_arrivals(event_times: Iterable[float | None], first_id: int = 0) -> list[Row]:
    """Build rows that arrive one second apart, in input order, from event times in seconds since BASE_TIMESTAMP."""
    return [
        {
            "arrival_id": n,
            "arrived_at": micros_at(100 + n),
            "partition_id": 0,
            "run_id": None,
            "event_id": f"event-{n}",
            "user_id": "user-0",
            "event_type": "view",
            "event_time": None if event_time is None else micros_at(event_time),
        }
        for n, event_time in enumerate(event_times, first_id)
    ]


def to_arrow_table(rows: Iterable[Row], schema: str) -> pa.Table:
    fields = (field.split() for field in schema.split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema((name, _TYPES[type_name]) for name, type_name in fields)
    )


def frame(spark: SparkSession, rows: Iterable[Row], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def arrow_to_rows(table: DataFrame | pa.Table) -> list[Row]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    target_fields = (
        (f.name, pa.int64() if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    )
    return table.cast(pa.schema(target_fields)).to_pylist()


def group_rows_by(
    rows: Iterable[Row], key: str | Callable[[Row], Any]
) -> dict[Any, list[Row]]:
    get_key = itemgetter(key) if isinstance(key, str) else key
    groups = defaultdict(list)
    for row in rows:
        groups[get_key(row)].append(row)
    return groups


def assert_same_rows(
    actual: DataFrame | Iterable[Row], expected: Iterable[Row | tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing columns by position and floats with a tolerance."""

    def sort_rows(rows: Iterable[Row | tuple]) -> list[tuple]:
        tuples = (tuple(row.values()) if isinstance(row, dict) else row for row in rows)
        return sorted(
            tuples, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
        )

    def with_float_tolerance(row: tuple) -> tuple:
        return tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )

    actual = sort_rows(
        arrow_to_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == with_float_tolerance(
            expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def conf(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class Tables:
    """A directory of source tables stored as Parquet."""

    folder: Path

    @classmethod
    def write(cls, folder: Path, **rows_by_table: list[Row]) -> "Tables":
        """Write every source table to Parquet, leaving unspecified tables empty."""
        folder.mkdir(exist_ok=True)
        for table in TABLES:
            arrow_table = to_arrow_table(
                rows_by_table.get(table.name, []), table.schema
            )
            fields_with_naive_ts = (
                f.with_type(pa.timestamp("us")) if f.name == "ts" else f
                for f in arrow_table.schema
            )
            pq.write_table(
                arrow_table.cast(pa.schema(fields_with_naive_ts)),
                folder / f"{table.name}.parquet",
            )
        return cls(folder)

    @property
    def path(self) -> str:
        return str(self.folder)

    def rows(self, table: SourceTable) -> list[Row]:
        return arrow_to_rows(pq.read_table(self.folder / f"{table.name}.parquet"))

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in TABLES:
                connection.read_parquet(
                    f"{self.folder}/{table.name}.parquet"
                ).create_view(table.name)
            return pa.table(connection.sql(query))
