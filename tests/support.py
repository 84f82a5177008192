"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from samefolk import limits, plain_sql
from samefolk.sources.inputs import SCHEMAS

# Limits low enough that a few hundred rows exercise the code paths for very large inputs.
TIGHT_LIMITS = {
    limits.TILE_ROWS.setting: 60,
    limits.COMPONENT_ROWS.setting: 30,
    limits.VECTOR_COPIES.setting: 5,
    limits.TASK_ROWS.setting: 40,
    limits.PAGE_BYTES.setting: 2_000,
    limits.BROADCAST_ROWS.setting: 2,
    limits.BROADCAST_BYTES.setting: 100,
}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def parametrize_inputs(*names: str):
    """Run a test once for each named input fixture, which it receives as ``folder``."""
    return pytest.mark.parametrize("folder", names, indirect=True)


@contextmanager
def settings(spark, values: Mapping[str, object]):
    """Set Spark session configs and unset them on exit. Previous values are not restored."""
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_reference_sql(folder: str, name: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the result."""
    return pa.table(connect_duckdb(folder).sql(plain_sql.build_statement(name)))


def to_tuples(result) -> list[tuple]:
    """Convert a Spark DataFrame or Arrow table to a list of row tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that results match, ignoring row order; floats may differ in the ninth decimal."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else to_tuples(rows), key=_exact_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"got {got}\nwanted {wanted}"
    assert len(actual) == len(expected)


class Records:
    """Valid vectors from an input folder, sorted by record ID, with their pairwise distances."""

    def __init__(self, folder: str):
        rows = sorted(
            read_rows(folder, "profile_vectors"), key=lambda row: row["record_id"]
        )
        self.rows = [row for row in rows if is_usable(row["embedding"])]
        self.ids = [row["record_id"] for row in self.rows]
        self.at = {record_id: index for index, record_id in enumerate(self.ids)}
        self.platforms = np.array([row["platform"] for row in self.rows])
        self.unit = normalize_rows([row["embedding"] for row in self.rows]).reshape(
            -1, 64
        )
        self.distance = np.abs(np.round(1 - self.unit @ self.unit.T, 9))
        labels_by_account = {
            row[:2]: row[2]
            for row in to_tuples(run_reference_sql(folder, "account_labels"))
        }
        self.labels = [
            labels_by_account.get((row["platform"], row["alias"])) for row in self.rows
        ]

    def between(self, left_id: int, right_id: int) -> float:
        return self.distance[self.at[left_id], self.at[right_id]]

    def pairs(self, threshold: float) -> list[tuple[float, int, int]]:
        """Return sorted (distance, left index, right index) tuples for pairs below the threshold."""
        pair_indices = np.argwhere(np.triu(self.distance < threshold, 1))
        return sorted((self.distance[a, b], a, b) for a, b in pair_indices)


def is_usable(vector: list | None) -> bool:
    is_complete = vector is not None and len(vector) == 64 and None not in vector
    return is_complete and all(map(math.isfinite, vector)) and any(vector)


def normalize_rows(vectors) -> np.ndarray:
    return np.array([np.divide(vector, math.hypot(*vector)) for vector in vectors])


def area_under_curve(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels, bool)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def _exact_sort_key(value) -> str:
    if isinstance(value, tuple | list):
        return "|".join(map(_exact_sort_key, value))
    return "" if isinstance(value, float) else repr(value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted
