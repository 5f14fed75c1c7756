"""Test helpers for building small tables and comparing results against reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cityvane.schemas import FLAGS, HOURS, NOISE_LEVELS, TABLES


def create_isolated_session(
    spark: SparkSession, config: Mapping[str, str]
) -> SparkSession:
    """Create a session in the same application so that config overrides do not leak into other tests."""
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    return session


def create_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named source table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def create_table_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows), TABLES[name])


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(name, rows), path)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_hourly_row(day: date, value: object = 1, **columns) -> dict:
    """Build an air row (station 1, magnitude 3) measured and delivered on ``day``, with all hours valid and set to ``value``."""
    row = {
        "feed": "air",
        "file_date": day,
        "estacion": "1",
        "magnitud": "3",
        "punto_muestreo": "p",
    }
    row |= {"ano": str(day.year), "mes": str(day.month), "dia": str(day.day)}
    return row | dict.fromkeys(HOURS, str(value)) | dict.fromkeys(FLAGS, "V") | columns


def make_noise_row(line_no: int, day: date, value: str = "50,5", **columns) -> dict:
    """Build a full-day noise row for station 1 with all noise levels set to ``value``."""
    row = {"line_no": line_no, "nmt": "1", "tipo": "T"}
    row |= {"anio": str(day.year), "mes": str(day.month), "dia": str(day.day)}
    return row | dict.fromkeys(NOISE_LEVELS, value) | columns


def _order(row: tuple) -> list:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return [
        repr(non_floats),
        [
            round(value, 6)
            for value in row
            if isinstance(value, float) and value == value
        ],
        repr(row),
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-8, abs_tol=1e-12) or (
            found != found and expected != expected
        )
    return found == expected


def _to_hashable(value: object) -> object:
    return tuple(value) if isinstance(value, list) else value


def assert_rows_equal(
    found: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and all other values exactly."""
    if isinstance(found, DataFrame):
        found = zip(*(column.to_pylist() for column in found.toArrow().columns))
    found, expected = (
        [tuple(map(_to_hashable, row)) for row in rows] for rows in (found, expected)
    )
    unmatched = Counter(found)
    unmatched.subtract(expected)
    extra, missing = (
        sorted(counts.elements(), key=_order) for counts in (+unmatched, -unmatched)
    )
    assert len(found) == len(expected), (extra[:3], missing[:3])
    for actual_row, expected_row in zip(extra, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def run_duckdb_query(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(statement)


def assert_matches_sql(found: DataFrame, data_dir: str, statement: str) -> None:
    result = run_duckdb_query(data_dir, statement)
    assert found.columns == [column[0] for column in result.description]
    expected = result.fetchall()
    assert expected, "an empty result proves nothing"
    assert_rows_equal(found, expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
