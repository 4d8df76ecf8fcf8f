"""Helpers for comparing Spark and DuckDB results and for building small test inputs."""

import math
import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vergence.sources.schemas import SOURCE_SCHEMAS

type Rows = Sequence[Mapping[str, object]]


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` on DuckDB, with the source tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in SOURCE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).to_view(table_name)
        return connection.sql(sql).to_arrow_table()


def create_source_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from ``rows``, cast to the source schema. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS[table_name]))
    assert all(set(row) <= set(schema.names) for row in rows)
    columns = [
        pa.array(
            [pa.scalar(row.get(f.name)).cast(f.type).as_py() for row in rows], f.type
        )
        for f in schema
    ]
    return pa.table(columns, schema=schema)


def frame(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from ``rows`` using the source table's schema."""
    return spark.createDataFrame(
        create_source_table(table_name, rows), SOURCE_SCHEMAS[table_name]
    )


def write_tables(output_dir: Path, **tables: Rows) -> str:
    """Write every source table as Parquet and return the directory. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SOURCE_SCHEMAS:
        pq.write_table(
            create_source_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given columns, as tuples sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Convert ``df`` to Arrow and compare it with ``expected`` using ``assert_same_table``."""
    assert_same_table(df.toArrow(), expected)
