"""Helpers for conforming DataFrames to their storage schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, since SQL databases and JSON reject NaN."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_columns}
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``, replacing NaN with null.

    A missing column raises an error instead of being filled with nulls.
    """
    target_schema = StructType.fromDDL(schema)
    return nan_to_null(df.select(*target_schema.names).to(target_schema))
