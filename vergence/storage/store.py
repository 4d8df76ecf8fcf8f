"""Common interface for file-based and database table storage."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession


class MissingTableError(LookupError):
    """Raised when the requested table has no committed write."""


class TableStore(Protocol):
    """A store of named tables that are replaced atomically."""

    spark: SparkSession

    def replace(
        self, name: str, df: DataFrame, partition_by: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Replace the contents of table ``name`` with ``df`` and return the stored rows."""

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read table ``name``, or raise ``MissingTableError`` if it does not exist."""

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically append a small ``df`` to log table ``name`` and return the appended rows."""
