"""A directory of named Parquet tables, each replaced atomically."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vergence.session import new_run_dir
from vergence.storage.versions import VERSION_COLUMN, VersionedOutput


class Warehouse:
    """A table store under ``root``, which defaults to a new path in the shared directory.

    ``compression`` sets the Parquet codec used by ``replace`` and defaults to the session's codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root or new_run_dir(spark)
        self._options = {"compression": compression} if compression else {}

    def versions(self, name: str) -> VersionedOutput:
        """Return the versioned output for ``name``."""
        return VersionedOutput(self.spark, f"{self.root}/{name}")

    def replace(
        self, name: str, df: DataFrame, partition_by: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Replace the contents of table ``name`` with ``df`` and return the stored rows.

        ``partition_by`` maps partition column names to expressions. Rows are not repartitioned by
        them, so a large partition is still written by many tasks.
        """
        partitions = dict(partition_by or {})
        writer = (
            df.withColumns(partitions).write.format("parquet").partitionBy(*partitions)
        )
        return self._open(
            df.schema, self.versions(name).publish(writer.options(**self._options))
        )

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the latest version of table ``name``; raise ``MissingTableError`` if none exists."""
        version_path = self.versions(name).current()
        if schema is None:
            return self.spark.read.parquet(version_path)
        return self._open(StructType.fromDDL(schema), version_path)

    def keep_current(
        self, name: str, schema: str, fingerprint: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return table ``name``, rebuilding it unless its stored input ``fingerprint`` matches.

        The fingerprint is a partition value within the version, so it stays in sync with the data.
        """
        if self.versions(name).finished():
            stored_df = self.read(name, f"{schema}, inputs string")
            if not stored_df.where(F.col("inputs") == fingerprint).isEmpty():
                return stored_df.drop("inputs")
        rebuilt_df = build().to(StructType.fromDDL(schema))
        return self.replace(name, rebuilt_df, {"inputs": F.lit(fingerprint)})

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically append ``df`` to log table ``name`` and return the appended rows."""
        return self._open(
            df.schema, self.versions(name).publish(df.write.format("parquet"))
        )

    def read_log(self, name: str) -> DataFrame:
        """Read all rows appended to log table ``name``."""
        return self.versions(name).read().drop(VERSION_COLUMN)

    def _open(self, schema: StructType, version_path: str) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(version_path).to(schema.toNullable())
        )
