"""Versioned outputs, replaced atomically by publishing a new version alongside the old one.

Overwriting a directory empties it first, so a job that fails midway leaves readers with no data.
Instead, each write goes to a new ``version=<number>-<attempt>`` directory and becomes visible only
once Spark commits it with a ``_SUCCESS`` marker. Readers see the previous version until then.
Nothing is renamed or deleted, so the guarantee also holds on object stores.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from vergence.storage.store import MissingTableError

VERSION_COLUMN = "version"
_SUCCESS_MARKER_SETTING = "mapreduce.filecommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class VersionedOutput:
    """An output stored as numbered versions under ``path``. Concurrent writers are unsupported."""

    spark: SparkSession
    path: str

    def finished(self, min_version: int = 0) -> dict[int, str]:
        """Map each committed version from ``min_version`` onward to its path, in ascending order.

        Older version directories are not scanned, so a long history adds little overhead.
        """
        marker_glob = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{self.path}/{VERSION_COLUMN}={_version_glob_from(min_version)}*/_SUCCESS"
        )
        file_system = marker_glob.getFileSystem(self.spark._jsc.hadoopConfiguration())
        dir_names = sorted(
            marker.getPath().getParent().getName()
            for marker in file_system.globStatus(marker_glob)
        )
        return {
            _parse_version_number(name): f"{self.path}/{name}" for name in dir_names
        }

    def require(self, min_version: int = 0) -> dict[int, str]:
        """Return ``finished(min_version)``, or raise ``MissingTableError`` if it is empty."""
        committed = self.finished(min_version)
        if not committed:
            raise MissingTableError(f"No run has finished writing {self.path}")
        return committed

    def current(self) -> str:
        """Return the path of the latest committed version."""
        committed = self.require()
        return committed[max(committed)]

    def read(
        self, versions: Sequence[int] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read the given ``versions`` as Parquet, defaulting to all committed versions.

        The result includes a ``version`` column that sorts in version number order.
        """
        committed = self.require(min(versions or [0]))
        reader = self.spark.read.option("basePath", self.path)
        paths = [
            committed[version]
            for version in (committed if versions is None else versions)
        ]
        return (reader.schema(schema) if schema else reader).parquet(*paths)

    def publish(self, writer: DataFrameWriter, version: int | None = None) -> str:
        """Write ``version`` (by default the next one) using ``writer`` and return its path.

        A committed version is never rewritten, which makes replays idempotent.
        """
        committed = self.finished(version or 0)
        if version is None:
            version = max(committed, default=0) + 1
        if version in committed:
            return committed[version]
        version_path = (
            f"{self.path}/{VERSION_COLUMN}={version:010d}-{uuid.uuid4().hex[:8]}"
        )
        writer.option(_SUCCESS_MARKER_SETTING, "true").mode("errorifexists").save(
            version_path
        )
        return version_path


def _version_glob_from(min_version: int) -> str:
    """Build a glob matching zero-padded versions greater than or equal to ``min_version``."""
    digits = f"{min_version:010d}"
    higher_patterns = [
        f"{digits[:i]}[{int(d) + 1}-9]" for i, d in enumerate(digits) if d != "9"
    ]
    return "{" + ",".join([digits, *higher_patterns]) + "}"


def _parse_version_number(dir_name: str) -> int:
    return int(dir_name.removeprefix(f"{VERSION_COLUMN}=").partition("-")[0])
