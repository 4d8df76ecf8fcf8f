"""Keyed merge-on-read tables, updated by numbered batches at a cost proportional to batch size.

Rewriting a large table for every small batch would cause write amplification. Instead, each
batch is stored separately and merged with the latest snapshot on read. Batches are periodically
compacted into a new snapshot to keep reads cheap.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.operators.totals import sum_by_key
from vergence.storage.versions import VERSION_COLUMN
from vergence.storage.warehouse import Warehouse

# In an ``UpsertTable``, a change with this column set to true deletes the row with that key.
TOMBSTONE_COLUMN = "_removed"


class BatchedTable(ABC):
    """Base class for a warehouse table updated in batches, with one row per value of ``keys``."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        snapshot_every: int = 50,
    ) -> None:
        self.path = warehouse.versions(name).path
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._batches = warehouse.versions(f"{name}/batches")
        self._snapshots = warehouse.versions(f"{name}/snapshots")

    def applied(self) -> list[int]:
        """Return the IDs of the applied batches in ascending order."""
        return list(self._batches.finished())

    def awaits(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` still needs to be applied.

        Raises ``ValueError`` if it has not been applied but a later batch has.
        """
        applied_ids = list(self._batches.finished(batch_id))
        if batch_id in applied_ids:
            return False
        if applied_ids:
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {applied_ids[-1]} in {self.path}"
            )
        return True

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Atomically apply ``changes`` as batch ``batch_id``.

        Batch IDs must be increasing. Replaying an applied batch is a no-op.
        """
        if not self.awaits(batch_id):
            return
        self._batches.publish(self._as_batch(changes).write.format("parquet"), batch_id)
        snapshot_id = max(self._snapshots.finished(), default=-1)
        if len(self._batches_after(snapshot_id)) >= self._snapshot_every:
            self._snapshots.publish(self.read().write.format("parquet"), batch_id)

    def read(self) -> DataFrame:
        """Return the current rows, or raise ``MissingTableError`` if no batch has been applied."""
        snapshot_id = max(self._snapshots.finished(), default=None)
        if snapshot_id is None:
            return self._combine(None, self._batches.read())
        snapshot = self._snapshots.read([snapshot_id]).drop(VERSION_COLUMN)
        newer_ids = self._batches_after(snapshot_id)
        return (
            self._combine(snapshot, self._batches.read(newer_ids))
            if newer_ids
            else snapshot
        )

    def _batches_after(self, snapshot_id: int) -> list[int]:
        return list(self._batches.finished(snapshot_id + 1))

    def _values(self, df: DataFrame) -> list[str]:
        return df.drop(VERSION_COLUMN, *self._keys).columns

    @abstractmethod
    def _as_batch(self, changes: DataFrame) -> DataFrame:
        """Convert ``changes`` to the rows stored for a batch."""

    @abstractmethod
    def _combine(self, snapshot: DataFrame | None, batches: DataFrame) -> DataFrame:
        """Return the result of merging the stored ``batches`` into ``snapshot``."""


class UpsertTable(BatchedTable):
    """A table whose changes upsert or delete rows by key. Keys must be unique within a batch."""

    def _as_batch(self, changes: DataFrame) -> DataFrame:
        return (
            changes
            if TOMBSTONE_COLUMN in changes.columns
            else changes.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        )

    def _combine(self, snapshot: DataFrame | None, batches: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*self._values(batches)), VERSION_COLUMN).alias(
            "latest"
        )
        changes = (
            batches.groupBy(*self._keys).agg(latest).select(*self._keys, "latest.*")
        )
        upserts = changes.where(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
        if snapshot is None:
            return upserts
        join_condition = [snapshot[key].eqNullSafe(changes[key]) for key in self._keys]
        return snapshot.join(changes, join_condition, "left_anti").unionByName(upserts)


class CounterTable(BatchedTable):
    """A table whose changes increment per-key totals. Totals keep the input data types."""

    def _as_batch(self, changes: DataFrame) -> DataFrame:
        totals = sum_by_key(changes, by=self._keys, measures=self._values(changes))
        return totals.to(changes.schema.toNullable())

    def _combine(self, snapshot: DataFrame | None, batches: DataFrame) -> DataFrame:
        changes = batches.drop(VERSION_COLUMN)
        return self._as_batch(
            changes if snapshot is None else snapshot.unionByName(changes)
        )
