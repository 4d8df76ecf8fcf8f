"""Read streaming sources and run the queries that update streaming tables."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vergence.sources.schemas import SOURCE_SCHEMAS
from vergence.storage.batched import TOMBSTONE_COLUMN
from vergence.storage.warehouse import Warehouse
from vergence.streaming.tables import StreamingTable

# State is never evicted, so it must be stored on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, source: str, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files in ``inbox`` as a stream, using the schema of ``source``."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[source])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


def start(
    stream: StreamingTable, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start or resume ``stream``, triggering every ``interval`` or, if omitted, until caught up.

    The checkpoint is stored in the table's directory because the two share batch IDs. The table
    uses those IDs to skip batches that are replayed after a restart.
    """
    table = stream.stored_in(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.awaits(batch_id):
            table.apply(batch_df, batch_id)
        else:
            # A replayed batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream.changes.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{table.path}/checkpoint")
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _temporary_conf_defaults(warehouse.spark, STATE_SETTINGS):
        return writer.start()


def process_available_data(stream: StreamingTable, warehouse: Warehouse) -> DataFrame:
    """Process all data that has arrived since the last run and return the stored table.

    Returns an empty DataFrame if no batch has been applied yet.
    """
    start(stream, warehouse).awaitTermination()
    table = stream.stored_in(warehouse)
    if table.applied():
        return table.read()
    return warehouse.spark.createDataFrame(
        [], stream.changes.drop(TOMBSTONE_COLUMN).schema
    )
