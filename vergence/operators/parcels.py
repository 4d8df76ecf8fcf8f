"""Co-locate each node's edges by shuffling compressed Arrow payloads instead of individual rows.

An edge consists mostly of two long node names, which a row-based shuffle repeats for every edge.
In a compressed payload sorted by name (the ``parcel`` column), an edge takes only a few bytes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.operators.vectors import register_module_by_value

register_module_by_value(__name__)

# Number of rows a task buffers while serializing or aggregating edges.
ROWS_AT_ONCE = 1 << 20

_EDGE_SCHEMA = pa.schema(
    {"src": pa.large_string(), "dst": pa.large_string(), "weight": pa.float64()}
)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= ROWS_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _merge_edges(edges: pa.Table) -> pa.Table:
    """Sum ``weight``, grouping and sorting by all other columns."""
    keys = edges.drop_columns("weight").column_names
    sums = edges.group_by(keys, use_threads=False).aggregate([("weight", "sum")])
    sorted_sums = sums.sort_by([(key, "ascending") for key in keys])
    return sorted_sums.rename_columns({"weight_sum": "weight"})


def _serialize_edges(edges: pa.Table) -> bytes:
    node_cols = {
        col: edges[col].combine_chunks().dictionary_encode() for col in ("src", "dst")
    }
    encoded = pa.table({**node_cols, "weight": edges["weight"]})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
        writer.write_table(encoded)
    return sink.getvalue().to_pybytes()


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in map(_merge_edges, _chunks(batches)):
        runs = np.unique(
            edges["part"].to_numpy(), return_index=True, return_counts=True
        )
        payloads = [
            _serialize_edges(edges.slice(offset, size))
            for offset, size in zip(*runs[1:])
        ]
        yield pa.record_batch({"part": runs[0], "parcel": payloads})


def edge_partition_id(n_partitions: int) -> Column:
    """Return an edge's partition ID as ``part``, based on the hash of ``src``."""
    return F.pmod(F.xxhash64("src"), F.lit(n_partitions)).cast("int").alias("part")


def pack_edges(edges: DataFrame, n_partitions: int) -> DataFrame:
    """Serialize ``edges`` into rows of partition ID (``part``) and payload (``parcel``)."""
    keyed_edges = edges.select(
        edge_partition_id(n_partitions), "src", "dst", F.col("weight").cast("double")
    )
    return keyed_edges.mapInArrow(_serialize_batches, "part int, parcel binary")


def unpack_edges(parcels: pa.Table) -> pa.Table:
    """Deserialize ``parcels`` and sum edge weights, grouping and sorting by ``src`` and ``dst``."""
    tables = (
        pa.ipc.open_stream(payload.as_buffer()).read_all()
        for payload in parcels["parcel"]
    )
    return _merge_edges(pa.concat_tables(table.cast(_EDGE_SCHEMA) for table in tables))


def _unpack_edge_counts(parcels: pa.Table) -> pa.Table:
    return unpack_edges(parcels).cast(
        pa.schema({"src": pa.string(), "dst": pa.string(), "weight": pa.int64()})
    )


def count_links(links: DataFrame, n_links: int) -> DataFrame:
    """Count the rows per ``src`` and ``dst`` pair as ``weight``. Both columns must be non-null.

    Output rows with the same ``src`` are contiguous. Duplicates are aggregated before the shuffle,
    so high-degree nodes do not cause skew. ``n_links`` only determines the partition count and may
    be an overestimate.
    """
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(n_links / ROWS_AT_ONCE), parallelism)
    return (
        pack_edges(links.withColumn("weight", F.lit(1)), n_partitions)
        .repartitionById(n_partitions, "part")
        .groupBy("part")
        .applyInArrow(_unpack_edge_counts, "src string, dst string, weight bigint")
    )
