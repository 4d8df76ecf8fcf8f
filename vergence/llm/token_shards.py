"""Store a corpus as binary shards of token IDs, ordered by document ID.

Tasks write shards directly to shared storage, using file names unique to each task attempt. Spark
commits the manifest as Parquet, and it lists only shards from successful attempts, so orphaned
files from a lost executor are never read.
"""

import itertools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from vergence.llm import pfor
from vergence.llm.arrays import is_run_start
from vergence.llm.shard_file import ShardReader, ShardWriter, resolve_uri
from vergence.llm.tasks import broadcast_model, slice_batches
from vergence.llm.tokenization import Encoder
from vergence.session import get_shuffle_partitions

SHARD_TOKENS = 1 << 27
_ENCODE_BATCH_SIZE = 1 << 21
_DECODE_BATCH_SIZE = 1 << 18
_RANGES_PER_TOTAL = 1024

_MANIFEST_SCHEMA = "id_range long, part long, file string, n_documents long, n_tokens long, n_bytes long"
_DOCUMENTS_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, shard string"
)


def _qualify_path(spark: SparkSession, directory: str) -> str:
    """Fully qualify ``directory`` so that tasks do not mistake it for a local path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def write_token_shards(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = pfor.PERCENTILE,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write shards in ascending ``doc_id`` order.

    ``output_dir`` must be accessible from all executors and must not already contain a manifest.
    A shard is closed after the batch that brings it to ``shard_tokens`` tokens. Documents are
    never split or truncated.

    A null or empty text is encoded as just ``end_id``. Rows are not deduplicated. Ties on
    ``doc_id`` are ordered by text, and null IDs sort last. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    output_dir = _qualify_path(documents.sparkSession, output_dir)
    encoder = broadcast_model(documents.sparkSession, Encoder(tokenizer_file))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, but by default the tokenizer starts a thread per host core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        filesystem, root = resolve_uri(output_dir)
        batch_iter = slice_batches(batches, _ENCODE_BATCH_SIZE)
        for part, first_batch in enumerate(batch_iter):
            id_range = first_batch["id_range"][0].as_py()
            file = f"shards/{id_range:07d}-{part:04d}-{uuid.uuid4().hex}.pfor"
            filesystem.create_dir(f"{root}/shards")
            with filesystem.open_output_stream(f"{root}/{file}") as sink:
                writer = ShardWriter(sink, percentile)
                for batch in itertools.chain([first_batch], batch_iter):
                    ids, offsets = encoder.value.encode(batch["text"])
                    terminated_ids = np.insert(ids, offsets[1:], end_id)
                    writer.append(batch["doc_id"], terminated_ids, np.diff(offsets) + 1)
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
                stats = {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}
                entry = {"id_range": id_range, "part": part, "file": file, **stats}
                entry["n_bytes"] = sink.tell()
            yield pa.RecordBatch.from_pylist([entry])

    doc_id_order = F.col("doc_id").asc_nulls_last()
    (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        # A text prefix spreads skewed IDs across partitions and keeps Spark's key sample small.
        .repartitionByRange(doc_id_order, F.substring("text", 1, 32))
        .sortWithinPartitions(doc_id_order, "text")
        .withColumn("id_range", F.spark_partition_id())
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.parquet(f"{output_dir}/manifest")
    )


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per shard, with its global token offset as ``start``."""

    def sum_preceding_tokens(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    shards = shards.withColumn(
        "section", F.floor(F.col("id_range") / _RANGES_PER_TOTAL)
    )
    sections = (
        shards.groupBy("section")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "section", sum_preceding_tokens(Window.orderBy("section")).alias("start")
        )
    )
    local_offset = sum_preceding_tokens(
        Window.partitionBy("section").orderBy("id_range", "part")
    )
    manifest = shards.join(sections, "section").withColumn(
        "start", F.col("start") + local_offset
    )
    return manifest.drop("section")


def read_token_shards(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Decode the shards into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's global token offset. ``ids_crc32`` is the CRC-32 of its token IDs
    as little-endian unsigned 32-bit integers, and ``shard`` is the path of its shard file. Pass
    ``with_ids=False`` to omit the ``ids`` column.
    """
    input_dir = _qualify_path(spark, input_dir)

    def decode_shard(
        reader: ShardReader, file: str, start: int
    ) -> Iterator[pa.RecordBatch]:
        batch_starts = np.flatnonzero(
            is_run_start(reader.bounds[:-1] // _DECODE_BATCH_SIZE)
        )
        for doc_start, doc_end in itertools.pairwise(
            [*batch_starts, len(reader.doc_ids)]
        ):
            offsets = reader.bounds[doc_start : doc_end + 1]
            ids, local_offsets = (
                reader.tokens(offsets[0], offsets[-1]),
                offsets - offsets[0],
            )
            columns = {
                "doc_id": reader.doc_ids[doc_start:doc_end],
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[a:b]) for a, b in itertools.pairwise(local_offsets)
                ],
                "shard": pa.repeat(f"{input_dir}/{file}", doc_end - doc_start),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    local_offsets, ids.astype(np.int64)
                )
            yield pa.record_batch(columns)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_uri(input_dir)
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as source:
                yield from decode_shard(ShardReader(source), **entry)

    shards = read_manifest(spark, input_dir).select("file", "start")
    schema = f"{_DOCUMENTS_SCHEMA}, ids array<long>" if with_ids else _DOCUMENTS_SCHEMA
    return shards.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )
