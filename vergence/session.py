"""SparkSession setup and shared checkpoint storage for data that must survive executor loss."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuned for small data in local mode, where startup overhead dominates: small memory pages,
# parallel GC, no per-session class loader and no verbose query plans for the disabled UI.
LOCAL_MODE_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:+UseTransparentHugePages",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Sizing is left to ``spark-submit`` unless set in ``settings``."""
    builder = SparkSession.builder.appName("vergence")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))


def estimate_partitions(df: DataFrame, bytes_per_partition: int) -> int:
    """Estimate a partition count from the input size, at least the shuffle partition count.

    Sources of unknown size, such as database tables, are excluded from the estimate.
    """
    spark = df.sparkSession
    default_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    input_bytes = sum(size for size in sizes if size < default_size)
    return max(
        get_shuffle_partitions(spark), math.ceil(input_bytes / bytes_per_partition)
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Falls back to a temporary directory only if none is configured and Spark runs in local mode.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="vergence-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory, for a run without an explicit target."""
    return f"{get_shared_dir(spark).rstrip('/')}/vergence-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_columnar(df: DataFrame) -> DataFrame:
    """Like ``checkpointed``, but write compressed Parquet so that later reads can prune columns."""
    path = new_run_dir(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently[Result](
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently, so small jobs use cores large ones leave idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
