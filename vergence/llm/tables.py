"""Read the tables in a corpus directory.

documents       doc_id, text, source and any other columns
labels          doc_id, toxic (0 or 1), for a subset of the documents
benchmark       item_id, text
conversations   conv_id, turn, role, text
embeddings      vec_id, embedding (a numeric array)
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
