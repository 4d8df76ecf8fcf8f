"""Build token shards from raw documents: detoxify, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet and read back,
so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from vergence.llm import queries
from vergence.llm.decontamination import drop_contaminated
from vergence.llm.mixture import plan_mixture
from vergence.llm.near_duplicates import drop_near_duplicates
from vergence.llm.tables import read_table
from vergence.session import new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return queries.toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    return plan_mixture(docs, queries.rotating_weights).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards and return each document's shard, position, length and checksum."""
    return queries.encode_and_audit(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_shards", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each output to the shared directory.

    Null and empty texts never count as duplicates or as contaminated; if they pass the classifier
    and are sampled, they encode to just the EOS token. Long texts are never truncated. Repeated
    rows are deduplicated like any other duplicate, with ties broken by lowest ID. A null source is
    treated as a separate source. All columns pass through unchanged until the last stage, and
    empty input produces empty output.
    """
    run_dir = new_run_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
