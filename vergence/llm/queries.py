"""Queries that run each operator with its production settings on a corpus directory's tables."""

import itertools
import os
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vergence.llm.chat_template import extract_masked_texts, parse_turns
from vergence.llm.decontamination import find_contamination
from vergence.llm.flow import Source
from vergence.llm.identifiers import KINDS
from vergence.llm.language_model import train_language_model
from vergence.llm.line_chunks import remove_repeated_chunks
from vergence.llm.mixture import plan_mixture
from vergence.llm.near_duplicates import near_duplicate_groups
from vergence.llm.neighbours import top_k_neighbours
from vergence.llm.personal_data import find_personal_data
from vergence.llm.reply_trees import format_reply_trees, reply_chains
from vergence.llm.tables import read_table
from vergence.llm.token_shards import read_token_shards, write_token_shards
from vergence.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from vergence.llm.unigrams import Vocabulary
from vergence.session import new_run_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50
QUANTISATION = 256


def _digest(parts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(parts, separator), 256)


def _is_held_out(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 1


def encode_and_audit(
    documents: DataFrame, target: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards to ``target``, then read them back as one audit row per document."""
    spark = documents.sparkSession
    output_dir = target or new_run_dir(spark)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    write_token_shards(documents, output_dir, tokenizer_file, END_ID)
    return read_token_shards(spark, output_dir, with_ids=False)


def token_shard_audit(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to token shards and return each document's position, length and checksum."""
    documents = read_table(spark, data_dir, "documents")
    return encode_and_audit(documents, target, tokenizer_dir).drop("shard")


def format_and_audit(conversations: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return digests of its turns and loss mask."""
    messages = conversations.select(
        "conv_id", F.col("turn").alias("message_id"), "role", "text"
    )
    formatted = F.col("formatted")
    parsed = format_reply_trees(messages, reply_chains(messages)).withColumns(
        {
            "turns": parse_turns(formatted),
            "learned": F.array_join(
                extract_masked_texts(formatted, F.col("loss_spans")), ""
            ),
        }
    )
    serialized_turns = F.transform(
        "turns", lambda t: F.format_string("%s\n%s\n", t.role, t.text)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _digest(serialized_turns, "").alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def chat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each conversation's turns and loss mask, parsed from its formatted text."""
    return format_and_audit(read_table(spark, data_dir, "conversations"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.col("item_ids"), ",").alias("items_sha256"),
        "contaminated",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, SHINGLE_WORDS, SIMILAR_PERCENT)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus from each document's text."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def rotating_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign ``SOURCE_WEIGHTS`` to the sources in round-robin order."""
    return dict(zip(sources, itertools.cycle(SOURCE_WEIGHTS)))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the mixture, with its source's size and target."""
    mixture = plan_mixture(read_table(spark, data_dir, "documents"), rotating_weights)
    names = list(mixture.targets)
    source_stats = {
        "sources": pa.array([[name] for name in names], pa.list_(pa.string())),
        "source_size": pa.array(
            [mixture.source_sizes[name] for name in names], pa.int64()
        ),
        "target": pa.array([mixture.targets[name] for name in names], pa.float64()),
    }
    return (
        mixture.allocation()
        .join(F.broadcast(spark.createDataFrame(pa.table(source_stats))), "sources")
        .select("doc_id", "size", "source_size", "target", "taken", "copies")
    )


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out a third for evaluation."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity(documents, labels.where(~_is_held_out(TOXICITY_FOLDS)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity_model(documents, data_dir).score(documents)
    return scored.select(
        "doc_id",
        _is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with unigram and context-mixing models trained on 80% of the corpus."""
    held_out = _is_held_out(LANGUAGE_MODEL_FOLDS).alias("held_out")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text"
    )
    training = documents.where(~F.col("held_out"))
    vocabulary = Vocabulary.of(training)
    return (
        train_language_model(training)
        .score(documents, baseline=vocabulary)
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            "bits_per_byte",
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to integers and find the top 5 by inner product for every 50th vector."""

    def quantize(component: Column) -> Column:
        scaled = QUANTISATION * component.cast("double")
        # Round down as a double; F.floor would turn NaN and infinities into finite integers.
        return F.rint(scaled) - (F.rint(scaled) > scaled).cast("double")

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    queries = vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    neighbours = top_k_neighbours(queries, vectors, NEIGHBOURS)
    return neighbours.withColumn("score", F.col("score").try_cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        _digest(serialize_spans(filter_spans(*KINDS)), ",").alias("base_sha256"),
        F.array_join(serialize_spans(F.col("spans")), ",").alias("spans"),
    )
