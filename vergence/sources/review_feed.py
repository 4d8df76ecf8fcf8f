"""Reader for the saved review feed, where each JSON document holds a salon and its reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMA = """
    pos string,
    reviews array<struct<
        author: string, stars: int, relative_date: string, review_text: string, collected_on: date
    >>
"""


def read_review_feed(
    spark: SparkSession, path: str, pretty_printed: bool = False
) -> DataFrame:
    """Return one row per review, failing on malformed documents to avoid silent data loss.

    Expects JSON Lines, or one document or array per file if ``pretty_printed`` is set.
    """
    reader = spark.read.schema(FEED_SCHEMA).options(
        mode="FAILFAST", multiLine=pretty_printed
    )
    return reader.json(path).select("pos", F.inline("reviews"))
