"""Entry points for review reports that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from vergence.reviews import ratings
from vergence.sources.review_feed import read_review_feed
from vergence.sources.tables import open_tables


def review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating, review count and share of negative reviews per salon."""
    tables = open_tables(spark, data_dir)
    return ratings.review_ratings(tables.reviews, tables.salons)


def reviews_monthly(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Aggregate reviews by salon and month, reading the saved JSON feed at ``files`` if set."""
    reviews = (
        read_review_feed(spark, files)
        if files
        else open_tables(spark, data_dir).reviews
    )
    return ratings.reviews_monthly(reviews)


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the complaint topics in negative reviews, per salon and overall."""
    return ratings.complaint_topics(open_tables(spark, data_dir).reviews)
