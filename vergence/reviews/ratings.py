"""Rating and complaint metrics per salon. Outputs never include authors or review text."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_with_total
from vergence.functions.dates import truncate_to_month
from vergence.functions.numbers import safe_divide
from vergence.functions.text import look_up
from vergence.model.network import with_salon
from vergence.operators.totals import sum_by_key

# Polish word stems used to detect each complaint topic.
TOPIC_STEMS = {
    "service": ("obsług",),
    "exam": ("badani",),
    "lenses": ("szkł", "szkieł", "wad"),
    "claims": ("reklamacj",),
    "price": ("cen",),
}

# Duration of each inflected Polish time unit, as in "3 tygodnie temu" ("3 weeks ago").
DAYS_PER_UNIT = {
    **dict.fromkeys(("godzinę", "godziny", "godzin"), 0),
    **dict.fromkeys(("dzień", "dni"), 1),
    **dict.fromkeys(("tydzień", "tygodnie", "tygodni"), 7),
}
MONTHS_PER_UNIT = {
    **dict.fromkeys(("miesiąc", "miesiące", "miesięcy"), 1),
    **dict.fromkeys(("rok", "lata", "lat"), 12),
}
_RELATIVE_DATE_PATTERN = r"\A(?:Edytowano )?(?:(\d{1,3}) )?(\S+) temu\z"


def _rating() -> Column:
    """Return the star rating, or null if it is missing or a placeholder value."""
    return F.when(F.col("stars").between(1, 5), F.col("stars"))


def _is_negative() -> Column:
    return F.col("stars").isin(1, 2)


def estimate_review_date() -> Column:
    """Estimate the review date by subtracting ``relative_date`` from ``collected_on``."""
    count_text, unit = (
        F.regexp_extract("relative_date", _RELATIVE_DATE_PATTERN, group)
        for group in (1, 2)
    )
    count = F.when(count_text == "", 1).otherwise(count_text.cast("int"))
    return F.coalesce(
        F.date_sub("collected_on", count * look_up(unit, DAYS_PER_UNIT)),
        F.add_months("collected_on", -count * look_up(unit, MONTHS_PER_UNIT)),
    )


def review_ratings(reviews: DataFrame, salons: DataFrame) -> DataFrame:
    """Compute the review count, mean rating and share of one- and two-star reviews per salon."""
    metrics = {
        "reviews": F.count("*"),
        "rated": F.count(_rating()),
        "mean_stars": F.avg(_rating()),
        "negative": F.count_if(_is_negative()),
        "negative_share": safe_divide(F.count_if(_is_negative()), F.count("*")),
    }
    ratings = reviews.groupBy("pos").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    return with_salon(ratings, salons, "area").select("pos", "area", *metrics)


def reviews_monthly(reviews: DataFrame) -> DataFrame:
    """Aggregate review counts and ratings by salon and month; unparseable dates get a null month."""
    return reviews.groupBy(
        "pos", truncate_to_month(estimate_review_date()).alias("month")
    ).agg(
        F.count("*").alias("reviews"),
        F.avg(_rating()).alias("mean_stars"),
        F.count_if(_is_negative()).alias("negative"),
    )


def complaint_topics(
    reviews: DataFrame, topic_stems: Mapping[str, Sequence[str]] = TOPIC_STEMS
) -> DataFrame:
    """Rank topics by negative review count, per salon and overall (null ``pos``)."""
    text = F.col("text")
    topic_flags = {
        topic: reduce(or_, [text.contains(stem) for stem in stems]).cast("int")
        for topic, stems in topic_stems.items()
    }
    complaints = (
        reviews.where(_is_negative())
        .select("pos", F.lower("review_text").alias("text"))
        .withColumns({"negative": F.lit(1), **topic_flags})
        .withColumn("pos", explode_with_total("pos"))
    )
    rank_window = Window.partitionBy("pos").orderBy(F.desc("mentions"), "topic")
    return (
        sum_by_key(complaints, by=["pos"], measures=["negative", *topic_flags])
        .unpivot(["pos", "negative"], list(topic_flags), "topic", "mentions")
        .where(F.col("mentions") > 0)
        .withColumn("share", safe_divide("mentions", "negative"))
        .withColumn("topic_rank", F.row_number().over(rank_window))
        .drop("negative")
    )
