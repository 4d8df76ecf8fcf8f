"""Load the search platform's regional exports: UTF-16 text with Polish number formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vergence.functions.dates import MONTH_PATTERN
from vergence.functions.numbers import MONEY_TYPE, money, safe_divide, total
from vergence.functions.text import has_text, cast_if_matches
from vergence.model.ads import with_market
from vergence.operators.joins import join_dimension
from vergence.operators.totals import sum_by_key
from vergence.sources.delimited import READ_OPTIONS

EXPORT_OPTIONS = {"encoding": "UTF-16", "sep": "\t"}
EXPORT_SCHEMA = """
    place string, month string, conversions string, cost string, cost_per_conversion string
"""

# Thousands separators: regular, no-break and narrow no-break spaces.
_SPACE_CHARS = " \u00a0\u202f"


def read_ad_geo_exports(
    spark: SparkSession, path: str, compacted: bool = False
) -> DataFrame:
    """Read the exports at ``path`` as string columns, with each row's source ``file_name``.

    By default each file is one export. To avoid the small files problem, an archive can be
    ``compacted`` into larger files whose first column identifies each row's original export.
    """
    reader = spark.read.options(**READ_OPTIONS, **EXPORT_OPTIONS)
    if compacted:
        return reader.schema(f"file_name string, {EXPORT_SCHEMA}").csv(path)
    df = reader.schema(EXPORT_SCHEMA).csv(path)
    return df.select(F.col("_metadata.file_path").alias("file_name"), "*")


def _parse_polish_number(column: str) -> Column:
    """Parse numbers like ``1 411,89``. Commas and dots are swapped, so input with a dot is null."""
    return cast_if_matches(
        F.translate(column, f",.{_SPACE_CHARS}", ".,"),
        r"-?\d+(?:\.\d{1,2})?",
        MONEY_TYPE,
    )


def regional_costs(export_rows: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate conversions and cost by region and month across all exports.

    An export may list both a region and some of its counties. To avoid double counting, county
    rows are used only for months in which that export has no row for their region.
    """
    parents = places.select(F.col("place_code").alias("place"), "parent_code")
    valid_rows = (
        join_dimension(export_rows.where(has_text("place")), parents, "place", "left")
        .withColumn("month", cast_if_matches("month", MONTH_PATTERN, "date"))
        .dropna(subset="month")
    )
    measures = ["conversions", "cost"]
    is_region = F.col("parent_code").isNull()

    def compute_region_total(measure: str) -> Column:
        amount = _parse_polish_number(measure)
        return F.when(F.bool_or(is_region), total(amount, is_region)).otherwise(
            total(amount)
        )

    region = F.coalesce("parent_code", "place").alias("region")
    export_totals = valid_rows.groupBy("file_name", region, "month").agg(
        *[compute_region_total(measure).alias(measure) for measure in measures]
    )
    region_totals = sum_by_key(export_totals, by=["region", "month"], measures=measures)
    return with_market(region_totals, places, "region").select(
        "region",
        "month",
        "area",
        *map(money, measures),
        safe_divide("cost", "conversions").alias("cost_per_conversion"),
    )
