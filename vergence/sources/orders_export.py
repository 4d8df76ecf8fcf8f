"""Load the orders export: CSV files with one order per row and only string columns."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vergence.functions.dates import YEAR_PATTERN
from vergence.functions.numbers import MONEY_TYPE
from vergence.functions.text import (
    empty_to_null,
    null_safe_not_in,
    look_up,
    cast_if_matches,
)
from vergence.model import codes
from vergence.model.network import with_salon_by_label
from vergence.sources.delimited import READ_OPTIONS
from vergence.sources.schemas import SOURCE_SCHEMAS
from vergence.storage.store import TableStore

log = logging.getLogger(__name__)

# Polish month names (January to December) and yes/no values.
MONTH_NAMES = (
    "styczeń",
    "luty",
    "marzec",
    "kwiecień",
    "maj",
    "czerwiec",
    "lipiec",
    "sierpień",
    "wrzesień",
    "październik",
    "listopad",
    "grudzień",
)
BOOLEAN_VALUES = {"Tak": True, "Nie": False}


def read_orders_export(
    spark: SparkSession, path: str, splittable: bool = False
) -> DataFrame:
    """Read the UTF-8 CSV files at ``path``, matching columns by position rather than by header.

    ``splittable`` lets multiple tasks read one large file in parallel. Use it only for exports
    with no line breaks inside fields.
    """
    reader = spark.read.schema(SOURCE_SCHEMAS["phone_orders"]).options(**READ_OPTIONS)
    return reader.csv(path, multiLine=not splittable)


def filter_domestic_orders(phone_orders: DataFrame) -> DataFrame:
    """Filter out orders from foreign sales teams, keeping rows without a team."""
    return phone_orders.where(null_safe_not_in("sale_team", codes.FOREIGN_TEAM_LABELS))


def parse_order_revenue() -> Column:
    """Parse the ``revenue`` string; spreadsheet errors and other malformed values become null."""
    return cast_if_matches("revenue", r"-?\d+(?:\.\d{1,2})?", MONEY_TYPE)


def order_date() -> Column:
    """Parse the date from the year, Polish month name and day; invalid dates become null."""
    month_lookup = {name: f"-{number}-" for number, name in enumerate(MONTH_NAMES, 1)}
    month = look_up(F.lower(F.trim("order_month")), month_lookup)
    date_text = F.concat("order_year", month, "order_day")
    return cast_if_matches(date_text, rf"{YEAR_PATTERN}-\d\d?-\d\d?", "date")


def conform_orders(phone_orders: DataFrame, salons: DataFrame) -> DataFrame:
    """Join domestic orders to salons, parse dates and amounts, and drop the phone number."""
    orders = filter_domestic_orders(phone_orders).withColumn(
        "team_label", empty_to_null("sale_team")
    )
    return with_salon_by_label(orders, salons, "team_label", "area").select(
        empty_to_null("order_number").alias("order_number"),
        "pos_code",
        "area",
        order_date().alias("order_date"),
        parse_order_revenue().alias("revenue"),
        look_up("is_returning", BOOLEAN_VALUES).alias("is_returning"),
        *[empty_to_null(name).alias(name) for name in ("zip", "city", "sex")],
    )


def load_orders(
    phone_orders: DataFrame, salons: DataFrame, store: TableStore
) -> DataFrame:
    """Write the conformed orders, and log counts of missing or unparseable dates and amounts."""
    orders = store.replace("orders", conform_orders(phone_orders, salons))
    null_counts = [F.count_if(F.isnull(name)) for name in ("order_date", "revenue")]
    counts = orders.agg(F.count("*"), *null_counts).first()
    log.info("Loaded %d orders: %d unreadable dates, %d unreadable amounts", *counts)
    return orders
