"""Entry points for product reports that run on a directory of source tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vergence.model.periods import DEFAULT_AS_OF, REPORTING_PERIOD, history, last_months
from vergence.model.selection import NO_FILTERS, Selection
from vergence.products import mix, models
from vergence.sources.tables import open_tables


def premium_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly share and price of premium lenses, for tracking upsells."""
    tables = open_tables(spark, data_dir)
    return mix.premium_share(tables.order_lines, tables.salons)


def product_mix(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTERS,
    attributes: Sequence[str] = mix.MIX_ATTRIBUTES,
) -> DataFrame:
    """Return the mix of lens options per market and customer type, with business labels."""
    tables = selection.of(open_tables(spark, data_dir))
    period = selection.period(REPORTING_PERIOD)
    sources = tables.order_lines, tables.customer_profiles, tables.salons
    return mix.product_mix(*sources, period, attributes)


def ticket_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each market's mean glasses ticket by component."""
    tables = open_tables(spark, data_dir)
    return mix.ticket_waterfall(tables.order_lines, tables.salons)


def top_models(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Return the ten best-selling models per scope, by default for the last twelve months."""
    tables = selection.of(open_tables(spark, data_dir))
    period = selection.period(last_months(as_of))
    return selection.covered(
        models.top_models(tables.order_lines, tables.salons, period)
    )


def model_velocity(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return model ranks and sales trends per market and quarter."""
    tables = open_tables(spark, data_dir)
    return models.model_velocity(tables.order_lines, tables.salons, history(as_of))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are frequently bought together."""
    return models.product_affinity(open_tables(spark, data_dir).order_lines)
