"""Export dashboard sections as CSV, TSV and JSON files per market, with a manifest."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.bookings.capacity import fill_rate
from vergence.customers.demographics import age_city_matrix
from vergence.customers.geography import zip_heatmap
from vergence.customers.retention import new_vs_returning
from vergence.functions.numbers import money, total
from vergence.functions.text import to_folder_name
from vergence.marketing.acquisition import market_ad_performance
from vergence.marketing.search import brand_barometer
from vergence.marketing.spend import ad_spend_monthly
from vergence.model import codes
from vergence.model.facts import bookings
from vergence.model.network import with_salon
from vergence.model.periods import last_months
from vergence.operators.joins import join_dimension
from vergence.operators.totals import union_by_name
from vergence.performance.kpis import drill_down
from vergence.performance.salons import revenue_per_m2
from vergence.products.mix import premium_share, product_mix
from vergence.products.models import top_models
from vergence.session import checkpointed, run_concurrently
from vergence.sources.tables import Tables
from vergence.storage.exports import (
    SEPARATORS,
    export_delimited,
    export_json,
    nest_sections,
)
from vergence.storage.headers import get_headers
from vergence.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Section:
    """A flat report's control-total column and its builder, which takes tables and an as-of date."""

    control: str
    build: Callable[[Tables, date], DataFrame]


SECTIONS = {
    "new_vs_returning": Section(
        "revenue",
        lambda t, _: new_vs_returning(
            t.visits, t.order_lines, t.customer_profiles, t.salons
        ),
    ),
    "age_city_matrix": Section(
        "revenue",
        lambda t, _: age_city_matrix(t.order_lines, t.customer_profiles, t.salons),
    ),
    "product_mix": Section(
        "revenue",
        lambda t, _: product_mix(t.order_lines, t.customer_profiles, t.salons),
    ),
    "top_models": Section(
        "revenue",
        lambda t, as_of: top_models(t.order_lines, t.salons, last_months(as_of)),
    ),
    "ad_spend_monthly": Section(
        "total_spend", lambda t, _: ad_spend_monthly(t.ad_reports, t.places)
    ),
    "brand_barometer": Section(
        "brand_clicks",
        lambda t, _: brand_barometer(t.search_queries, bookings(t.visits), t.salons),
    ),
    "fill_rate": Section(
        "planned", lambda t, as_of: fill_rate(t.visits, t.salons, as_of)
    ),
    "zip_heatmap": Section(
        "customers", lambda t, _: zip_heatmap(t.customer_profiles, t.places)
    ),
}
DEFAULT_SECTIONS = tuple(SECTIONS)
SECTIONS |= {
    "drill_down": Section(
        "revenue", lambda t, _: drill_down(t.visits, t.order_lines, t.salons)
    ),
    "premium_share": Section(
        "premium_lines", lambda t, _: premium_share(t.order_lines, t.salons)
    ),
    "revenue_per_m2": Section(
        "glasses_revenue",
        lambda t, _: revenue_per_m2(t.visits, t.order_lines, t.salons),
    ),
    "market_ad_performance": Section("bookings", lambda t, _: market_ad_performance(t)),
}


def _with_market(section: DataFrame, salons: DataFrame) -> DataFrame:
    """Add ``market`` from the row's own area, falling back to its salon's area and then ``ALL``."""
    level, scope, area, pos_code = (
        F.col(name) if name in section.columns else F.lit(None).cast("string")
        for name in ("level", "scope", "area", "pos_code")
    )
    with_keys = section.select(
        F.struct("*").alias("row"),
        F.when(level == "salon", scope).otherwise(pos_code).alias("pos"),
        F.when(level == "area", scope).when(area != codes.TOTAL, area).alias("named"),
    )
    market = F.coalesce("named", "area", F.lit(codes.ALL))
    return with_salon(with_keys, salons, "area").select("row.*", market.alias("market"))


def export_sections(
    tables: Tables,
    warehouse: Warehouse,
    as_of: date,
    names: Sequence[str] = DEFAULT_SECTIONS,
) -> DataFrame:
    """Publish the named ``SECTIONS`` under ``exports/<as_of>``, overwriting any for that date.

    Returns the stored manifest, with row counts and control totals read back from each market's CSV.
    """
    if not names or set(names) - set(SECTIONS):
        raise ValueError(f"Choose one or more sections among {', '.join(SECTIONS)}")
    export_dir = f"exports/{as_of}"

    def export_section(name: str) -> tuple[DataFrame, DataFrame]:
        section = SECTIONS[name].build(tables, as_of)
        df = checkpointed(_with_market(section, tables.salons))
        headers = get_headers(section)
        dfs_by_format = {}
        for fmt, separator in SEPARATORS.items():
            output = warehouse.versions(f"{export_dir}/{name}_{fmt}")
            dfs_by_format[fmt] = export_delimited(
                df, output, headers, "market", separator
            )
        control_col = money(SECTIONS[name].control).alias("control")
        return df, dfs_by_format["csv"].select(
            "folder", F.lit(name).alias("section"), control_col
        )

    exported = run_concurrently(
        warehouse.spark, {name: partial(export_section, name) for name in names}
    )
    documents = nest_sections(
        {name: df for name, (df, _) in exported.items()}, ["market"]
    )
    dated_documents = documents.withColumn("as_of", F.lit(as_of))
    markets = export_json(
        dated_documents, warehouse.versions(f"{export_dir}/documents"), per="market"
    )

    folder_lookup = markets.select("market", to_folder_name("market")).toDF(
        "area", "folder"
    )
    totals = (
        union_by_name(*[control_df for _, control_df in exported.values()])
        .groupBy("folder", "section")
        .agg(
            F.count("*").alias("row_count"),
            money(total("control")).alias("control_total"),
        )
    )
    manifest = join_dimension(totals, folder_lookup, "folder")
    columns = ["area", "section", "row_count", "control_total"]
    return warehouse.replace(f"{export_dir}/manifest", manifest.select(*columns))
