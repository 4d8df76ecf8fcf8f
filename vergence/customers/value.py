"""Customer lifetime value (LTV) and distinct buyer counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.functions.columns import explode_with_total, explode_rows
from vergence.functions.numbers import from_cents, mean, total
from vergence.model import codes, facts
from vergence.model.network import filter_to_salons, with_scopes
from vergence.model.periods import ALL_TIME, REPORTING_PERIOD, Period
from vergence.operators.quantiles import exact_quantiles
from vergence.operators.totals import sum_by_key, explode_time_grains
from vergence.session import checkpointed

VIP_PERCENTILE = 0.9
TOP_PERCENTILE = 0.99

# 2^14 registers keep a sketch within 16 KB, at a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000


def customer_ltv(order_lines: DataFrame) -> DataFrame:
    """Compute lifetime revenue per client; VIPs are strictly above the exact 90th percentile."""
    clients = checkpointed(
        facts.purchases(order_lines)
        .groupBy("client_id")
        .agg(
            F.count_distinct("order_number").alias("orders"),
            from_cents(total("cents")).alias("ltv"),
        )
    )
    vip_quantile, top_quantile = exact_quantiles(
        clients, "ltv", [VIP_PERCENTILE, TOP_PERCENTILE]
    )
    return clients.withColumns(
        {
            "is_vip": F.col("ltv") > vip_quantile.lower,
            "mean_ltv": clients.agg(mean("ltv")).scalar(),
            "vip_threshold": F.lit(vip_quantile.value).cast("double"),
            "top1_threshold": F.lit(top_quantile.value).cast("double"),
        }
    )


def _salon_purchases(
    order_lines: DataFrame, salons: DataFrame, period: Period
) -> DataFrame:
    return filter_to_salons(
        facts.sale_lines(order_lines, period).dropna(subset="client_id"), salons
    )


def approx_ltv_percentiles(
    order_lines: DataFrame, salons: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate lifetime revenue percentiles per market and for the whole network."""
    purchases = _salon_purchases(order_lines, salons, ALL_TIME)
    purchases_with_total = purchases.withColumn(
        "area", explode_with_total("area", codes.ALL)
    )
    quantiles = F.percentile_approx(
        "cents", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    percentile_rows = explode_rows(
        {
            "percentile": percentile,
            "clients": F.col("clients"),
            "ltv_level": F.col("levels")[index],
        }
        for index, percentile in enumerate(percentiles)
    )
    return (
        sum_by_key(purchases_with_total, by=["area", "client_id"], measures=["cents"])
        .groupBy("area")
        .agg(F.count("*").alias("clients"), quantiles.alias("levels"))
        .select("area", percentile_rows)
        .withColumn("ltv_level", from_cents("ltv_level"))
    )


def buyer_sketches(
    order_lines: DataFrame, salons: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per salon and month for ``estimate_distinct_buyers``."""
    sketch = F.hll_sketch_agg("client_id", HLL_LG_CONFIG_K)
    return (
        _salon_purchases(order_lines, salons, period)
        .groupBy("pos", "area", "month")
        .agg(F.count("*").alias("lines"), sketch.alias("sketch"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, quarter and year at every rollup level.

    Exact distinct counts are not additive, but ``buyer_sketches`` can be merged without rescanning
    the sale lines.
    """
    merged = F.hll_union_agg("sketch")
    # An unmerged sketch's estimate depends on insertion order. A self-union makes it use only the
    # registers, so the estimate is deterministic for a given set of buyers.
    buyers = F.hll_sketch_estimate(F.hll_union(merged, merged))
    return (
        with_scopes(
            explode_time_grains(sketches, "month", ["month", "quarter", "year"])
        )
        .groupBy("grain", "period_start", "level", "scope")
        .agg(F.sum("lines").alias("lines"), buyers.alias("buyers"))
    )
