"""Frame model rankings, sales trends and product affinity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_with_total
from vergence.functions.dates import lag_by_period
from vergence.functions.numbers import safe_divide
from vergence.functions.text import has_text
from vergence.model import facts
from vergence.model.network import filter_to_salons, with_scopes
from vergence.model.periods import Period
from vergence.operators.overlaps import frequent_pairs
from vergence.operators.ranking import top_rows, with_count_rank
from vergence.operators.totals import sum_by_key


def _filter_model_lines(
    order_lines: DataFrame, salons: DataFrame, period: Period
) -> DataFrame:
    """Keep salon glasses lines with a model name. Each line, including a refund, is one unit."""
    model_lines = facts.glasses_lines(
        order_lines.where(has_text("product_name")), period
    )
    return filter_to_salons(model_lines, salons).withColumnRenamed("lines", "units")


def model_sales(order_lines: DataFrame, salons: DataFrame, period: Period) -> DataFrame:
    """Aggregate units and revenue by market, year and model."""
    lines = _filter_model_lines(order_lines, salons, period).withColumn(
        "year", F.year("day")
    )
    sales = sum_by_key(
        lines, by=["area", "year", "product_name"], measures=["units", "cents"]
    )
    return sales.withColumn("revenue", facts.revenue()).drop("cents")


def top_models(
    order_lines: DataFrame, salons: DataFrame, period: Period, k: int = 10
) -> DataFrame:
    """Return the top ``k`` models by units in each scope, with their shares of its total sales."""
    scope_keys = ["level", "scope"]
    measures = ["units", "cents", "priced"]
    lines = _filter_model_lines(order_lines, salons, period).withColumn(
        "priced", facts.indicator(F.col("cents").isNotNull())
    )
    scoped = with_scopes(
        sum_by_key(lines, by=["area", "pos", "product_name"], measures=measures)
    )
    # Add a total row per scope with a null product name; it always ranks first.
    with_total = scoped.withColumn("product_name", explode_with_total("product_name"))
    sales = sum_by_key(with_total, by=[*scope_keys, "product_name"], measures=measures)
    top_sales = top_rows(
        sales, k + 1, [F.desc("units"), "product_name"], "place", per=scope_keys
    )
    window = Window.partitionBy(*scope_keys).orderBy("place")
    totals = {
        f"all_{measure}": F.first(measure).over(window)
        for measure in ("units", "cents")
    }
    ranked = top_sales.withColumns({**totals, "model_rank": F.col("place") - 1})
    return ranked.where(F.col("model_rank") > 0).select(
        *scope_keys,
        "model_rank",
        "product_name",
        "units",
        facts.revenue(),
        safe_divide(facts.revenue(), "priced").alias("avg_price"),
        safe_divide("units", "all_units").alias("unit_share"),
        safe_divide("cents", "all_cents").alias("revenue_share"),
    )


def model_velocity(
    order_lines: DataFrame, salons: DataFrame, period: Period
) -> DataFrame:
    """Compute each model's rank, trend and streak at rank 1 per market and quarter."""
    sales = sum_by_key(
        _filter_model_lines(order_lines, salons, period).withColumn(
            "quarter", F.trunc("day", "quarter")
        ),
        by=["area", "quarter", "product_name"],
        measures=["units"],
    )
    ranked = with_count_rank(
        sales, "units", "model_rank", per=["area", "quarter"]
    ).withColumn("quarter_number", F.year("quarter") * 4 + F.quarter("quarter"))
    keys = ["area", "product_name"]
    units = F.col("units")
    quarter = F.col("quarter_number")

    def lag_quarter(column: str) -> Column:
        return lag_by_period(column, 1, quarter, *keys)

    with_previous = ranked.withColumns(
        {
            "previous_rank": lag_quarter("model_rank"),
            "previous_units": lag_quarter("units"),
        }
    )
    trend = (
        F.when(units > F.col("previous_units"), "rising")
        .when(units < F.col("previous_units"), "falling")
        .when(units == F.col("previous_units"), "flat")
        .otherwise("new")
    )
    is_leader = F.col("model_rank") == 1
    is_new_leader = is_leader & ~F.col("previous_rank").eqNullSafe(1)
    streak_start = F.max(F.when(is_new_leader, quarter)).over(
        Window.partitionBy(*keys).orderBy(quarter)
    )
    return with_previous.select(
        *sales.columns,
        "model_rank",
        "previous_rank",
        trend.alias("trend"),
        F.when(is_leader, quarter - streak_start + 1)
        .otherwise(0)
        .alias("leader_streak"),
    )


def product_affinity(order_lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_orders`` orders."""
    valid_lines = order_lines.where(has_text("order_number") & has_text("product_name"))
    pairs = frequent_pairs(
        facts.domestic_lines(valid_lines), "order_number", "product_name", min_orders
    )
    pair_support = F.col("support")
    support_a = F.col("support_a")
    support_b = F.col("support_b")
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        pair_support.alias("pair_orders"),
        support_a.alias("orders_a"),
        support_b.alias("orders_b"),
        safe_divide(pair_support, support_a).alias("confidence_ab"),
        safe_divide(pair_support, support_b).alias("confidence_ba"),
        (
            safe_divide(pair_support, support_a) * safe_divide("baskets", support_b)
        ).alias("lift"),
    )
