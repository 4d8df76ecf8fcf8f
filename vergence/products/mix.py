"""Product mix and ticket breakdown for glasses sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_rows
from vergence.functions.numbers import from_cents, safe_divide, share, total
from vergence.functions.text import has_text, null_safe_not_in, look_up
from vergence.model import codes, facts
from vergence.model.network import filter_to_salons, with_scopes
from vergence.model.periods import REPORTING_PERIOD, Period
from vergence.model.profiles import with_customer_type
from vergence.operators.totals import sum_by_key

# Mapping from technical values to business labels for each product attribute.
BUSINESS_LABELS = {
    "index": {"1.5": "Basic", "1.6": "Slim", "1.67": "Ultra-Slim", "1.74": "Invisible"},
    "offer": {
        "Blue Block": "Digital Protection",
        "Relax": "Comfort Vision",
        "Classic": "Essential",
    },
    "coat": {},
    "power": {"Zero": "Modowy", "Low": "Lekka korekcja", "Medium": "Poważna korekcja"},
    "construction": {codes.STANDARD: "Standard", codes.PREMIUM: "Premium konstrukcja"},
}
MIX_ATTRIBUTES = ("index", "offer", "coat", "power")

# SKU prefix for each ticket component, in waterfall order.
COMPONENT_SKUS = {"frame": "FRM", "lenses": "LNS", "coating": "COT"}
SKU_PREFIX_LENGTH = 3


def premium_share(
    order_lines: DataFrame, salons: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the premium share and mean premium and standard lens prices per scope and quarter."""
    price_cols = {}
    for tier in ("premium", "standard"):
        price = F.when(F.col(f"{tier}_lines") == 1, F.col("cents"))
        price_cols |= {
            f"{tier}_cents": price,
            f"{tier}_priced": facts.indicator(price.isNotNull()),
        }
    lines = (
        facts.glasses_lines(order_lines, period)
        .where(F.col("product_construction").isin(codes.PREMIUM, codes.STANDARD))
        .withColumns({"quarter": F.trunc("day", "quarter"), **price_cols})
    )
    keys = ["level", "scope", "quarter"]
    measures = [*facts.CONSTRUCTION_MEASURES, *price_cols]
    salon_totals = filter_to_salons(
        sum_by_key(lines, by=["pos", "quarter"], measures=measures), salons
    )
    return sum_by_key(with_scopes(salon_totals), by=keys, measures=measures).select(
        *keys,
        *facts.CONSTRUCTION_MEASURES,
        facts.premium_share().alias("premium_share"),
        safe_divide(from_cents("premium_cents"), "premium_priced").alias(
            "premium_price"
        ),
        safe_divide(from_cents("standard_cents"), "standard_priced").alias(
            "standard_price"
        ),
    )


def get_business_label(attribute: str) -> Column:
    """Map the value of ``attribute`` to its business label, falling back to the raw value."""
    value = F.col(f"product_{attribute}")
    labels = BUSINESS_LABELS[attribute]
    return F.coalesce(look_up(value, labels), value) if labels else value


def product_mix(
    order_lines: DataFrame,
    profiles: DataFrame,
    salons: DataFrame,
    period: Period = REPORTING_PERIOD,
    attributes: Sequence[str] = MIX_ATTRIBUTES,
) -> DataFrame:
    """Compute the share of each value of the lens ``attributes`` per market and customer type."""
    measures = ["lines", "cents"]
    attribute_cols = [f"product_{name}" for name in attributes]
    lines = filter_to_salons(facts.glasses_lines(order_lines, period), salons)
    unpivot_expr = explode_rows(
        {"attribute": name, "value": F.col(column), "label": get_business_label(name)}
        for name, column in zip(attributes, attribute_cols)
    )
    client_lines = lines.select("client_id", "area", *attribute_cols, *measures)
    unpivoted = with_customer_type(client_lines, profiles, measures).select(
        "*", unpivot_expr
    )
    keys = ["area", "customer_type", "attribute"]
    return sum_by_key(
        unpivoted, by=[*keys, "value", "label"], measures=measures
    ).select(
        *keys,
        "value",
        "label",
        "lines",
        facts.revenue(),
        share("lines", *keys).alias("share"),
    )


def ticket_waterfall(
    order_lines: DataFrame, salons: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Break down each market's mean glasses ticket into frame, lenses, coating and other.

    A ticket is an order's lines in one market, at least one of which is a pair of glasses.
    """
    sku_prefix = F.substring("sku", 1, SKU_PREFIX_LENGTH)
    components = {name: sku_prefix == prefix for name, prefix in COMPONENT_SKUS.items()}
    components["other"] = null_safe_not_in(sku_prefix, tuple(COMPONENT_SKUS.values()))
    tickets = (
        filter_to_salons(
            facts.sale_lines(order_lines, period).where(has_text("order_number")),
            salons,
        )
        .groupBy("area", "order_number")
        .agg(
            F.max("glasses").alias("tickets"),
            *[
                total("cents", condition).alias(name)
                for name, condition in components.items()
            ],
        )
        .where(F.col("tickets") == 1)
    )
    ticket_count = F.col("tickets")
    cumulative_window = Window.partitionBy("area").orderBy("step")
    unpivot_expr = explode_rows(
        {
            "component": name,
            "step": step,
            "tickets": ticket_count,
            "amount": F.col(name),
        }
        for step, name in enumerate(components, 1)
    )
    return (
        sum_by_key(tickets, by=["area"], measures=["tickets", *components])
        .select("area", unpivot_expr)
        .withColumn("amount", safe_divide(from_cents("amount"), ticket_count))
        .withColumn("running_total", F.sum("amount").over(cumulative_window))
    )
