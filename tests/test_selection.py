"""Tests that filtering the sources yields the same metrics as the matching summary row."""

from datetime import date

import pytest

from tests.rows import make_ad_report, line, make_profile, salon, make_visit
from tests.support import run_sql, collect_sorted_tuples
from vergence.definitions import build_reference_sql
from vergence.model.selection import Selection, UnsupportedFilterError
from vergence.performance.queries import city_cards, kpi_summary
from vergence.sources.tables import open_tables

METRIC_COLUMNS = ("revenue", "bookings", "aov", "premium_share", "revenue_yoy")
YEAR_2025 = {"first_month": date(2025, 1, 20), "last_month": date(2025, 12, 1)}


@pytest.mark.parametrize(
    ("choice", "summary_row"),
    [
        ({"area": "Północ"}, ("Północ", "12M", "TOTAL")),
        (
            {"area": "Północ", "salon": "B1", "customer_type": "STARY"},
            ("B1", "12M", "STARY"),
        ),
        (
            {"area": "Południe", "customer_type": "NOWY", **YEAR_2025},
            ("Południe", "2025", "NOWY"),
        ),
    ],
)
def test_selection_matches_kpi_summary(spark, awkward_dir, choice, summary_row):
    summary = run_sql(awkward_dir, build_reference_sql(kpi_summary)).to_pylist()
    summary_by_key = {
        (row["scope"], row["period"], row["customer_type"]): row for row in summary
    }
    expected = summary_by_key[summary_row]
    [card] = city_cards(spark, awkward_dir, selection=Selection(**choice)).collect()
    assert [card[name] for name in METRIC_COLUMNS] == pytest.approx(
        [expected[name] for name in METRIC_COLUMNS]
    )


@pytest.fixture
def selected(report):
    """Run a report with the given filters.

    Zachód is the top market; Północ has two salons and declining revenue.
    """

    def make_order_line(price, client_id, **overrides):
        return line(
            price, client_unique_id=client_id, product_name=client_id, **overrides
        )

    tables = {
        "salons": [salon("A1", "Północ"), salon("A2", "Północ"), salon("B1", "Zachód")],
        "customer_profiles": [
            make_profile("new", "NOWY", age=30),
            make_profile("old", "STARY", age=60),
        ],
        "order_lines": [
            make_order_line(100, "new"),
            make_order_line(20, "old", order_date="2025-05-31"),
            make_order_line(3, "old", sale_team="A2"),
            make_order_line(900, "old", order_date="2024-05-05"),
            make_order_line(500, "old", sale_team="B1"),
        ],
        "visits": [
            make_visit(),
            make_visit(pos="B1"),
            *[make_visit("2026-04-20", client_id="old")] * 48,
        ],
        "ad_reports": [
            make_ad_report("2025-05-05", 10),
            make_ad_report("2025-05-05", 10, "campaign"),
        ],
    }
    return lambda name, **filters: report(
        name, {"selection": Selection(**filters)}, **tables
    )


@pytest.mark.parametrize(
    ("filters", "cards"),
    [
        ({}, [("Północ", 123, "declining", 0.05), ("Zachód", 500, "top", 0)]),
        ({"area": "Północ"}, [("Północ", 123, "declining", 0.05)]),
        ({"area": "Zachód"}, [("Zachód", 500, "top", 0)]),
        ({"salon": "A2"}, [("Północ", 3, "growing", 0)]),
        ({"salon": "A1", "customer_type": "NOWY"}, [("Północ", 100, "top", 0.1)]),
    ],
)
def test_card_status_uses_all_markets_and_fill_rate_uses_full_calendar(
    selected, filters, cards
):
    result = selected("city_cards", **filters)
    assert (
        collect_sorted_tuples(result, "area", "revenue", "status", "fill_rate") == cards
    )


@pytest.mark.parametrize(
    ("name", "column", "values"),
    [
        ("kpi_summary", "period", ["CUSTOM"]),
        ("drill_down", "scope", ["A1"] * 5),
        ("new_vs_returning", "revenue_share", [20 / 120]),
        ("product_mix", "customer_type", ["STARY"] * 4),
        ("top_models", "product_name", ["old"]),
        ("age_city_matrix", "age_group", ["55+"] * 4),
    ],
)
def test_dashboard_reports_apply_all_filters(selected, name, column, values):
    month_range = {"first_month": date(2025, 5, 9), "last_month": date(2025, 5, 9)}
    result = selected(
        name, area="Zachód", salon="A1", customer_type="STARY", **month_range
    )
    assert collect_sorted_tuples(result, column, "revenue") == [
        (value, 20) for value in values
    ]


def test_location_filters_preserve_fill_rate_and_relative_spend(selected):
    assert collect_sorted_tuples(selected("fill_rate", salon="A1")) == [
        ("salon", "A1", 48, 480, 0.1, "red")
    ]
    assert collect_sorted_tuples(selected("city_cpa", area="Północ")) == [
        ("Północ", 1, 10, 10, 0.5)
    ]


def test_unsupported_filters_raise(spark, selected, empty_dir):
    for name in ("city_cpa", "new_customer_cpa", "fill_rate", "fill_rate_history"):
        with pytest.raises(UnsupportedFilterError, match="customer_type"):
            selected(name, customer_type="NOWY")
    with pytest.raises(UnsupportedFilterError, match="salon"):
        Selection(salon="A1").of(open_tables(spark, empty_dir)).ad_reports.count()
