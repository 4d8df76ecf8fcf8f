"""End-to-end report tests on small synthetic datasets with hand-calculated expected values."""

import logging
import math
from datetime import date
from pathlib import Path

from tests.rows import (
    approx_rows,
    make_ad_report,
    line,
    make_profile,
    salon,
    search,
    sessions,
    make_visit,
)
from tests.support import collect_sorted_tuples

MAY = date(2025, 5, 1)
ASFERA = {"product_construction": "Asfera"}
SFERA = {"product_construction": "Sfera"}


def test_city_scorecard_inverts_cost_and_skips_missing_values(report):
    scorecard = report(
        "city_scorecard",
        visits=[
            *[make_visit()] * 3,
            *[make_visit("2024-05-05")] * 2,
            make_visit(pos="B1"),
        ],
        order_lines=[
            line(300, client_unique_id="a", **ASFERA),
            line(100, client_unique_id="a", order_date="2025-06-06", **SFERA),
            line(600, client_unique_id="b", sale_team="B1", **ASFERA),
        ],
        ad_reports=[make_ad_report(MAY, 60)],
        search_queries=[
            search("2025-05-05", "ACME polnoc", 8),
            search("2025-05-05", "zachód", 4),
        ],
    )
    z = 1 / math.sqrt(2)
    assert collect_sorted_tuples(
        scorecard.where("area = 'Północ'").drop("area")
    ) == approx_rows(
        ("aov", 200, 400, 0.5, -z),
        ("brand", 8, 4, 2, z),
        ("cpa", 20, 10, 0.5, z),
        ("growth", 1.5, 1.5, 1, None),
        ("organic", 0, 2, 0, -z),
        ("premium", 0.5, 0.75, 2 / 3, -z),
        ("retention", 1, 0.5, 2, z),
        ("volume", 3, 2, 1.5, z),
    )


def test_action_items_ranks_levers_by_uplift_from_matching_best_market(report):
    lines = [line(400, **ASFERA), *[line(200, **SFERA)] * 3, line(None, **ASFERA)]
    items = report(
        "action_items",
        visits=[
            make_visit(status_post="done"),
            make_visit(),
            make_visit(pos="B1", status_post="done"),
        ],
        order_lines=[*lines, line(300, sale_team="B1", **ASFERA)],
    )
    assert collect_sorted_tuples(items) == [
        ("Północ", "basket", 250, 300, 200, 3),
        ("Północ", "completion", 0.5, 1, 1000, 1),
        ("Północ", "premium", 0.25, 1, 600, 2),
        ("Zachód", "basket", 300, 300, 0, 1),
        ("Zachód", "completion", 1, 1, 0, 2),
        ("Zachód", "premium", 1, 1, None, 3),
    ]


def test_opening_impact_compares_months_before_and_after_opening(report):
    opened = {"opened_date": "2026-01-15"}
    salons = [salon("A1", "N"), salon("A2", "N", **opened)]
    before = [
        make_visit("2025-06-30"),
        *[make_visit("2025-07-01")] * 12,
        make_visit("2026-01-20"),
    ]
    after = [
        *[make_visit("2026-03-31")] * 3,
        *[make_visit("2026-02-01", pos="A2")] * 4,
        make_visit("2026-04-01"),
    ]
    relocated = salon("A3", "N", relocated_from="A0", **opened)
    impact = report(
        "opening_impact", salons=[*salons, relocated], visits=before + after
    )
    assert collect_sorted_tuples(impact) == [("A2", "N", 2, 2, 1.5, 2, 0.25, 1.5)]


def test_marketing_funnel_computes_stages_from_impressions_to_revenue(report):
    lines = [
        line(100, order_number="1", client_unique_id="new"),
        line(50, order_number="2"),
    ]
    profiles = [
        make_profile("new", "NOWY"),
        make_profile("both", "NOWY"),
        make_profile("both", "STARY"),
    ]
    funnel = report(
        "marketing_funnel",
        ad_reports=[
            make_ad_report(MAY, 1, impressions=600, clicks=30),
            make_ad_report(MAY, 1, impressions=400, clicks=20, platform="search"),
        ],
        site_traffic=[
            sessions("2025-05-05", 30, city="Północ"),
            sessions("2025-05-05", 10, "social", city="Północ"),
            sessions("2025-05-05", 99, city="północ"),
        ],
        visits=[
            make_visit(client_id="new", status_post="done"),
            *[make_visit(client_id="both")] * 3,
        ],
        order_lines=lines,
        customer_profiles=profiles,
    )
    assert collect_sorted_tuples(funnel.where("area = 'Północ'").drop("area")) == [
        (1, "impressions", 1000, None, 600, 400, None),
        (2, "clicks", 50, 0.05, 30, 20, None),
        (3, "sessions", 40, 0.8, 10, 0, None),
        (4, "bookings", 4, 0.1, None, None, 1),
        (5, "done", 1, 0.25, None, None, 1),
        (6, "orders", 2, 2, None, None, 1),
        (7, "revenue", 150, 75, None, None, 100),
    ]


def test_dip_diagnosis_attributes_decline_to_salons(report):
    counts = {
        "2025-09": 1,
        "2025-08": 5,
        "2025-10": 3,
        "2024-09": 2,
        "2023-09": 6,
        "2025-01": 9,
    }
    visits = [
        make_visit(f"{month}-15")
        for month, count in counts.items()
        for _ in range(count)
    ]
    diagnosis = report(
        "dip_diagnosis",
        visits=[*visits, *[make_visit("2025-08-01", pos="B1")] * 2],
        ad_reports=[make_ad_report("2025-09-30", 30, "campaign", impressions=2000)],
    )
    assert collect_sorted_tuples(diagnosis.where("dimension IN ('salon', 'cpm')")) == [
        ("cpm", "social", 15, None, None, None, None, None, None, None),
        ("salon", "A1", 1, 5, 3, 2, 6, -3, 0.75, -0.5),
        ("salon", "B1", 0, 2, 0, 0, 0, -1, 0.25, None),
    ]


def test_dip_factors_flags_brand_search_decline_and_closure(report):
    relocation_salons = [
        salon("A1", "N", closed_date="2025-08-10"),
        salon("A2", "N", relocated_from="A1"),
    ]
    prior_visits = [
        *[make_visit("2024-09-09")] * 4,
        *[make_visit("2024-08-08", pos="B1")] * 2,
    ]
    current_visits = [
        make_visit("2025-08-08"),
        make_visit("2025-09-09", pos="A2"),
        *[make_visit("2025-09-09", pos="B1")] * 2,
    ]
    factors = report(
        "dip_factors",
        salons=[*relocation_salons, salon("B1", "W")],
        visits=prior_visits + current_visits,
        ad_reports=[
            make_ad_report("2023-09-09", 10, "campaign", impressions=1000, clicks=5),
            make_ad_report("2025-09-09", 15, "campaign", impressions=1000, clicks=10),
        ],
        search_queries=[
            search("2025-08-08", "Acme okulary", 80),
            search("2025-09-09", "acme", 20),
            search("2025-09-09", "okulary", 500),
        ],
        site_traffic=[sessions("2025-09-09", 7), sessions("2025-09-09", 50, "direct")],
    )
    assert factors.count() == 39 * 7
    assert collect_sorted_tuples(
        factors.where("month = '2025-09-01'").drop("month")
    ) == [
        ("bookings", 3, 4, -0.25, True),
        ("brand_search", 20, 80, -0.75, True),
        ("closures", 1, 4, -0.75, True),
        ("organic", 7, 0, None, False),
        ("seasonality", 3, 2, 0.5, False),
        ("social_cpc", 1.5, 2, -0.25, False),
        ("social_cpm", 15, 10, 0.5, True),
    ]


def test_model_velocity_streak_continues_on_tie_and_resets_after_gap(report):
    sales = {
        "2025-01-10": "XXY",
        "2025-04-10": "XY",
        "2025-07-10": "YY",
        "2025-10-10": "X",
    }
    lines = [
        line(1, order_date=day, product_name=name)
        for day in sales
        for name in sales[day]
    ]
    assert [
        row[2:]
        for row in collect_sorted_tuples(report("model_velocity", order_lines=lines))
    ] == [
        ("X", 2, 1, None, "new", 1),
        ("Y", 1, 2, None, "new", 0),
        ("X", 1, 1, 1, "falling", 2),
        ("Y", 1, 1, 2, "flat", 1),
        ("Y", 2, 1, 1, "rising", 2),
        ("X", 1, 1, None, "new", 1),
    ]


def test_city_anomalies_flags_outlier_market(report):
    salons = [salon(f"A{n}", f"market {n}") for n in range(1, 10)]
    alerts = report("city_anomalies", salons=salons, visits=[make_visit()] * 9).dropna(
        subset="alert"
    )
    assert collect_sorted_tuples(alerts) == approx_rows(
        ("market 1", "bookings", 9, 1, 8 / 3, "high")
    )


def test_account_cpa_divides_account_spend_by_total_bookings(report):
    search_report = {
        **make_ad_report(MAY, 0, "campaign", platform="search", cost_micros=30_000_000),
        "spend": None,
    }
    reports = [
        make_ad_report("2024-02-02", 10, "campaign"),
        make_ad_report(MAY, 60, "campaign"),
        search_report,
        make_ad_report(MAY, 9),
    ]
    visits = [
        make_visit(registration_date=day) for day in ["2024-12-31", *["2025-01-01"] * 3]
    ]
    assert collect_sorted_tuples(
        report("account_cpa", visits=visits, ad_reports=reports)
    ) == [
        ("2024", 1, 10, 0, 10, 10),
        ("2025", 3, 60, 30, 90, 30),
        ("ALL", 4, 70, 30, 100, 25),
    ]


def test_query_position_trend_weights_positions_and_compares_across_gaps(report):
    results = [
        search("2025-01-05", "Okulary ", 1, avg_position=10),
        search("2025-01-06", "okulary", 1, avg_position=2, impressions=300),
        search("2025-02-05", "okulary", 1),
        search("2025-04-05", "okulary", 1, avg_position=1.5),
        search("2025-04-05", "acme okulary", 99, avg_position=1),
    ]
    trend = report("query_position_trend", search_queries=results)
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            trend, "month", "query", "position", "places_gained"
        )
    ]
    assert actual == [
        ("okulary", 4, None),
        ("okulary", None, None),
        ("okulary", 1.5, 2.5),
    ]


def test_monthly_ad_performance_reconciles_with_yearly_cpa(report):
    tables = {
        "ad_reports": [
            make_ad_report(MAY, 100, "campaign"),
            make_ad_report(MAY, 80, impressions=900, clicks=9),
            make_ad_report("2025-06-01", 20),
            make_ad_report(MAY, 100, region_code="unmapped"),
            make_ad_report(
                MAY, 5, platform="search", impressions=70, clicks=7, conversions=1.5
            ),
            make_ad_report(MAY, 5, platform="search", conversions=math.nan),
        ],
        "visits": [make_visit(), make_visit()],
    }
    assert collect_sorted_tuples(report("market_ad_performance", **tables)) == [
        ("Północ", MAY, 40, 10, 50, 900, 70, 9, 7, 1.5, 2, 25),
        ("Północ", date(2025, 6, 1), 10, 0, 10, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert collect_sorted_tuples(report("city_cpa", **tables))[0] == (
        "Północ",
        2,
        50,
        25,
        1,
    )


def test_demographic_revenue_effect_separates_age_mix_from_volume_and_basket(report):
    def make_orders(year, client, *prices):
        common = {"order_date": f"{year}-05-05", "client_unique_id": client}
        return [
            line(p, order_number=f"{client}{n}", **common) for n, p in enumerate(prices)
        ]

    before = [
        *make_orders(2024, "young", 100, 100, 100),
        *make_orders(2024, "old", 300),
    ]
    after = [
        *make_orders(2025, "young", 110, 110),
        *make_orders(2025, "old", *[300] * 4),
    ]
    profiles = [make_profile("young", age=20), make_profile("old", age=70)]
    effects = report(
        "demographic_revenue_effect",
        order_lines=before + after,
        customer_profiles=profiles,
    )
    assert effects.count() == 2 * 2 * 5
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            effects.where("area = 'TOTAL' AND clients > 0")
        )
    ] == [
        (2024, "18-25", 1, 3, 300, None, None, None, None),
        (2024, "55+", 1, 1, 300, None, None, None, None),
        (2025, "18-25", 1, 2, 220, -80, 150, 20, -250),
        (2025, "55+", 1, 4, 1200, 900, 150, 0, 750),
    ]


def test_market_floor_efficiency_excludes_salons_without_floor_area(report):
    open_two_months = {
        "opened_date": "2025-05-31",
        "closed_date": "2025-07-01",
        "m2_sala": 25,
    }
    efficiency = report(
        "market_floor_efficiency",
        salons=[
            salon("A1", "Północ", **open_two_months),
            salon("A2", "Północ", m2_sala=math.nan),
        ],
        visits=[make_visit(), make_visit("2025-07-01"), make_visit(pos="A2")],
        order_lines=[line(500), line(9, is_glasses=0), line(900, sale_team="A2")],
        ad_reports=[make_ad_report("2026-03-31", 70), make_ad_report("2026-04-01", 9)],
    )
    assert collect_sorted_tuples(efficiency) == [("Północ", 50, 1, 500, 10, 0.02, 70)]


def test_fill_rate_history_counts_sunday_bookings_with_zero_capacity(report):
    weekend_salon = salon("A1", "N", opened_date="2025-05-03", closed_date="2025-05-05")
    visits = [
        *[make_visit("2025-05-03")] * 4,
        make_visit("2025-05-03", status_post="canceled"),
    ]
    fill_rates = report(
        "fill_rate_history",
        salons=[weekend_salon],
        visits=[*visits, make_visit("2025-05-04")],
    )
    assert collect_sorted_tuples(
        fill_rates.where("level = 'area' AND grain IN ('day', 'week')")
    ) == [
        ("day", date(2025, 5, 3), "area", "N", 4, 20, 0.2),
        ("day", date(2025, 5, 4), "area", "N", 1, 0, None),
        ("week", date(2025, 4, 28), "area", "N", 5, 20, 0.25),
    ]


def test_expansion_signals_ranks_districts_outside_catchment(report):
    latitudes = {"10": 52.1, "20": 53.0, "30": 54.0, "05": math.nan}
    zip_codes = {"a": "10-100", "b": "20-100", "c": "30-100"}
    profiles = [make_profile(client, zip=code) for client, code in zip_codes.items()]
    closed_salon = salon("B1", "W", lat=54.0, lng=20.0, closed_date="2026-04-12")
    signals = report(
        "expansion_signals",
        salons=[salon("A1", "N", lat=52.0, lng=20.0), closed_salon],
        places=[
            {"place_code": code, "kind": "zip_prefix", "lat": lat, "lng": 20.0}
            for code, lat in latitudes.items()
        ],
        customer_profiles=[
            *profiles,
            make_profile("b", zip="30-000"),
            make_profile("b", zip="05-000"),
        ],
        order_lines=[
            line(price, client_unique_id=client)
            for client, price in zip("abcc", (900, 50, 80, -10))
        ],
    )
    km_per_degree = 6371 * math.pi / 180
    assert collect_sorted_tuples(signals) == approx_rows(
        ("10", 1, 900, "A1", 0.1 * km_per_degree, None),
        ("20", 1, 50, "A1", km_per_degree, 2),
        ("30", 1, 70, "A1", 2 * km_per_degree, 1),
    )


def test_series_drill_down_uses_business_labels_and_omits_salon_level_spend(report):
    account_reports = [
        make_ad_report(MAY, 30, "campaign"),
        make_ad_report(MAY, 10, "campaign", platform="search"),
    ]
    drill_down = report(
        "series_drill_down",
        visits=[make_visit(client_id="a"), make_visit()],
        customer_profiles=[make_profile("a", "NOWY")],
        order_lines=[line(1, **ASFERA), *[line(1, **SFERA)] * 3],
        ad_reports=[*account_reports, make_ad_report(MAY, 7)],
    ).where("grain = 'year' AND member IS NOT NULL")
    actual = drill_down.where("level = 'network' OR series = 'spend'")
    assert collect_sorted_tuples(
        actual, "scope", "series", "member", "value", "share"
    ) == [
        ("ALL", "construction", "Premium konstrukcja", 1, 0.25),
        ("ALL", "construction", "Standard", 3, 0.75),
        ("ALL", "customer_type", "NOWY", 1, 0.5),
        ("ALL", "customer_type", "UNKNOWN", 1, 0.5),
        ("ALL", "spend", "search", 10, 0.25),
        ("ALL", "spend", "social", 30, 0.75),
        ("Północ", "spend", "social", 7, 1),
    ]


def test_orders_export_audit_writes_mismatches_and_summary(report, warehouse):
    exported = [
        ("1", "30"),
        ("2", "10.5"),
        ("2", "10.5"),
        ("3", "#N/D"),
        ("4", "5"),
        ("", "7"),
    ]
    stored = [
        ("1", 10),
        ("1", 20),
        ("2", 10.5),
        ("3", 8),
        ("5", 9),
        (None, 1),
        (None, 1),
    ]
    audit = report(
        "orders_export_audit",
        {"target": warehouse.root},
        phone_orders=[
            {"order_number": number, "revenue": text} for number, text in exported
        ],
        order_lines=[line(price, order_number=number) for number, price in stored],
    )
    expected = [
        ("1", 1, 2, 30, 30, 0, "equal"),
        ("2", 2, 1, 21, 10.5, 10.5, "different"),
        ("3", 1, 1, None, 8, None, "no_amount"),
        ("4", 1, 0, 5, None, None, "export_only"),
        ("5", 0, 1, None, 9, None, "warehouse_only"),
    ]
    assert (
        collect_sorted_tuples(audit),
        collect_sorted_tuples(warehouse.read("order_disagreements")),
    ) == (expected, expected[1:])
    summary = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(warehouse.read("order_audit_summary"))
    }
    assert (summary["TOTAL"], summary["no_order_number"]) == (
        (5, 5, 5, 56, 57.5),
        (0, 1, 2, 7, 2),
    )


def test_marketing_refresh_logs_empty_tables_and_preserves_unrelated_tables(
    spark, report, warehouse, caplog
):
    warehouse.replace("other", spark.range(1))
    caplog.set_level(logging.INFO, "vergence")
    for spend in (99, 5):
        loaded = report(
            "marketing_warehouse_refresh",
            {"target": warehouse.root},
            ad_reports=[
                make_ad_report(
                    MAY, spend, "audience_90d", age_band="25-34", conversions=math.nan
                )
            ]
            * 2,
            site_traffic=[
                sessions("2025-05-05", 4),
                sessions("2025-05-06", 9, "direct"),
            ],
        )
    assert collect_sorted_tuples(loaded) == [
        ("organic_monthly", MAY, None, None, None, None, None, 4),
        ("social_demographics", MAY, "25-34/unknown", 10, 0, 0, 0, None),
    ]
    assert {"search_daily: 0 rows", "organic_monthly: 1 rows"} <= set(caplog.messages)
    assert warehouse.read("other").count() == 1


def test_age_city_crosstab_includes_markets_without_sales(report, warehouse):
    options = {"target": warehouse.root}
    profiles = [make_profile("a", age=30)]
    for lines, expected in [
        ([], []),
        ([line(70, client_unique_id="a")], [("26-35", 70, None, 70)]),
    ]:
        report(
            "age_city_matrix", options, order_lines=lines, customer_profiles=profiles
        )
        stored = warehouse.read("age_city_crosstab")
        assert stored.columns == ["age_group", "Północ", "Zachód", "TOTAL"]
        assert collect_sorted_tuples(stored) == expected


def test_campaign_audiences_partitions_output_by_audience(report, warehouse):
    lapsed = line(100, client_unique_id="a", order_date="2023-05-05", order_number="1")
    result = report(
        "campaign_audiences", {"target": warehouse.root}, order_lines=[lapsed]
    )
    partition_dirs = Path(warehouse.versions("campaign_audiences").current()).glob(
        "audience=*"
    )
    expected_partitions = [
        f"audience={name}" for (name,) in collect_sorted_tuples(result, "audience")
    ]
    assert (
        len(expected_partitions) == 2
        and sorted(path.name for path in partition_dirs) == expected_partitions
    )
