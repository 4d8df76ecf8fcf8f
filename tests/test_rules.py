"""Tests for business rules, using datasets small enough to verify by hand."""

import hashlib
from datetime import date, timedelta

import pytest

from tests.rows import make_ad_report, line, make_visit
from tests.support import collect_sorted_tuples, write_tables
from vergence.marketing.economics import booking_economics, budget_scaling_scenarios
from vergence.model.periods import month_start
from vergence.reports import discover_reports

SALON = {
    "pos_code": "A1",
    "city": "Łąki",
    "area": "Północ",
    "opened_date": "2015-01-01",
}
REGION = {"place_code": "North", "kind": "social_region", "area": "Północ"}
MONTHS = [month_start(date(2023, 1, 1), offset) for offset in range(39)]


@pytest.fixture
def run(spark, tmp_path):
    """Run a report by name on the given rows, using a single-salon network."""

    def run_report(name, **tables):
        data_dir = write_tables(
            tmp_path / name, salons=[SALON], places=[REGION], **tables
        )
        return discover_reports()[name](spark, data_dir)

    return run_report


def test_marts_keep_unknown_salons_and_exclude_foreign_salon(run):
    visits = [make_visit(pos=pos) for pos in (None, "PRA", "POP", "A1")]
    visits += [
        make_visit(slot_type=""),
        make_visit(slot_type="empty"),
        make_visit("2022-12-31"),
        make_visit("n/a"),
    ]
    mart = run("events_monthly", visits=visits)
    expected = [(None, None, 1), ("A1", "Łąki", 2), ("POP", None, 1)]
    assert collect_sorted_tuples(mart, "pos", "city", "total") == expected


def test_rates_round_half_even_and_averages_round_half_up(run):
    events = run(
        "events_monthly", visits=[make_visit(status_post="done"), *[make_visit()] * 31]
    )
    traffic = run(
        "traffic_monthly", footfall=[{"entries": 1}, *[{"entries": 0}] * 7, {}]
    )
    assert (events.first().done_rate, traffic.first().avg_hourly_entries) == (
        0.0312,
        0.13,
    )


def test_avg_order_value_is_per_glasses_line(run):
    mart = run(
        "sales_monthly",
        order_lines=[
            *[line(price, order_number="SO1") for price in (400, 600)],
            line(
                50, is_glasses=0, product_category="Korekcja", order_date="2025-06-01"
            ),
            line(None, order_date="2025-07-01"),
        ],
    )
    columns = (
        "month",
        "unique_orders",
        "glasses_revenue",
        "avg_order_value",
        "korekcja_revenue",
    )
    metrics = [row[1:] for row in collect_sorted_tuples(mart, *columns)]
    assert metrics == [(1, 1000, 500, None), (0, None, 0, 50), (0, None, None, None)]


def test_age_bands_have_gaps_and_duplicate_profiles_count_twice(run):
    ages = (17, 18, 25.5, 55, 55.5, 80, 81)
    mart = run(
        "demographics_temporal",
        visits=[make_visit(client_id="a", event_id=1, status_post="done")],
        customer_profiles=[
            {"unique_id": "a", "age": age, "sex": "male"} for age in ages
        ],
    )
    expected = [("18-25", 1, 1), ("46-55", 1, 1), ("55+", 1, 2)]
    assert collect_sorted_tuples(mart, "age_group", "bookings", "done") == expected


def test_returning_profile_takes_precedence_over_new(run):
    customer_types = [("a", "NOWY"), ("a", "STARY"), ("b", "NOWY"), ("", "NOWY")]
    result = run(
        "new_vs_returning",
        visits=[
            make_visit(client_id=client_id) for client_id in ("a", "b", "c", "", None)
        ],
        customer_profiles=[
            {"unique_id": key, "customer_type": label} for key, label in customer_types
        ],
    )
    assert collect_sorted_tuples(result, "customer_type", "bookings") == [
        ("NOWY", 1),
        ("STARY", 1),
        ("UNKNOWN", 3),
    ]


def test_90_day_spend_is_allocated_across_calendar_months(run):
    mart = run(
        "ad_spend_monthly", ad_reports=[make_ad_report("2026-03-31", 300, "region_90d")]
    )
    assert collect_sorted_tuples(mart, "month", "total_spend") == [
        (month, 100) for month in MONTHS[-3:]
    ]


def test_cost_per_booking_uses_rescaled_spend_of_months_with_bookings(run):
    spend = [
        make_ad_report("2025-05-01", 100),
        make_ad_report("2025-06-01", 100),
        make_ad_report("2023-01-01", 150, "campaign"),
    ]
    markets = run("city_cpa", ad_reports=spend, visits=[make_visit()] * 10)
    assert collect_sorted_tuples(markets) == [("Północ", 10, 75.0, 7.5, 1.0)]


def test_phone_country_code_is_stripped_only_once(run):
    # The phone number is synthetic.
    phone_hash = hashlib.md5(b"884123456").hexdigest()
    matches = run(
        "phone_identity_match",
        phone_orders=[{"order_number": "SO1", "phone": "48884123456"}] * 2,
        visits=[make_visit(client_id=phone_hash)] * 2,
    )
    assert collect_sorted_tuples(matches) == [("SO1", phone_hash, 2)]


def test_vip_threshold_is_exclusive(run):
    clients = run(
        "customer_ltv",
        order_lines=[line(n, client_unique_id=f"c{n}") for n in range(1, 12)],
    )
    assert collect_sorted_tuples(
        clients.where("is_vip"), "client_id", "vip_threshold"
    ) == [("c11", 10.0)]


@pytest.mark.parametrize(
    ("planned", "band", "alerts"),
    [
        (191, "red", ["low_fill"]),
        (192, "yellow", []),
        (288, "yellow", []),
        (384, "green", []),
        (385, "green", ["high_fill"]),
    ],
)
def test_fill_rate_band_and_alert_boundaries(run, planned, band, alerts):
    visits = [
        *[make_visit("2026-04-19")] * planned,
        make_visit("2026-04-20", status_post="canceled"),
    ]
    assert (
        collect_sorted_tuples(run("fill_rate", visits=visits), "capacity", "band")
        == [(480, band)] * 2
    )
    assert [
        row.alert for row in run("capacity_alerts", visits=visits).collect()
    ] == alerts


@pytest.mark.parametrize(("this_week", "is_raised"), [(12, False), (11, True)])
def test_velocity_alert_requires_drop_above_20_percent(run, this_week, is_raised):
    days = ["2026-04-05"] * 15 + ["2026-04-06"] * this_week
    alerts = run(
        "capacity_alerts", visits=[make_visit(registration_date=day) for day in days]
    )
    assert (("velocity_drop",) in collect_sorted_tuples(alerts, "alert")) is is_raised


def test_forecast_extrapolates_linear_trend(run):
    visits = [
        make_visit(month) for i, month in enumerate(MONTHS) for _ in range(5 + 2 * i)
    ]
    forecast = run(
        "booking_forecast", visits=[*visits, *[make_visit("2026-04-01")] * 50]
    )
    actual = [
        value
        for _, value in collect_sorted_tuples(
            forecast.where("area = 'ALL'"), "month", "forecast"
        )
    ]
    assert actual == pytest.approx([5 + 2 * i for i in range(39, 51)])


def test_perfect_spend_booking_correlation_is_significant(run):
    bookings_by_month = {month: i * i % 7 for i, month in enumerate(MONTHS)}
    audit = run(
        "spend_booking_audit",
        visits=[
            make_visit(month)
            for month, count in bookings_by_month.items()
            for _ in range(count)
        ],
        ad_reports=[
            make_ad_report(month, 100 + 30 * count)
            for month, count in bookings_by_month.items()
        ],
    )
    assert collect_sorted_tuples(audit) == [
        ("Północ", pytest.approx(1), 1e-6, True, pytest.approx(1 / 30), None)
    ]


def test_detects_brand_searches_leading_bookings_by_one_month(run):
    clicks = {month: i * i % 5 for i, month in enumerate(MONTHS)}
    search = {"search_query": "ACME laki", "impressions": 9}
    result = run(
        "brand_lead_correlation",
        search_queries=[
            {**search, "search_date": m, "clicks": n} for m, n in clicks.items()
        ],
        visits=[
            make_visit(m + timedelta(days=35))
            for m, n in clicks.items()
            for _ in range(3 * n)
        ],
    )
    click_delta = clicks[MONTHS[-1]] - clicks[MONTHS[-2]]
    assert result.first()[1:] == pytest.approx((1, 3, 3 * click_delta))


def test_break_even_cost_per_booking(spark):
    yearly_df = spark.createDataFrame(
        [
            (2023, 10, 5, 5, 200, 4_000),
            (2024, 10, 5, 5, 300, 5_000),
            (2025, 10, 8, 5, 500, 9_000),
        ],
        ["year", "bookings", "done", "matched_done", "cost", "matched_revenue"],
    )
    assert collect_sorted_tuples(booking_economics(yearly_df), "margin") == [
        (380,),
        (470,),
        (850,),
    ]
    [scenario] = budget_scaling_scenarios(
        yearly_df, 2025, budget_pcts=[200], cpa_pcts=[125]
    ).collect()
    assert scenario[2:] == pytest.approx(
        (0.5, 1_350, 1_080, 1_000, 62.5, 16, 1_017.5, 20_600)
    )
