"""Factories for minimal synthetic source rows, used in report tests with hand-computed results."""

import pytest


def salon(pos_code, area, **overrides):
    return {
        "pos_code": pos_code,
        "city": area,
        "area": area,
        "opened_date": "2015-01-01",
        **overrides,
    }


def make_visit(day="2025-05-05", **overrides):
    return {"pos": "A1", "exam_datetime": f"{day} 10:00:00", **overrides}


def line(price, **overrides):
    defaults = {"sale_team": "A1", "order_date": "2025-05-05", "is_glasses": 1}
    return {**defaults, "product_price_gross_in_pln": price and str(price), **overrides}


def make_ad_report(day, spend, report="region", **overrides):
    defaults = {"platform": "social", "campaign_id": 1, "region_code": "North"}
    return {
        **defaults,
        "report": report,
        "report_date": str(day),
        "spend": str(spend),
        **overrides,
    }


def make_profile(unique_id, customer_type=None, **overrides):
    return {
        "unique_id": unique_id,
        "customer_type": customer_type,
        "sex": "female",
        **overrides,
    }


def search(day, search_query, clicks, **overrides):
    metrics = {"clicks": clicks, "impressions": 100}
    return {"search_date": day, "search_query": search_query, **metrics, **overrides}


def sessions(day, count, channel="organic", **overrides):
    return {"traffic_date": day, "sessions": count, "channel": channel, **overrides}


def approx_rows(*rows):
    """Return expected rows with floats wrapped in ``pytest.approx`` to allow for rounding error."""
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]
