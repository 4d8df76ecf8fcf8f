"""End-to-end job tests covering stored output, logging and idempotency."""

import json
import logging
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    frame,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)
from vergence.definitions import build_reference_sql
from vergence.plans import queries, refresh
from vergence.plans.city_dashboard import export_model_sales
from vergence.plans.incremental_sales import IncrementalSales
from vergence.reports import discover_reports
from vergence.sources.tables import open_tables
from vergence.storage.batched import UpsertTable

RUN_AT = datetime(2026, 3, 29, 2, 30)
CITY_MAPPING_SQL = """
    SELECT pos_code, city, salon_name, location_type, opened_date, closed_date FROM salons
"""


def run_reference_sql(data_dir, name):
    sql = (
        CITY_MAPPING_SQL
        if name == "city_mapping"
        else build_reference_sql(discover_reports()[name])
    )
    return run_sql(data_dir, sql)


def read_documents(warehouse, name):
    files = Path(warehouse.versions(name).current()).rglob("*.json")
    return [json.loads(file.read_bytes(), parse_constant=pytest.fail) for file in files]


def test_dry_run_previews_first_rows(spark, sample_dir):
    previews = refresh.dry_run(open_tables(spark, sample_dir)).previews
    for name, salon_col in (("events_monthly", "pos"), ("sales_monthly", "sale_team")):
        sort_keys = [(salon_col, "ascending"), ("month", "ascending")]
        assert_same_rows(
            previews[name], run_reference_sql(sample_dir, name).sort_by(sort_keys)[:10]
        )


def test_city_dashboard_partitions_rows_into_one_document_per_market(
    spark, sample_dir, awkward_dir, warehouse
):
    for data_dir in (sample_dir, awkward_dir):
        queries.city_dashboard_build(spark, data_dir, target=warehouse.root)
    documents = read_documents(warehouse, "city_dashboard")
    market_by_salon = dict(
        collect_sorted_tuples(
            open_tables(spark, awkward_dir).salons, "pos_code", "area"
        )
    )
    assert sorted(document["area"] for document in documents) == sorted(
        set(market_by_salon.values())
    )

    metric_by_section = {
        "daily_activity": "bookings",
        "age_city_matrix": "orders",
        "top_models": "units",
        "fill_rate": "planned",
        "brand_barometer": "brand_clicks",
        "revenue_per_m2": "bookings",
    }
    for section, metric in metric_by_section.items():
        rows = run_reference_sql(awkward_dir, section).to_pylist()
        scope_keys = [
            row.get("area") or row.get("scope") or row["pos_code"] for row in rows
        ]
        expected = [
            (market_by_salon.get(key, key), row[metric])
            for key, row in zip(scope_keys, rows)
        ]
        actual = [(d["area"], entry[metric]) for d in documents for entry in d[section]]
        assert actual and sorted(actual) == sorted(
            e for e in expected if e[0] in market_by_salon.values()
        )

    for document in documents:
        for section in ("monthly", "brand_barometer", "revenue_per_m2"):
            months = [entry["month"] for entry in document[section]]
            assert months == sorted(months)


def test_both_export_formats_contain_same_rows(spark, awkward_dir, warehouse):
    exports = export_model_sales(open_tables(spark, awkward_dir), warehouse)
    assert_same_rows(
        exports["tsv"], run_reference_sql(awkward_dir, "section_csv_export")
    )
    csv_file = next(
        Path(warehouse.versions("model_sales_csv").current()).glob("*/*.csv")
    )
    assert csv_file.read_text("utf-8").startswith(
        '"Miasto","Rok","Model","Ilość","Przychód"\n'
    )


def sheet(file_name, sheet_name, *rows):
    return [
        {
            "file_name": file_name,
            "sheet": sheet_name,
            "row_no": row_no,
            "cells": row.split("|"),
        }
        for row_no, row in enumerate(rows)
    ]


def test_booking_report_build(spark, tmp_path, warehouse):
    # The client name and phone number are synthetic test data.
    order = {
        "phone": "48500000001",
        "order_year": "2024",
        "order_month": "Maj",
        "order_day": "2",
    }
    salon = {"pos_code": "A1", "area": "Północ", "location_type": "ulica"}
    data_dir = write_tables(
        tmp_path / "data",
        salons=[{**salon, "booking_label": "Łąki", "team_label": "POS A"}],
        phone_orders=[
            *[{**order, "sale_team": "POS A", "revenue": "10.50"}] * 2,
            {**order, "sale_team": "POS A", "revenue": "#N/D"},
            {**order, "sale_team": "POS A", "revenue": "1", "order_day": "32"},
            {**order, "sale_team": "eCommerce CZ", "revenue": "1"},
        ],
        sheet_rows=[
            *sheet(
                "visits",
                "bookings",
                "client_name|pos|registration_date|exam_datetime|status_post|source",
                "Zmyślona|Badanie Łąki|2024-01-30|2024-02-02 10:00:00|done|website",
                "Zmyślona|Łąki|2024-01-31|n/a|canceled|helpline",
                "Zmyślona|Łąki|2024-02-30|2024-03-02 10:00:00|done|website",
                "Zmyślona|Badanie Praga|2024-01-30",
            ),
            *sheet(
                "baskets 1", "basket", "Salon|2022|2024", "POS A|50|100", "Total|1|1"
            ),
            *sheet("baskets 2", "basket", "Salon|2024", "POS A|201", "POS X|9"),
            *sheet("lenses", "lens", "Salon|2024|2024.11|2025|Total", "POS A|1|2|-|3"),
        ],
    )
    for _ in range(2):
        salon_summary = queries.booking_report_build(spark, data_dir, warehouse.root)
    assert collect_sorted_tuples(salon_summary) == [
        ("A1", 2022, "Północ", 0, 0, 0, None, 0, 0, 50.0, 0),
        ("A1", 2024, "Północ", 2, 1, 1, 3.0, 3, 21, 150.5, 3),
    ]

    [report] = read_documents(warehouse, "booking_report")
    load_stats = {
        load["export"]: (load["rows_read"], load["rows_dropped"])
        for load in report["loads"]
    }
    assert load_stats == {
        "bookings": (4, 2),
        "orders": (5, 2),
        "basket": (4, 2),
        "lens": (1, 0),
    }
    january = {"month": "2024-01-01", "bookings": 2}
    assert report["monthly_by_salon"] == [{**january, "pos_code": "A1"}]
    assert report["monthly_by_location_type"] == [{**january, "location_type": "ulica"}]
    assert [entry["source"] for entry in report["monthly_by_source"]] == [
        "helpline",
        "website",
    ]
    assert "Zmyślona" not in str(report) and "48500000001" not in str(report)


def test_incremental_merges_match_full_rebuild(spark, awkward_dir, warehouse):
    lines = open_tables(spark, awkward_dir).order_lines
    sales = IncrementalSales(warehouse)
    batch_id_col = F.pmod(F.hash("sku", "product_name"), F.lit(3))
    for batch_id in (0, 1, 1, 2, 0):
        sales.merge(lines.where(batch_id_col == batch_id), batch_id)
    mart = sales.read().drop("refreshed")
    assert_same_rows(
        mart, run_reference_sql(awkward_dir, "sales_monthly").select(mart.columns)
    )


def test_retried_merge_updates_only_affected_rows(spark, warehouse, monkeypatch):
    def make_order_lines(*order_dates):
        line = {"order_number": "SO1", "product_price_gross_in_pln": "10"}
        return frame(
            spark, "order_lines", [{**line, "order_date": day} for day in order_dates]
        )

    sales = IncrementalSales(warehouse, "sales")
    sales.merge(make_order_lines("2025-01-05", "2025-02-05"), 1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(UpsertTable, "apply", lambda *_: 1 / 0)
        sales.merge(make_order_lines("2025-02-06"), 2)
    sales.merge(make_order_lines("2025-02-06"), 2)

    assert collect_sorted_tuples(sales.read()) == [
        (None, date(2025, 1, 1), 1, 1, 10, 0, None, False),
        (None, date(2025, 2, 1), 2, 1, 20, 0, None, True),
    ]
    assert warehouse.versions("sales/batches").read([2]).count() == 1
