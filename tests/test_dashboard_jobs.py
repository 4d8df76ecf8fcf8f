"""Test that the filtered dashboard and export jobs write correct output that can be read back."""

import csv
import json
import logging
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from tests.rows import line, make_profile, make_visit
from tests.support import run_sql, collect_sorted_tuples
from vergence.definitions import build_reference_sql
from vergence.model.selection import Selection
from vergence.plans import queries
from vergence.plans.dashboard_export import SECTIONS
from vergence.reports import discover_reports
from vergence.storage.exports import SEPARATORS


def list_export_files(warehouse, output_name, as_of="2026-04-12"):
    return sorted(
        Path(warehouse.versions(f"exports/{as_of}/{output_name}").current()).glob(
            "*/part-*"
        )
    )


def test_default_selection_builds_expected_sections(report, warehouse):
    model_lines = [
        line(10, product_name=f"M{n:02}", client_unique_id="a") for n in range(12)
    ]
    sections = report(
        "selection_dashboard_build",
        {"target": warehouse.root},
        order_lines=[
            *model_lines,
            line(
                80,
                product_name="M11",
                client_unique_id="a",
                sale_team="B1",
                product_index="1.6",
            ),
            line(50, is_glasses=0, client_unique_id="b", order_date="2025-06-06"),
            line(125, order_date="2025-03-31"),
        ],
        visits=[make_visit(client_id="a")],
        customer_profiles=[make_profile("a", "NOWY", age=30)] * 2,
    )
    rows = collect_sorted_tuples(sections)
    assert {row[:4] for row in rows} == {("network", "ALL", "TOTAL", "12M")}
    assert [row[4:] for row in rows if row[4] not in ("coat", "offer", "power")] == [
        ("age", "26-35", 2, 26, 1, 400, 1),
        ("index", None, 0, 12, 1, 120, 0.6),
        ("index", "Slim", 0, 1, 1, 80, 0.4),
        *[("model", f"M{n:02}", 0, 1, 1, 10, 0.05) for n in range(9)],
        ("model", "M11", 0, 2, 1, 90, 0.45),
        ("month", "2025-05", 1, 13, 1, 200, 0.8),
        ("month", "2025-06", 0, 1, 1, 50, 0.2),
        ("total", "ALL", 1, 14, 2, 250, 1),
    ]
    assert collect_sorted_tuples(
        warehouse.read("dashboard_headlines"), "revenue", "revenue_yoy"
    ) == [(250, 1)]


def test_single_selection_build_overwrites_and_matches_full_build(
    spark, awkward_dir, warehouse
):
    all_rows = collect_sorted_tuples(
        queries.filtered_dashboard_build(spark, awkward_dir, warehouse.root)
    )
    keys = ("level", "scope", "customer_type", "period")
    headlines = collect_sorted_tuples(
        warehouse.read("dashboard_headlines"), *keys, "bookings", "revenue"
    )
    totals = [(*row[:4], row[6], row[9]) for row in all_rows if row[4] == "total"]
    assert set(totals) <= set(headlines)

    selection = Selection("Północ", "B1", "STARY", date(2024, 11, 30), date(2025, 9, 1))
    queries.selection_dashboard_build(
        spark, awkward_dir, target=warehouse.root, selection=selection, details=True
    )
    expected = [
        row for row in all_rows if row[:4] == ("salon", "B1", "STARY", "CUSTOM")
    ]
    assert (
        expected
        and collect_sorted_tuples(warehouse.read("dashboard_sections")) == expected
    )
    yearly_df = warehouse.read("dashboard_drill_down").where("grain = 'year'")
    for detail_df in (yearly_df, warehouse.read("dashboard_new_vs_returning")):
        assert (
            sum(revenue for (revenue,) in collect_sorted_tuples(detail_df, "revenue"))
            == expected[-1][9]
        )
    assert not warehouse.read("dashboard_age_city_matrix").isEmpty()
    assert set(
        collect_sorted_tuples(warehouse.read("dashboard_fill_rate"), "scope")
    ) <= {("B1",)}


def test_export_includes_all_sections_per_market(spark, awkward_dir, warehouse):
    options = {"target": warehouse.root, "sections": list(SECTIONS)}
    manifest = queries.dashboard_export(spark, awkward_dir, **options)
    salons = run_sql(awkward_dir, "FROM salons").to_pylist()
    market_by_scope = {None: "ALL", "TOTAL": "ALL"} | {
        row["pos_code"]: row["area"] for row in salons
    }
    documents = [
        json.loads(file.read_bytes())
        for file in list_export_files(warehouse, "documents")
    ]

    control_values = defaultdict(list)
    for name, section in SECTIONS.items():
        rows = run_sql(
            awkward_dir, build_reference_sql(discover_reports()[name])
        ).to_pylist()
        for row in rows:
            scope = row.get("area") or row.get("scope") or row.get("pos_code")
            control_values[market_by_scope.get(scope, scope), name].append(
                row[section.control]
            )
    assert collect_sorted_tuples(manifest) == sorted(
        (*key, len(values), sum(values)) for key, values in control_values.items()
    )
    json_row_counts = {
        (d["market"], name): len(d[name])
        for d in documents
        for name in SECTIONS
        if d[name]
    }
    assert json_row_counts == {
        key: len(values) for key, values in control_values.items()
    }


def test_export_preserves_special_characters_and_overwrites_on_rerun(report, warehouse):
    options = {
        "target": warehouse.root,
        "sections": ["top_models"],
        "as_of": date(2025, 6, 1),
    }
    name = ' Żółw, "retro"\n\tII '
    for lines in (
        [line(1, product_name="old", sale_team="B1")],
        [line(None, product_name=name)],
    ):
        manifest = report("dashboard_export", options, order_lines=lines)
    assert collect_sorted_tuples(manifest) == [
        ("ALL", "top_models", 1, 0),
        ("Północ", "top_models", 2, 0),
    ]
    for file_format, separator in SEPARATORS.items():
        network_path, market_path = list_export_files(
            warehouse, f"top_models_{file_format}", "2025-06-01"
        )
        assert market_path.parent.name.startswith("folder=polnoc")
        with network_path.open(encoding="utf-8", newline="") as file:
            header, row = csv.reader(file, delimiter=separator)
        assert header[3:6] == ["Model", "Ilość", "Przychód"]
        assert row == ["network", "ALL", "1", name, "1", "0.00", "", "1.0", ""]
    with pytest.raises(ValueError, match="Choose one or more sections"):
        report("dashboard_export", {"sections": ["no_such_section"]})


def test_dashboard_logs_input_row_counts(report, caplog):
    caplog.set_level(logging.INFO, "vergence")
    report("city_dashboard_build", visits=[make_visit()] * 3)
    assert {"visits: 3 rows", "order_lines: 0 rows", "salons: 2 rows"} <= set(
        caplog.messages
    )
