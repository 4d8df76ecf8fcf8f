"""Tests for the physical plans that reports would produce on a cluster."""

import inspect
import re
from collections import Counter

import pytest

from vergence.reports import discover_reports

# Reports that write no output, so explain() shows their full plan.
LAZY_REPORTS = {
    name: report
    for name, report in discover_reports().items()
    if not {"target", "files"} & set(inspect.signature(report).parameters)
}


@pytest.fixture
def plan_of(spark, sample_dir, no_auto_broadcast, capsys):
    def explain(name):
        LAZY_REPORTS[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_plans_have_no_cross_joins_python_udfs_or_pii_columns(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search("client_name|sale_person|author", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("events_monthly", "GreaterThanOrEqual(exam_datetime,2023-01-01)"),
        ("fill_rate", "LessThan(exam_datetime,2026-05-11)"),
        ("top_models", "GreaterThanOrEqual(order_date,2025-04-01)"),
        ("daily_activity", "GreaterThanOrEqual(order_date,2026-01-12)"),
        ("sales_demographics", "EqualTo(is_glasses,1)"),
        ("city_cpa", "EqualTo(report,region)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


def test_unused_columns_are_pruned(plan_of):
    schema = "exam_datetime:string,source:string,status_post:string,pos:string,slot_type:string"
    assert f"ReadSchema: struct<{schema}>" in plan_of("events_monthly")


@pytest.fixture
def executed_plans(spark, sample_dir, no_auto_broadcast):
    """Run a report and return the final plan node descriptions of every query it executed."""

    def get_status_store():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore()

    def run_report(name):
        spark.range(1).count()
        first_id = get_status_store().executionsList().last().executionId() + 1
        discover_reports()[name](spark, sample_dir).collect()
        last_id = get_status_store().executionsList().last().executionId()
        graphs = [
            get_status_store().planGraph(i).allNodes()
            for i in range(first_id, last_id + 1)
        ]
        return [nodes.apply(i).desc() for nodes in graphs for i in range(nodes.size())]

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield run_report
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def find_table_scans(nodes, table):
    """Return scans that read any column of the table, ignoring footer-only count scans."""
    return [
        node for node in nodes if f"{table}.parquet" in node and "struct<>" not in node
    ]


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("cancellation_chain", ["visits"]),
        ("cross_location_moves", ["visits"]),
        ("top_models", ["order_lines"]),
        ("kpi_summary", ["visits", "order_lines"]),
        ("new_vs_returning", ["visits", "order_lines"]),
        ("core_audience_share", ["visits", "order_lines"]),
        ("age_segment_trend", ["visits", "order_lines"]),
        ("new_customer_cpa", ["visits", "order_lines"]),
        ("product_mix", ["order_lines"]),
        ("series_drill_down", ["visits", "order_lines"]),
        ("zip_heatmap", ["customer_profiles"]),
        ("cross_city_flow", ["customer_profiles"]),
        ("organic_health", ["site_traffic", "search_queries"]),
        ("regional_spend_coverage", ["ad_reports"]),
        ("graph_embeddings", ["visits", "order_lines"]),
    ],
)
def test_fact_tables_are_scanned_once(executed_plans, name, tables):
    nodes = executed_plans(name)
    assert [len(find_table_scans(nodes, table)) for table in tables] == [1] * len(
        tables
    )


def test_dip_diagnosis_scans_each_table_once_with_date_pushdown(executed_plans):
    nodes = executed_plans("dip_diagnosis")
    for table in ("visits", "ad_reports", "site_traffic"):
        [scan] = find_table_scans(nodes, table)
        assert re.search(r"PushedFilters: .*LessThan\(\w+,2023-10-01\)", scan)


def test_dashboard_reuses_fact_table_scans(executed_plans):
    nodes = executed_plans("city_dashboard_build")
    assert [
        len(find_table_scans(nodes, table)) for table in ("visits", "order_lines")
    ] == [1, 4]


def test_timeline_shuffles_events_once_after_merge(executed_plans):
    nodes = [
        re.sub(r"#\d+L?", "", node) for node in executed_plans("cancellation_chain")
    ]
    shuffles = Counter(
        re.findall(r"(?m)^Exchange hashpartitioning\((.*), \d+\)", "\n".join(nodes))
    )
    # The shuffles by client carry only slice boundaries, and one of the shuffles by slice
    # carries only the clients that have boundaries.
    assert shuffles == {
        "client_id, event_id": 1,
        "client_id": 2,
        "client_id, _slice": 2,
    }
