"""Tests for exact distinct buyer counts across salons, markets and periods without row fan-out."""

import re

import pytest

from tests.rows import line, make_profile, make_visit
from tests.shoppers import write_shoppers
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples
from tests.traffic import measure_shuffle_bytes
from vergence.definitions import build_reference_sql
from vergence.model.periods import REPORTING_PERIOD
from vergence.performance import sections
from vergence.plans.filtered_dashboard import SECTIONS_TABLE
from vergence.plans.queries import filtered_dashboard_build
from vergence.session import estimate_partitions, get_shuffle_partitions
from vergence.sources.tables import open_tables


def test_shuffle_size_is_bounded_for_multi_salon_buyers(
    spark, warehouse, tmp_path, no_auto_broadcast
):
    data_dir = write_shoppers(tmp_path / "sources", n_clients=5_000, lines_each=4)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: filtered_dashboard_build(spark, data_dir, warehouse.root)
    )
    expected = run_sql(data_dir, build_reference_sql(filtered_dashboard_build))
    assert_same_rows(warehouse.read(SECTIONS_TABLE), expected)
    assert shuffle_bytes < 500 * 20_000


@pytest.fixture
def plan_over(spark, no_auto_broadcast, capsys):
    def explain(data_dir):
        sections.build_filtered_sections(
            open_tables(spark, data_dir), {"ALL": REPORTING_PERIOD}
        ).explain()
        return re.sub(r"#\d+L?| ASC NULLS FIRST", "", capsys.readouterr().out)

    return explain


def test_client_rows_are_aggregated_once_and_sorted_once(plan_over, sample_dir):
    plan = plan_over(sample_dir)
    # The two sorts on client_id alone are for the customer types and age bands.
    expected_sorts = ["client_id", "client_id", "client_id, section, member, area, pos"]
    assert sorted(re.findall(r"Sort \[(client_id.*?)\]", plan)) == expected_sorts
    assert len(re.findall(r"keys=\[client_id, area.*partial_sum", plan)) == 1


def test_partition_count_scales_with_source_size(
    spark, plan_over, tmp_path, monkeypatch
):
    monkeypatch.setattr(sections, "SOURCE_BYTES_PER_TASK", 4_096)
    small_dir, large_dir = (
        write_shoppers(tmp_path / str(n), n, lines_each=4) for n in (1_000, 4_000)
    )
    pattern = re.compile(r"hashpartitioning\(client_id, (\d+)\), REPARTITION")
    small_count, large_count = (
        int(pattern.search(plan_over(path))[1]) for path in (small_dir, large_dir)
    )
    assert large_count > 2 * small_count
    expected = run_sql(large_dir, build_reference_sql(filtered_dashboard_build))
    assert_same_rows(filtered_dashboard_build(spark, large_dir), expected)


def test_unknown_source_size_falls_back_to_shuffle_partitions(spark):
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1, 2)]), "a int, b int")
    assert estimate_partitions(df.select("a"), 1) == get_shuffle_partitions(spark)


def test_sections_handle_missing_shared_and_duplicate_ids(report, no_auto_broadcast):
    # The clients are synthetic; three adults in two age bands share one ID.
    shared_id_profiles = [make_profile("shared", "NOWY", age=30)] * 2 + [
        make_profile("shared", "STARY", age=50)
    ]
    other_profiles = [
        make_profile("child", "NOWY", age=9),
        make_profile("", "NOWY", age=30),
        make_profile(None, age=30),
    ]
    buyer_ids = ["shared", "shared", "child", "stranger", "", None]
    result = report(
        "filtered_dashboard_build",
        customer_profiles=[*shared_id_profiles, *other_profiles],
        order_lines=[line(10, client_unique_id=client_id) for client_id in buyer_ids],
        visits=[make_visit(client_id="shared"), make_visit(client_id=None)],
    )
    network_df = result.where(
        "level = 'network' AND period = 'ALL' AND section IN ('age', 'coat')"
    )
    columns = (
        "section",
        "customer_type",
        "member",
        "bookings",
        "lines",
        "buyers",
        "revenue",
    )
    assert collect_sorted_tuples(network_df, *columns) == [
        ("age", "STARY", "26-35", 2, 4, 1, 40),
        ("age", "STARY", "46-55", 1, 2, 1, 20),
        ("age", "TOTAL", "26-35", 2, 4, 1, 40),
        ("age", "TOTAL", "46-55", 1, 2, 1, 20),
        ("coat", "NOWY", None, 0, 1, 1, 10),
        ("coat", "STARY", None, 0, 2, 1, 20),
        ("coat", "TOTAL", None, 0, 6, 3, 60),
    ]
