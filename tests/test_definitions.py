"""Test that every report matches its reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table, run_sql
from vergence.definitions import build_reference_sql
from vergence.reports import discover_reports

REPORTS_WITH_SQL = {
    name: report
    for name, report in discover_reports().items()
    if build_reference_sql(report)
}
MAX_CONCURRENT_REPORTS = 6


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_set(request):
    return request.param


@pytest.fixture(scope="module")
def outcomes(request, spark, data_set):
    """Run the selected reports concurrently and yield futures of their Spark and DuckDB results.

    Automatic broadcast joins are disabled for the edge-case dataset to exercise the plans used on
    a cluster, where tables that grow with the data are too large to broadcast.
    """
    data_dir = request.getfixturevalue(data_set)
    session = spark.newSession()
    if data_set == "awkward_dir":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_on_both_engines(report):
        return report(session, data_dir).toArrow(), run_sql(
            data_dir, build_reference_sql(report)
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    report_names = [
        params["name"] for params in selected_params if params["data_set"] == data_set
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_REPORTS)
    yield {
        name: pool.submit(run_on_both_engines, REPORTS_WITH_SQL[name])
        for name in report_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(outcomes, data_set, name):
    actual, expected = outcomes[name].result()
    assert len(expected) > 0 or data_set != "sample_dir"
    assert_same_table(actual, expected)
