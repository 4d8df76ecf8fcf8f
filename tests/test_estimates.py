"""Tests that the approximate reports stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import frame, run_sql, collect_sorted_tuples
from vergence.customers import queries, value
from vergence.sources.tables import open_tables

EXACT_BUYERS_SQL = """
    SELECT grain, date_trunc(grain, order_date)::DATE, level,
        CASE level WHEN 'network' THEN 'ALL' WHEN 'area' THEN area ELSE pos_code END,
        count(*), count(DISTINCT client_unique_id)
    FROM order_lines JOIN salons ON pos_code = sale_team,
        unnest(['month', 'quarter', 'year']) AS grains (grain),
        unnest(['network', 'area', 'salon']) AS levels (level)
    WHERE client_unique_id <> '' AND order_date >= '2023-01-01'
    GROUP BY ALL ORDER BY ALL
"""
SORTED_LTVS_SQL = """
    SELECT coalesce(area, 'ALL') AS area, list(ltv ORDER BY ltv) AS ltvs
    FROM (
        SELECT area, coalesce(sum(product_price_gross_in_pln), 0) AS ltv
        FROM order_lines JOIN salons ON pos_code = sale_team
        WHERE client_unique_id <> '' GROUP BY client_unique_id, ROLLUP (area)
    ) GROUP BY 1
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers(spark, data_dir):
    exact = [
        tuple(row.values()) for row in run_sql(data_dir, EXACT_BUYERS_SQL).to_pylist()
    ]
    estimated = collect_sorted_tuples(queries.approx_distinct_buyers(spark, data_dir))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            3, 0.05 * exact_count
        )


def test_sketches_have_bounded_size_and_ignore_duplicates(spark, awkward_dir):
    salons = open_tables(spark, awkward_dir).salons
    lines = (
        frame(spark, "order_lines", [{"sale_team": "A1", "order_date": "2025-05-05"}])
        .withColumn("buyer", F.explode(F.sequence(F.lit(1), F.lit(200_000))))
        .withColumn("client_unique_id", F.col("buyer").cast("string"))
    )
    sketches, sketches_with_duplicates = (
        value.buyer_sketches(df, salons) for df in (lines, lines.union(lines))
    )
    assert len(sketches.first().sketch) < 17_000
    buyer_counts = collect_sorted_tuples(
        value.estimate_distinct_buyers(sketches), "buyers"
    )
    assert buyer_counts == collect_sorted_tuples(
        value.estimate_distinct_buyers(sketches_with_duplicates), "buyers"
    )
    assert buyer_counts == [(pytest.approx(200_000, rel=0.03),)] * 9


def test_ltv_percentiles(spark, data_dir):
    ltvs = {
        row["area"]: row["ltvs"]
        for row in run_sql(data_dir, SORTED_LTVS_SQL).to_pylist()
    }
    estimates = collect_sorted_tuples(queries.approx_ltv_percentiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (a, p) for a in sorted(ltvs) for p in (50, 90, 99)
    ]
    for area, percentile, n_clients, estimate in estimates:
        min_rank = bisect_left(ltvs[area], estimate) + 1
        max_rank = bisect_right(ltvs[area], estimate)
        tolerance = 0.002 * n_clients + 1
        assert n_clients == len(ltvs[area]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= percentile / 100 * n_clients <= max_rank + tolerance
        )
