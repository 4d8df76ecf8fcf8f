"""Tests that table storage handles reruns, failed writes and special characters."""

import json
import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.rows import line
from tests.support import collect_sorted_tuples
from vergence import session
from vergence.plans.queries import warehouse_reconciliation
from vergence.plans.refresh import dry_run, reconcile, refresh
from vergence.storage.batched import TOMBSTONE_COLUMN, CounterTable, UpsertTable
from vergence.storage.exports import export_delimited, export_json, nest_sections

FACT_TABLES = ("order_lines", "visits", "footfall")


@pytest.fixture(params=["warehouse", "database"])
def store(request):
    return request.getfixturevalue(request.param)


def create_failing_dataframe(spark):
    error_expr = F.raise_error(F.lit("stopped halfway"))
    df = spark.range(0, 100, numPartitions=4)
    return df.select(
        F.when(F.col("id") < 90, F.col("id")).otherwise(error_expr).alias("id")
    )


def test_lists_only_versions_at_or_above_minimum(warehouse):
    versions = warehouse.versions("log")
    version_ids = [0, 8, 9, 10, 19, 20, 99, 100, 1_234_567]
    for version_id in version_ids:
        version_dir = Path(versions.path) / f"version={version_id:010d}-attempt"
        version_dir.mkdir(parents=True)
        (version_dir / "_SUCCESS").touch()
    for min_version in (0, 9, 10, 11, 99, 101, 2_000_000):
        assert list(versions.finished(min_version)) == [
            version_id for version_id in version_ids if version_id >= min_version
        ]


def test_log_retains_all_appends(spark, warehouse):
    for _ in range(2):
        assert collect_sorted_tuples(warehouse.append("log", spark.range(1))) == [(0,)]
    assert collect_sorted_tuples(warehouse.read_log("log")) == [(0,), (0,)]


@pytest.mark.parametrize("snapshot_every", [2, 100])
def test_upserts_match_dict_updates(spark, warehouse, snapshot_every):
    table = UpsertTable(warehouse, "stock", ["item"], snapshot_every)
    batches = [
        {"a": 1, None: 2},
        {"b": 3},
        {"a": None, None: 4},
        {},
        {"a": 5, "c": None},
    ]
    expected = {}
    for batch_id, batch in enumerate(batches, 8):
        changes = spark.createDataFrame(list(batch.items()), "item string, n int")
        table.apply(changes.withColumn(TOMBSTONE_COLUMN, F.isnull("n")), batch_id)
        expected |= batch
        assert dict(collect_sorted_tuples(table.read())) == {
            key: n for key, n in expected.items() if n
        }


@pytest.mark.parametrize("snapshot_every", [2, 100])
def test_counters_accumulate_across_batches(spark, warehouse, snapshot_every):
    table = CounterTable(warehouse, "sold", ["item"], snapshot_every)
    batches = [[("a", 1), ("a", 2), (None, 4)], [("b", None)], [("a", -3), (None, 1)]]
    for batch_id, batch in enumerate(batches):
        table.apply(spark.createDataFrame(batch, "item string, n bigint"), batch_id)
    assert collect_sorted_tuples(table.read()) == [(None, 5), ("a", 0), ("b", 0)]


def test_apply_is_idempotent_and_rejects_out_of_order_batches(spark, warehouse):
    table = UpsertTable(warehouse, "stock", ["id"])
    for amount in (1, 2):
        table.apply(spark.range(1).withColumn("amount", F.lit(amount)), 5)
    assert collect_sorted_tuples(table.read()) == [(0, 1)]
    with pytest.raises(ValueError, match="cannot follow"):
        table.apply(table.read(), 4)


@pytest.mark.parametrize("separator", [",", "\t"])
def test_delimited_export_preserves_special_characters(spark, warehouse, separator):
    names = [
        'a,"b"',
        " ż ",
        "\t",
        "x\ny",
        "x\r\ny",
        "\r",
        "\\",
        '\\"',
        '"',
        "#",
        "null",
        "😀",
    ]
    rows = [
        (area, name) for area in ("Łódź / Północ", "Lodz / Polnoc") for name in names
    ]
    df = spark.createDataFrame(rows, "area string, name string")
    output = warehouse.versions("section")
    headers = {"area": "Miasto", "name": "Imię"}
    export_delimited(df.limit(1), output, headers, "area", separator)
    assert collect_sorted_tuples(
        export_delimited(df, output, headers, "area", separator)
    ) == sorted(rows)

    files = list(Path(output.current()).glob("*/*.csv"))
    assert len({file.parent for file in files}) == len(files) == 2
    assert all(
        file.read_text("utf-8").startswith(f'"Miasto"{separator}"Imię"\n')
        for file in files
    )


def test_json_export_writes_valid_json_with_sorted_arrays(spark, warehouse):
    rows = [("Żory", date(2025, 2, 1), float("nan")), ("Żory", date(2025, 1, 1), 1.5)]
    series = spark.createDataFrame(rows, "area string, month date, rate double")
    output = warehouse.versions("documents")
    export_json(
        nest_sections({"series": series, "none": series.limit(0)}, ["area"]),
        output,
        per="area",
    )

    [file] = Path(output.current()).glob("*/*.json")
    assert "Żory" in file.read_text("utf-8")
    assert json.loads(file.read_bytes()) == {
        "area": "Żory",
        "series": [
            {"month": "2025-01-01", "rate": 1.5},
            {"month": "2025-02-01", "rate": None},
        ],
        "none": [],
    }


def test_run_dir_is_under_configured_checkpoint_dir(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set(session.CHECKPOINT_SETTING, str(tmp_path))
    assert Path(session.new_run_dir(new_session)).parent == tmp_path


def test_cluster_without_shared_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(spark)
