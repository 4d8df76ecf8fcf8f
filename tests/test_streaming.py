"""Tests that streaming results are independent of batching, input order and restarts."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import create_source_table, frame, collect_sorted_tuples
from vergence.storage.batched import BatchedTable
from vergence.storage.warehouse import Warehouse
from vergence.streaming import queries, tables
from vergence.streaming.runner import (
    STATE_SETTINGS,
    process_available_data,
    read_stream,
)


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return str(input_dir)


def write_input_batch(input_dir, source, *rows):
    file_index = len(list(Path(input_dir).iterdir()))
    pq.write_table(
        create_source_table(source, rows), f"{input_dir}/{file_index}.parquet"
    )


@pytest.mark.parametrize(
    ("source", "define"),
    [
        ("visits", tables.booking_states),
        ("visits", tables.rebooking_watch),
        ("visits", tables.booking_velocity),
        ("order_lines", tables.daily_sales),
    ],
)
def test_stream_with_restarts_matches_batch_result(
    spark, warehouse, inbox, monkeypatch, source, define
):
    rows = generate_edge_case_tables(seed=2)[source]
    batch_definition = define(frame(spark, source, rows))
    batch_table = batch_definition.stored_in(Warehouse(spark))
    batch_table.apply(batch_definition.changes, 0)

    def run_stream():
        return process_available_data(
            define(read_stream(spark, source, inbox, 1)), warehouse
        )

    def fail_after_write(table, changes, batch_id, original_apply=BatchedTable.apply):
        original_apply(table, changes, batch_id)
        raise RuntimeError("stopped before the checkpoint")

    random.Random(0).shuffle(rows)
    write_input_batch(inbox, source, *rows[:200])
    run_stream()
    write_input_batch(inbox, source, *rows[200:400])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchedTable, "apply", fail_after_write)
        run_stream()
    write_input_batch(inbox, source, *rows[400:])
    assert (
        collect_sorted_tuples(run_stream())
        == collect_sorted_tuples(batch_table.read())
        != []
    )
    assert any(Path(warehouse.root).glob("*/checkpoint/state/**/*.changelog"))
    assert not any(spark.conf.get(setting, None) for setting in STATE_SETTINGS)


def test_stale_update_does_not_overwrite_newer_state(spark, inbox):
    updated_at_noon = {"updated_at": "2026-01-01 12:00:00"}
    write_input_batch(
        inbox,
        "visits",
        {"event_id": 1, "status_post": "absent", **updated_at_noon},
        {"event_id": 2},
    )
    write_input_batch(
        inbox,
        "visits",
        {"event_id": 1, "status_post": "planned", **updated_at_noon},
        {"event_id": 1, "status_post": "done", "updated_at": "2026-01-01 11:00:00"},
        {"event_id": 2, "status_post": "planned", **updated_at_noon},
        {"event_id": 3, "slot_type": "empty"},
    )
    states = queries.stream_booking_upsert(spark, inbox, files_per_batch=1)
    assert collect_sorted_tuples(states, "event_id", "status_post") == [
        (1, "absent"),
        (2, "planned"),
    ]


def test_rebooking_removes_client_from_watchlist(spark, inbox, warehouse):
    def make_booking(event_id, status, **overrides):
        registered_at = f"2026-01-0{event_id} 10:00:00"
        base_fields = {
            "client_id": "a",
            "event_id": event_id,
            "registration_datetime": registered_at,
        }
        return {**base_fields, "status_post": status, **overrides}

    canceled = make_booking(2, "canceled", cancellation_datetime="2026-01-03 09:00:00")
    write_input_batch(
        inbox, "visits", make_booking(1, "done"), canceled, make_booking(2, "planned")
    )
    watchlist = collect_sorted_tuples(
        queries.stream_rebooking_watch(spark, inbox, warehouse.root)
    )
    assert watchlist == [("a", 2, datetime(2026, 1, 2, 10), datetime(2026, 1, 3, 9))]
    write_input_batch(inbox, "visits", make_booking(3, "planned"), canceled)
    assert queries.stream_rebooking_watch(spark, inbox, warehouse.root).isEmpty()


def test_duplicate_registration_counts_once_per_sliding_window(
    spark, awkward_dir, inbox
):
    booking = {"event_id": 1, "pos": "A1", "registration_date": "2024-02-27"}
    for status in ("planned", "done"):
        write_input_batch(
            inbox,
            "visits",
            {**booking, "status_post": status},
            {**booking, "pos": "WEB"},
        )
    counts = queries.stream_booking_velocity(
        spark, awkward_dir, inbox, files_per_batch=1
    )
    days = [date(2024, 2, 27) + timedelta(days=offset) for offset in range(7)]
    assert collect_sorted_tuples(counts) == [("A1", day, "Północ", 1) for day in days]


def test_order_spanning_batches_counts_once(spark, awkward_dir, inbox):
    line = {"sale_team": "A1", "order_date": "2022-05-05"}
    priced_line = {
        **line,
        "order_number": "SO1",
        "product_price_gross_in_pln": "5",
        "is_glasses": 1,
    }
    write_input_batch(inbox, "order_lines", priced_line, line)
    write_input_batch(inbox, "order_lines", priced_line)
    daily_sales = queries.stream_daily_sales(
        spark, awkward_dir, inbox, files_per_batch=1
    )
    assert collect_sorted_tuples(daily_sales) == [
        ("A1", date(2022, 5, 5), "Północ", 3, 10, 1, 2)
    ]


@pytest.mark.parametrize(
    "job", [queries.stream_booking_upsert, queries.stream_rebooking_watch]
)
def test_first_run_without_input_returns_empty_table(spark, warehouse, inbox, job):
    before = job(spark, inbox, warehouse.root)
    assert before.isEmpty()
    write_input_batch(
        inbox, "visits", *generate_edge_case_tables(seed=2)["visits"][:50]
    )
    after = job(spark, inbox, warehouse.root)
    assert before.dtypes == after.dtypes and not after.isEmpty()
