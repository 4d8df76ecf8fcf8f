"""Tests for matching orders to booking clients without shuffling a hash of every phone variant.

All phone numbers, orders and bookings are synthetic test data.
"""

import random
from hashlib import md5

import pytest

from tests.rows import approx_rows, make_visit
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples, write_tables
from tests.traffic import measure_shuffle_bytes
from vergence.customers import queries
from vergence.definitions import build_reference_sql

N_ORDERS = 4_000
HASH_LENGTH = 32


def client(typed):
    return md5(typed.encode()).hexdigest()


def order(order_number, phone, revenue="100", order_year="2024", **extra_fields):
    base_fields = {"revenue": revenue, "order_year": order_year}
    return {"order_number": order_number, "phone": phone, **base_fields, **extra_fields}


@pytest.fixture(scope="module")
def regulars_dir(spark, tmp_path_factory):
    """Write data for repeat buyers who order in both years; every fourth buyer has a booking."""
    numbers = random.Random(0).sample(range(10**8, 10**9), N_ORDERS // 2)
    purchases = [
        (f"48{number}", year) for year in ("2024", "2025") for number in numbers
    ]
    return write_tables(
        tmp_path_factory.mktemp("regulars"),
        phone_orders=[
            order(f"SO{n}", p, order_year=y) for n, (p, y) in enumerate(purchases)
        ],
        visits=[make_visit(client_id=client(str(number))) for number in numbers[::4]],
    )


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    booking_phones = [
        "48111111111",
        "111111111",
        "+48111111111",
        "+48222222222",
        "brak",
        "",
        "+48",
    ]
    client_ids = [*map(client, booking_phones), client("48333333333").upper(), "", None]
    orders = [
        *[order("repeated", "48111111111")] * 2,
        order("two spellings", "222222222", "200", "2025"),
        order("two spellings", "111111111", "#N/D", "2023"),
        order("two clients", "111111111", "300", None),
        order("two clients", "brak", None),
        order("with plus", "48222222222", "300", "24"),
        order("upper case", "48333333333", "50"),
        order("abroad", "48111111111", sale_team="eCommerce CZ"),
        *[order("no phone", missing) for missing in ("", None)],
        *[order(missing, "brak", "200") for missing in ("", None)],
    ]
    visits = [make_visit(client_id=client_id) for client_id in client_ids] * 2
    return write_tables(
        tmp_path_factory.mktemp("odd"), phone_orders=orders, visits=visits
    )


@pytest.mark.parametrize(
    "query", [queries.exam_aov_uplift, queries.phone_identity_match]
)
def test_matching_shuffles_less_than_three_hashes_per_order(
    spark, regulars_dir, no_auto_broadcast, query
):
    expected = run_sql(regulars_dir, build_reference_sql(query))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: assert_same_rows(query(spark, regulars_dir), expected)
    )
    assert shuffle_bytes < 3 * HASH_LENGTH * N_ORDERS


def test_order_is_counted_once_when_multiple_phone_variants_match(
    spark, odd_dir, no_auto_broadcast
):
    assert collect_sorted_tuples(
        queries.exam_aov_uplift(spark, odd_dir)
    ) == approx_rows(
        ("2024", 4, 1, 150.0, 50.0, 2.0),
        ("2025", 1, 0, 200.0, None, None),
        ("ALL", 7, 1, 200.0, 50.0, 3.0),
    )


def test_matching_prefers_lowest_variant_then_lowest_client_id(
    spark, odd_dir, no_auto_broadcast
):
    assert collect_sorted_tuples(queries.phone_identity_match(spark, odd_dir)) == [
        ("repeated", client("48111111111"), 1),
        ("two clients", min(client("111111111"), client("brak")), 1),
        ("two spellings", client("111111111"), 1),
        ("with plus", client("+48222222222"), 3),
    ]


def test_booking_phones_are_not_broadcast(spark, regulars_dir, capsys):
    queries.phone_identity_match(spark, regulars_dir).explain()
    assert "SortMergeJoin [phone" in capsys.readouterr().out
