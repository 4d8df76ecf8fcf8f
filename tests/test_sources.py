"""Tests for reading exports in the exact format their source tools write. All data is synthetic."""

import json
import logging
from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_sorted_tuples
from vergence.reviews.queries import reviews_monthly
from vergence.sources import queries
from vergence.sources.orders_export import read_orders_export
from vergence.sources.review_feed import read_review_feed
from vergence.sources.sheets import read_sheet_files


@pytest.fixture
def files(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    return export_dir


def save(path, *lines, encoding="utf-8"):
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode(encoding))


def test_parses_orders_export_and_logs_invalid_value_counts(
    spark, awkward_dir, files, caplog
):
    save(
        files / "orders.csv",
        "Numer,Telefon,Zespół,Kwota,Kod,Powraca,Miasto,Rok,Miesiąc,Dzień,Płeć",
        'SO1,48500000001,POS B,-12.5,30-001,Tak,"Nowa ""Wieś"", gm.",2024, LUTY ,29,female',
        "SO2,brak,Sklep,#N/D,,Może,,2023,luty,29,",
        "SO3,48500000001,POS Praga CZ,5,,Nie,,2023,maj,1,",
        "SO4",
    )
    with caplog.at_level(logging.INFO, "vergence"):
        orders = queries.orders_file_load(spark, awkward_dir, str(files))
    parsed_fields = (
        date(2024, 2, 29),
        Decimal("-12.50"),
        True,
        "30-001",
        'Nowa "Wieś", gm.',
        "female",
    )
    unparsed_rows = [(order_number, *[None] * 8) for order_number in ("SO2", "SO4")]
    assert collect_sorted_tuples(orders) == [
        ("SO1", "B1", "Południe", *parsed_fields),
        *unparsed_rows,
    ]
    assert (
        "Loaded 3 orders: 2 unreadable dates, 2 unreadable amounts" in caplog.messages
    )


def test_county_rows_are_used_only_when_file_has_no_region_row(
    spark, awkward_dir, files
):
    header = "Region\tMiesiąc\tKonwersje\tKoszt\tKoszt konwersji"
    save(
        files / "first.csv",
        header,
        "Województwo łąkowe\t2024-01\t2,00\t1\u00a0000,50\t1",
        "Powiat Żorski\t2024-01\t1,00\t400,00\t1",
        "Powiat Żorski\t2024-02\t--\t7,00\t1",
        "Łącznie\t\t3,00\t1\u00a0407,50\t1",
        encoding="utf-16",
    )
    save(
        files / "second.csv",
        header,
        "Powiat Łącki\t2024-01\t2\t0,5\t1",
        encoding="utf-16",
    )
    assert collect_sorted_tuples(
        queries.ad_geo_file_load(spark, awkward_dir, str(files))
    ) == [
        ("Województwo łąkowe", date(2024, 1, 1), "Północ", 4, 1001, 250.25),
        ("Województwo łąkowe", date(2024, 2, 1), "Północ", 0, 7, None),
    ]


def test_wide_sheets_use_per_file_headers(spark, awkward_dir, files):
    save(
        files / "first.csv",
        "Salon,2023,2023.1,2023.10,Total",
        ",Ilość,Ilość,Ilość,Ilość",
        "POS A,1,-,3,4",
        "POS X,3",
        "Total,4,,3,7",
        '"Zastosowane filtry:\nżadne",9',
    )
    save(files / "second.csv", "Salon,2023.1", "POS A,0")
    lenses = queries.lens_sheet_load(spark, awkward_dir, files=str(files))
    assert collect_sorted_tuples(lenses.drop("file_name")) == [
        (1, date(2023, 2, 1), "POS A", "A1", 0, 0, None),
        (2, date(2023, 1, 1), "POS A", "A1", 1, 4, 0.25),
        (2, date(2023, 11, 1), "POS A", "A1", 3, 3, 1.0),
        (3, date(2023, 1, 1), "POS X", None, 3, 4, 0.75),
    ]


def test_sheets_of_any_width_load_every_month(spark, awkward_dir, files):
    months = [date(2000 + n // 12, n % 12 + 1, 1) for n in range(300)]
    month_headers = [
        f"{month.year}.{month.month - 1}".removesuffix(".0") for month in months
    ]
    header = ['"Salon,\nzespół"', *month_headers]
    row = ["POS A", *map(str, range(300))]
    for cells in (header, row):
        cells[128:128] = ["", ""]
    save(files / "wide.csv", ",".join(header), ",".join(row))
    save(files / "narrow.csv", "Salon,1999", "POS A,7")
    save(files / "bare.csv", "Salon")
    lenses = queries.lens_sheet_load(spark, awkward_dir, files=str(files))
    assert collect_sorted_tuples(lenses, "month", "volume") == [
        (date(1999, 1, 1), 7),
        *zip(months, range(300)),
    ]
    widths = [
        len(row.cells) for row in read_sheet_files(spark, str(files), "lens").collect()
    ]
    assert sorted(widths) == [1, 2, 2, 303, 303]


def test_large_orders_file_can_be_split_into_partitions(spark, files):
    save(
        files / "orders.csv",
        "numer,telefon",
        *(f'Z{n},"48, ""ż"" {n}"' for n in range(3_000)),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    unsplit_df, split_df = (
        read_orders_export(session, str(files), split) for split in (False, True)
    )
    assert (unsplit_df.rdd.getNumPartitions(), split_df.rdd.getNumPartitions() > 5) == (
        1,
        True,
    )
    assert (
        collect_sorted_tuples(split_df) == collect_sorted_tuples(unsplit_df)
        and split_df.count() == 3_000
    )


def test_parses_review_feed_as_json_lines_or_multiline_json(spark, empty_dir, files):
    stars_by_phrase = {
        "5 godzin temu": 5,
        "31 dni temu": 1,
        "Edytowano miesiąc temu": 4,
        "wczoraj": 0,
    }
    review = {"review_text": '"Super"\n😀', "collected_on": "2026-03-31"}
    reviews = [
        {**review, "relative_date": phrase, "stars": n}
        for phrase, n in stars_by_phrase.items()
    ]
    documents = [{"pos": "A1", "reviews": reviews}, {"pos": "B1", "reviews": []}]
    save(
        files / "feed.json",
        *(json.dumps(document, ensure_ascii=False) for document in documents),
    )
    assert collect_sorted_tuples(reviews_monthly(spark, empty_dir, str(files))) == [
        ("A1", None, 1, None, 0),
        ("A1", date(2026, 2, 1), 2, 2.5, 1),
        ("A1", date(2026, 3, 1), 1, 5.0, 0),
    ]

    save(files / "feed.json", json.dumps(documents, indent=2))
    feed = read_review_feed(spark, str(files), pretty_printed=True)
    assert collect_sorted_tuples(feed, "review_text") == [(review["review_text"],)] * 4
    with pytest.raises(Exception, match="feed.json"):
        read_review_feed(spark, str(files)).collect()
