"""Generate small source tables from edge-case values.

All names, phone numbers and texts are synthetic. Values are sampled from short lists, so ties,
duplicates and sums that cancel out are common. The data is skewed: one client accounts for about a
third of the rows.
"""

import hashlib
import random
from collections.abc import Callable
from datetime import date, timedelta

NAN = float("nan")

PHONES = [
    "48500000001",
    "48884123456",
    "500000002",
    "+48500000003",
    "500 000 004",
    "4850",
    "brak",
]
CLIENTS = [
    hashlib.md5(phone.encode()).hexdigest()
    for phone in ["48500000001", "884123456", "+48884123456", "+48500000002", "brak"]
] + [f"client-{number}" for number in range(40)]
CODES = [
    "A1",
    "A1",
    "A2",
    "A3",
    "B1",
    "B2",
    "B3",
    "C1",
    "C2",
    "PRA",
    "eCZ",
    "WEB",
    "a1",
    "",
    None,
]
PRODUCT_MODELS = [
    "Łoś",
    "Żbik",
    "Zebra",
    " Ryś ",
    'Sowa "Retro", mat',
    "Dwa\nwiersze",
    "😀",
    "ﬁ",
    "",
    None,
]
CITIES = [
    "Łąki",
    "łąki ",
    "LAKI",
    "Żory",
    "Górki",
    "Wieś",
    " wieś",
    "Osada",
    " ",
    "",
    None,
]

# Dates on either side of reporting period boundaries.
BOUNDARY_DATES = """
    2019-12-31 2020-01-01 2022-12-31 2023-01-01 2023-09-15 2024-02-29 2024-03-31 2024-04-01
    2024-09-30 2025-03-30 2025-03-31 2025-04-01 2025-04-11 2025-04-12 2025-08-01 2025-09-01
    2025-10-31 2026-01-11 2026-01-12 2026-03-29 2026-03-30 2026-03-31 2026-04-01 2026-04-05
    2026-04-06 2026-04-12 2026-04-13 2026-04-19 2026-05-10 2026-05-11 2026-12-31 2027-01-01
""".split()
INVALID_DATES = [
    None,
    "",
    "n/a",
    "2025-02-30",
    "2025-2-3",
    "2025",
    " 2025-05-05",
    "2025-05-05\n",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-02-30 10:00:00",
    "2025-05-05",
    "2025-05-05 24:00:00",
]

SALON_COLUMNS = (
    "pos_code city area opened_date closed_date relocated_from m2_sala lat lng".split()
)
SALONS = [
    ("A1", "Łąki", "Północ", "2015-01-01", None, None, 50.0, 54.00, 18.00),
    ("A2", "Żory", "Północ", "2023-03-31", None, None, 0.0, 54.10, 18.10),
    ("A3", "Łąki", "Północ", "2026-02-28", "2026-04-20", None, None, None, 18.00),
    ("B1", "Górki", "Południe", "2019-05-05", "2025-09-01", None, 30.5, 50.00, 20.00),
    ("B2", "Górki", "Południe", "2025-10-15", None, "B1", 41.0, 50.01, 20.30),
    ("B3", "Górki", "Południe", "2026-03-01", None, None, 20.0, 50.17, 20.00),
    ("C1", "Cisza", "Polnoc", "2023-01-01", "2024-07-15", None, 25.0, 52.00, 21.00),
    ("C2", "Cisza", "Polnoc", "2024-05-10", "2024-05-10", None, 25.0, 52.00, 21.00),
    ("D1", "Pustka", "Bez ruchu", "2027-06-01", None, None, 10.0, 51.00, 17.00),
]
PLACE_COLUMNS = "place_code kind parent_code area lat lng ad_targeted".split()
PLACES = [
    ("80", "zip_prefix", None, None, 54.02, 18.02, True),
    ("81", "zip_prefix", None, None, 54.17, 18.00, None),
    ("30", "zip_prefix", None, None, 50.00, 20.13, False),
    ("31", "zip_prefix", None, None, None, 20.00, True),
    ("North", "social_region", None, "Północ", None, None, None),
    ("geo/1", "search_region", None, "Południe", None, None, None),
    ("geo/2", "search_region", None, None, None, None, None),
    ("geo/3", "search_region", None, "Bez salonu", None, None, None),
    ("Województwo łąkowe", "sheet_region", None, "Północ", None, None, None),
    ("Powiat Żorski", "county", "Województwo łąkowe", "Północ", None, None, None),
    ("Powiat Łącki", "county", "Województwo łąkowe", "Północ", None, None, None),
]
SALON_LABELS = [
    "Badanie Łąki",
    "Górki",
    "Badanie Praga",
    "Praga",
    "Badanie Badanie Praga",
    None,
]
LENS_TITLES = ["2023", "2023.1", "2023.10", "2023.12", "2023.01", "Total"]
TEAM_LABELS = [
    "POS A",
    "POS B",
    "POS C",
    "POS Praga CZ",
    "eCommerce CZ",
    "Sklep",
    "",
    None,
]
AMOUNTS = [
    "100",
    "100.5",
    "0",
    "0.00",
    "-20.25",
    "1.234",
    "1e3",
    "#N/D",
    "-",
    " 7",
    "",
    None,
]


class _RandomDataGenerator(random.Random):
    def rows(self, count: int, **columns: list | Callable) -> list[dict]:
        """Generate ``count`` rows from value lists or callables, then duplicate the first 10%."""
        rows = [
            {name: self.value(spec) for name, spec in columns.items()}
            for _ in range(count)
        ]
        return rows + rows[: count // 10]

    def value(self, spec: list | Callable) -> object:
        return spec() if callable(spec) else self.choice(spec)

    def day(self) -> str:
        if self.random() < 0.5:
            return self.choice(BOUNDARY_DATES)
        return str(date(2022, 9, 1) + timedelta(days=self.randrange(1350)))

    def time(self) -> str:
        return f"{self.day()} {self.choice(['00:00:00', '02:30:00', '23:59:59'])}"

    def or_junk(self, generate: Callable, invalid_values: list) -> Callable:
        return lambda: (
            self.choice(invalid_values) if self.random() < 0.12 else generate()
        )

    def client(self) -> str | None:
        return (
            CLIENTS[0]
            if self.random() < 0.33
            else self.choice([*CLIENTS, "", None, None])
        )


def _generate_visits(rng: _RandomDataGenerator) -> list[dict]:
    return rng.rows(
        700,
        event_id=[*range(400), *[None] * 20],
        registration_date=rng.or_junk(rng.day, INVALID_DATES),
        registration_datetime=rng.or_junk(rng.time, INVALID_TIMESTAMPS),
        exam_datetime=rng.or_junk(rng.time, INVALID_TIMESTAMPS),
        cancellation_datetime=rng.or_junk(rng.time, INVALID_TIMESTAMPS),
        source=[
            "website",
            "showroom",
            "helpline",
            "docplanner",
            "Website",
            "unknown",
            "",
            None,
        ],
        status_post=[
            "done",
            "done",
            "canceled",
            "canceled",
            "absent",
            "planned",
            "Done",
            None,
        ],
        pos=CODES,
        client_id=lambda: (client := rng.client())
        and client.replace("client-3", "guest-3"),
        client_name=["Zmyślona Osoba", None],
        slot_type=[None, None, None, None, "", "", "empty", "blocked", " "],
        updated_at=["2026-01-01 10:00:00", "2026-03-29 02:30:00", None],
    )


def _generate_order_lines(rng: _RandomDataGenerator) -> list[dict]:
    return rng.rows(
        900,
        order_date=rng.or_junk(rng.day, [None]),
        order_datetime=["2025-03-30 02:30:00", "2025-10-26 02:30:00.123456", None],
        order_number=[
            *(f"SO{number}" for number in range(150)),
            *["SO0"] * 40,
            "",
            "",
            None,
            None,
        ],
        client_unique_id=rng.client,
        product_name=PRODUCT_MODELS,
        product_price_gross_in_pln=[
            "100.00",
            "-100.00",
            "0.00",
            "0.01",
            "333.33",
            "50.25",
            None,
        ],
        product_qty=[1.0, 2.0, NAN, None],
        is_glasses=[1, 1, 1, 1, 0, 2, None],
        sku=["FRM-1", "LNS-1", "COT-1", "ACC-1", "frm-1", "FR", "", None],
        product_category=["Zerówki", "Zerowki", "Korekcja", "Progresywne", None],
        product_offer=["Blue Block", "Relax", "Classic", "Sun", "Low", None],
        product_coat=["Clear", "Tint", "Classic", "", None],
        product_construction=["Asfera", "Sfera", "Sfera", "asfera", None],
        product_power=["Zero", "Low", "Medium", "High", None],
        product_index=["1.5", "1.50", "1.6", "1.67", "1.74", None],
        sale_team=CODES,
        updated_at=[
            "2026-02-28 23:59:59",
            "2026-02-01 00:00:00",
            "2026-03-01 00:00:00",
            None,
        ],
    )


def _generate_profiles(rng: _RandomDataGenerator) -> list[dict]:
    return rng.rows(
        600,
        unique_id=[*CLIENTS[:35], *[""] * 150, *[None] * 150],
        age=[9, 10, 18, 24.5, 25, 25.5, 30, 44.5, 45, 55, 55.5, 80, 126, NAN, None],
        sex=["female", "female", "female", "male", "male", "other", None],
        zip=[
            "80-001",
            "80-002",
            "81-001",
            "81",
            "30-001",
            "30-002",
            "31-001",
            "0",
            "",
            None,
        ],
        city=[*CITIES, *["Łąki", "Wieś"] * 5],
        customer_type=["NOWY", "NOWY", "NOWY", "STARY", "nowy", "VIP", None],
        consent_marketing_email=[True, False, None],
        consent_marketing_sms=[True, True, True, False, None],
        orders_amount=["0.00", "-5.00", "100.00", "33.33", None],
        orders_frequency=[0.0, 0.9, 1.0, -0.5, float("inf"), NAN, None],
        orders_cv=[0.5, NAN, None],
    )


def _generate_sheet_rows(rng: _RandomDataGenerator) -> list[dict]:
    labels = [*TEAM_LABELS, "POS A", "Total", "Zastosowane filtry:\nżadne"]
    polish_numbers = [
        "1\u00a0411,89",
        "2 000",
        "0,5",
        "0",
        "-3,00",
        "1,234",
        "1.5",
        "--",
        "",
        None,
    ]
    sheet_specs = {
        "bookings": {
            "registration_date": rng.or_junk(rng.day, INVALID_DATES),
            "exam_datetime": rng.or_junk(rng.time, INVALID_TIMESTAMPS),
            "pos": SALON_LABELS,
            "source": ["website", "", None],
            "status_post": ["done", "canceled", None],
            "client_id": rng.client,
            "client_name": ["Zmyślona Osoba"],
        },
        "basket": dict.fromkeys(["2022", "2023", "2025", "25", "Total"], AMOUNTS),
        "lens": dict.fromkeys(LENS_TITLES, AMOUNTS),
        "ad_geo": {
            "Region": [place[0] for place in PLACES[-3:]] + ['Kraina "X"\tY', "", None],
            "Miesiąc": [
                "2024-01",
                "2024-02",
                "2024-03",
                "2024-13",
                "2024-1",
                "2024-01-01",
                None,
            ],
            "Konwersje": polish_numbers,
            "Koszt": polish_numbers,
        },
    }
    rows = []
    for sheet, columns in sheet_specs.items():
        for file_no in range(5):
            header = list(columns)
            if sheet != "ad_geo":
                header = rng.sample(header, len(header) - 1) + header[:1]
            if sheet in ("basket", "lens"):
                header = ["Salon", *header]
            specs = {
                str(i): columns.get(title, labels) for i, title in enumerate(header)
            }
            lengths = [0, 2, *[len(header)] * 8]
            body = [
                list(row.values())[: rng.choice(lengths)]
                for row in rng.rows(20, **specs)
            ]
            rows += [
                {
                    "file_name": f"{sheet} {file_no}",
                    "sheet": sheet,
                    "row_no": i,
                    "cells": cells,
                }
                for i, cells in enumerate([header, *body])
            ]
    return rows


def _generate_marketing_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    queries = [
        "acme",
        "ACME Łąki",
        "acme laki zory",
        "górki acme łąki",
        "optyk GÓRKI",
        " Optyk ",
    ]
    return {
        "ad_reports": rng.rows(
            500,
            platform=["social", "social", "search", "search", "video"],
            report=[
                "campaign",
                "campaign",
                "region",
                "region",
                "region_90d",
                "audience_90d",
            ],
            report_date=rng.day,
            campaign_id=[1, 2],
            region_code=[
                "North",
                "North",
                "geo/1",
                "geo/1",
                "geo/2",
                "geo/3",
                "nowhere",
                None,
            ],
            age_band=["18-24", "65+", "Unknown", None],
            sex=["female", "male", "unknown", None],
            spend=["10.00", "0.01", "-10.00", "0.00", "77.77", None, None],
            cost_micros=[5_000, 15_000, 1_234_567, 0, None],
            impressions=[0, 10, 1_000, None],
            clicks=[0, 3, None],
            conversions=[0.0, 1.5, None],
        ),
        "search_queries": rng.rows(
            200,
            search_date=rng.day,
            search_query=[
                *queries,
                "ACMĘ żory",
                "optyk",
                "żółć",
                "zolc",
                " ",
                "",
                None,
            ],
            clicks=[0, 1, 5],
            impressions=[0, 10, 25],
            avg_position=[1.0, 7.5, NAN, None],
        ),
        "site_traffic": rng.rows(
            150,
            traffic_date=rng.day,
            city=[*CITIES, "(not set)"],
            channel=["organic", "social", "search", "direct", None],
            sessions=[0, 1, 40],
        ),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve source tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    salons = [dict(zip(SALON_COLUMNS, salon)) for salon in SALONS]
    for salon in salons:
        code = salon["pos_code"]
        salon.update(
            salon_name=code, location_type="ulica" if "2" in code else "galeria"
        )
        salon.update(booking_label=salon["city"], team_label=f"POS {code[0]}")
    return {
        "salons": salons,
        "places": [dict(zip(PLACE_COLUMNS, place)) for place in PLACES],
        "visits": _generate_visits(rng),
        "order_lines": _generate_order_lines(rng),
        "customer_profiles": _generate_profiles(rng),
        "sheet_rows": _generate_sheet_rows(rng),
        **_generate_marketing_tables(rng),
        "footfall": rng.rows(
            300,
            team_name=CODES,
            visit_date=rng.or_junk(rng.day, [None]),
            entries=[0, 1, 2, 999, None],
            passing=[0, 50, None],
        ),
        "phone_orders": rng.rows(
            300,
            order_number=[*(f"SO{number}" for number in range(100)), "", None],
            phone=[*PHONES, "", None],
            sale_team=TEAM_LABELS,
            revenue=AMOUNTS,
            zip=["80-001", "", None],
            is_returning=["Tak", "Nie", "tak", "", None],
            city=[*CITIES, 'Nowa "Wieś",\nkolonia', "C:\\"],
            order_year=["2023", "2024", "2025", "2025", "rok", "", None],
            order_month=[
                "luty",
                "PAŹDZIERNIK ",
                " Styczeń",
                "pazdziernik",
                "???",
                None,
            ],
            order_day=["1", "07", "29", "31", "0", "", None],
            sex=["female", "", None],
        ),
        "reviews": rng.rows(
            200,
            pos=["A1", "B1", "PRA"],
            stars=[0, 1, 1, 2, 3, 5, 6, None],
            relative_date=[
                *[
                    "godzinę temu",
                    "31 dni temu",
                    "3 tygodnie temu",
                    "Edytowano miesiąc temu",
                ],
                *[
                    "2 lata temu",
                    "0 lat temu",
                    "1000 dni temu",
                    "Rok temu",
                    "2  dni temu",
                ],
                *["", None],
            ],
            review_text=[
                *[
                    "OBSŁUGA i cena",
                    "obsluga",
                    'Wada szkła,\n"ocena" 😀',
                    "reklamacja badania",
                ],
                *["bla " * 2_000 + "szkieł", "", None],
            ],
            collected_on=["2026-03-31", "2026-03-01", "2024-02-29"],
        ),
    }
