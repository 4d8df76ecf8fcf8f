"""Display headers for exported tables."""

from pyspark.sql import DataFrame

# Dashboard column names mapped to their Polish display headers.
POLISH_HEADERS = {
    "area": "Miasto",
    "level": "Poziom",
    "scope": "Zakres",
    "pos_code": "Salon",
    "zip_prefix": "Okręg pocztowy",
    "city": "Miejscowość",
    "lat": "Szerokość geograficzna",
    "lng": "Długość geograficzna",
    "grain": "Okres",
    "period_start": "Początek okresu",
    "year": "Rok",
    "quarter": "Kwartał",
    "month": "Miesiąc",
    "customer_type": "Typ klienta",
    "age_group": "Grupa wiekowa",
    "customers": "Klienci",
    "returning_customers": "Powracający klienci",
    "new_pct": "Procent nowych",
    "top_rank": "Miejsce",
    "whitespace": "Bez reklamy",
    "bookings": "Zapisy",
    "booking_share": "Udział w zapisach",
    "bookings_per_m2": "Zapisy na m²",
    "done": "Wykonane badania",
    "done_rate": "Udział wykonanych",
    "planned": "Zaplanowane badania",
    "capacity": "Pojemność",
    "fill_rate": "Obłożenie",
    "band": "Ocena",
    "product_name": "Model",
    "model_rank": "Miejsce modelu",
    "attribute": "Cecha",
    "value": "Wartość",
    "label": "Nazwa handlowa",
    "units": "Ilość",
    "lines": "Pozycje",
    "orders": "Zamówienia",
    "premium_lines": "Pozycje premium",
    "standard_lines": "Pozycje standardowe",
    "share": "Udział",
    "pct": "Procent",
    "unit_share": "Udział w ilości",
    "premium_share": "Udział premium",
    "revenue": "Przychód",
    "glasses_revenue": "Przychód z okularów",
    "revenue_share": "Udział w przychodzie",
    "revenue_yoy": "Przychód rok do roku",
    "revenue_per_m2": "Przychód na m²",
    "aov": "Średni koszyk",
    "avg_price": "Średnia cena",
    "premium_price": "Cena premium",
    "standard_price": "Cena standardowa",
    "spend": "Wydatki",
    "total_spend": "Wydatki łącznie",
    "social_spend": "Wydatki w społecznościach",
    "search_spend": "Wydatki w wyszukiwarce",
    "social_impressions": "Wyświetlenia w społecznościach",
    "search_impressions": "Wyświetlenia w wyszukiwarce",
    "social_clicks": "Kliknięcia w społecznościach",
    "search_clicks": "Kliknięcia w wyszukiwarce",
    "search_conversions": "Konwersje w wyszukiwarce",
    "cpa": "Koszt zapisu",
    "brand_clicks": "Kliknięcia marki",
    "mom": "Zmiana miesięczna",
    "brand_gap": "Luka marki",
}


def get_headers(df: DataFrame) -> dict[str, str]:
    """Map each column of ``df`` to its display header, preserving column order."""
    return {name: POLISH_HEADERS[name] for name in df.columns}
