"""The dashboard's filters, applied to the source tables so that every report honours them."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.model.periods import Period, month_end, month_start
from vergence.model.profiles import with_customer_type
from vergence.operators.joins import join_dimension
from vergence.sources.tables import Tables

MONTH_FILTERS = ("first_month", "last_month")

# Advertising is bought per market, so spend cannot be attributed to a salon or customer type.
UNSUPPORTED_SPEND_FILTERS = ("salon", "customer_type")

# Salon and client key columns for each source table.
_SALON_COLUMNS = {
    "visits": "pos",
    "order_lines": "sale_team",
    "footfall": "team_name",
    "reviews": "pos",
}
_CLIENT_COLUMNS = {"visits": "client_id", "order_lines": "client_unique_id"}


class UnsupportedFilterError(ValueError):
    """Raised when a report is requested with a filter that would make its figures misleading."""


@dataclass(frozen=True)
class Selection:
    """Dashboard filter values. ``salon`` overrides ``area``; None disables a filter."""

    area: str | None = None
    salon: str | None = None
    customer_type: str | None = None
    first_month: date | None = None
    last_month: date | None = None

    def period(self, default: Period) -> Period:
        """Return the selected month range, falling back to ``default`` for unset bounds."""
        first = month_start(self.first_month) if self.first_month else default.first
        return Period(
            first, month_end(self.last_month) if self.last_month else default.last
        )

    def has_salon(self) -> Column:
        """True for the selected rows of the salon table."""
        if self.salon:
            return F.col("pos_code") == self.salon
        return F.col("area") == self.area if self.area else F.lit(True)

    def levels(self) -> list[str]:
        """Return the reporting levels fully covered by the selected location, highest first."""
        return ["network", "area", "salon"][
            2 if self.salon else 1 if self.area else 0 :
        ]

    def covered(self, report: DataFrame) -> DataFrame:
        """Drop report rows whose ``level`` would show only a partial total for this selection."""
        return report.where(F.col("level").isin(self.levels()))

    def of_type(self, report: DataFrame) -> DataFrame:
        """Filter a report to the selected ``customer_type``, if any."""
        is_selected = F.col("customer_type") == self.customer_type
        return report.where(is_selected) if self.customer_type else report

    def place(self) -> "Selection":
        """Return a copy with only the location filters (``area`` and ``salon``)."""
        return Selection(self.area, self.salon)

    def everywhere(self) -> "Selection":
        """Return a copy with the location filters cleared."""
        return replace(self, area=None, salon=None)

    def refuse(self, *filters: str) -> None:
        """Raise ``UnsupportedFilterError`` if any of the named filters is set."""
        if active_filters := [name for name in filters if getattr(self, name)]:
            raise UnsupportedFilterError(
                f"These figures cannot be split by {', '.join(active_filters)}"
            )

    def of(self, tables: Tables) -> Tables:
        """Filter ``tables`` by location and customer type. Tables with neither key are unchanged.

        Loading ``ad_reports`` raises an error under a filter that would compare total ad spend
        with a subset of the bookings.
        """
        salons = tables.salons.where(self.has_salon())

        def load_filtered_table(name: str) -> DataFrame:
            if name == "ad_reports":
                self.refuse(*UNSUPPORTED_SPEND_FILTERS)
            df = salons if name == "salons" else getattr(tables, name)
            if (self.salon or self.area) and name in _SALON_COLUMNS:
                df = _filter_by_salon(df, _SALON_COLUMNS[name], salons)
            if self.customer_type and name in _CLIENT_COLUMNS:
                profiles = tables.customer_profiles
                df = _filter_by_customer_type(
                    df, _CLIENT_COLUMNS[name], profiles, self.customer_type
                )
            return df

        return Tables(load_filtered_table)


NO_FILTERS = Selection()


def _filter_by_salon(df: DataFrame, salon_col: str, salons: DataFrame) -> DataFrame:
    salon_codes = salons.select(F.col("pos_code").alias(salon_col))
    return join_dimension(df, salon_codes, salon_col, "left_semi").select(*df.columns)


def _filter_by_customer_type(
    df: DataFrame, client_col: str, profiles: DataFrame, customer_type: str
) -> DataFrame:
    enriched_df = with_customer_type(
        df.withColumn("client_id", F.col(client_col)), profiles
    )
    return enriched_df.where(F.col("customer_type") == customer_type).select(
        *df.columns
    )
