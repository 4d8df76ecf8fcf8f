"""Load spreadsheet exports from raw rows of string cells.

Row 0 of each file is its header, and columns vary between files. Each header is parsed once and
joined to the rows of its file. An unparseable cell never fails a load.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vergence.functions.dates import (
    YEAR_PATTERN,
    truncate_to_month,
    parse_date,
    parse_timestamp,
)
from vergence.functions.numbers import MONEY_TYPE, growth, null_to_zero, safe_divide
from vergence.functions.text import (
    empty_to_null,
    null_safe_not_in,
    matches_fully,
    cast_if_matches,
)
from vergence.model import codes
from vergence.model.network import with_salon_by_label
from vergence.operators.joins import join_lookup
from vergence.session import checkpointed
from vergence.sources.delimited import READ_OPTIONS
from vergence.storage.store import TableStore

# Text added by the spreadsheet tool: the salon prefix, total row label and footer prefix.
EXAM_PREFIX = "Badanie "
TOTAL_ROW_LABEL = "Total"
FOOTER_PREFIX = "Zastosowane filtry"

BOOKING_FIELDS = (
    "registration_date",
    "exam_datetime",
    "source",
    "status_post",
    "pos",
    "client_id",
)

# Rows per block. The block number salts the join between a file's cells and their totals.
_BLOCK_ROWS = 10_000


def _estimate_max_columns(spark: SparkSession, path: str) -> int:
    """Return an upper bound on the column count of any record in the CSV files at ``path``.

    With a single-column schema, wider records land in the corrupt record column as raw text.
    """
    records = spark.read.options(**READ_OPTIONS).csv(
        path,
        "cell string, record string",
        header=False,
        columnNameOfCorruptRecord="record",
    )
    comma_count = F.regexp_count(F.coalesce("record", "cell"), F.lit(","))
    return (records.agg(F.max(comma_count)).first()[0] or 0) + 1


def _strip_trailing_cr(cell: Column) -> Column:
    """Strip trailing carriage returns and convert empty strings to null.

    If a quoted header contains a line feed, the CSV reader leaves each row's CR in its last cell.
    """
    return empty_to_null(F.rtrim(cell, F.lit("\r")))


def read_sheet_files(spark: SparkSession, path: str, sheet: str) -> DataFrame:
    """Read the CSV exports of one sheet type as raw, variable-width rows.

    Row numbering relies on each file being read sequentially. Trailing blank cells are dropped
    from each row.
    """
    column_names = [
        f"cell_{index}" for index in range(_estimate_max_columns(spark, path))
    ]
    schema = ", ".join(f"{name} string" for name in column_names)
    non_null_positions = F.transform(
        "cells", lambda cell, i: F.when(cell.isNotNull(), i + 1)
    )
    rows = checkpointed(
        spark.read.options(**READ_OPTIONS)
        .csv(path, schema, header=False)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.monotonically_increasing_id().alias("position"),
            F.transform(F.array(*column_names), _strip_trailing_cr).alias("cells"),
        )
        .withColumn(
            "cells", F.slice("cells", 1, null_to_zero(F.array_max(non_null_positions)))
        )
    )
    file_offsets = rows.groupBy("file_name").agg(F.min("position").alias("start"))
    row_no = (F.col("position") - F.col("start")).cast("int").alias("row_no")
    rows_with_offsets = join_lookup(rows, file_offsets, "file_name")
    return rows_with_offsets.select(
        "file_name", F.lit(sheet).alias("sheet"), row_no, "cells"
    )


def get_data_rows(sheet_rows: DataFrame, sheet: str) -> DataFrame:
    """Return the non-header rows from all files of the given sheet type."""
    return sheet_rows.where((F.col("sheet") == sheet) & (F.col("row_no") > 0))


def _with_layout(sheet_rows: DataFrame, sheet: str, layout: Column) -> DataFrame:
    """Evaluate ``layout`` on each file's header ``cells`` and join it to that file's data rows."""
    headers = sheet_rows.where((F.col("sheet") == sheet) & (F.col("row_no") == 0))
    layouts = headers.select("file_name", layout.alias("layout"))
    return join_lookup(get_data_rows(sheet_rows, sheet), layouts, "file_name", "left")


def conform_bookings(sheet_rows: DataFrame, salons: DataFrame) -> DataFrame:
    """Return domestic bookings with salon, parsed dates and lead time, omitting client names."""
    positions = F.struct(
        *[(F.array_position("cells", c) - 1).alias(c) for c in BOOKING_FIELDS]
    )
    cells = [
        F.get("cells", F.col("layout")[c].cast("int")).alias(c) for c in BOOKING_FIELDS
    ]
    bookings = (
        _with_layout(sheet_rows, "bookings", positions)
        .select("file_name", "row_no", *cells)
        .withColumns(
            {
                "booking_label": F.regexp_replace("pos", rf"\A{EXAM_PREFIX}", ""),
                "registration_date": parse_date("registration_date"),
                "exam_at": parse_timestamp("exam_datetime"),
            }
        )
        .where(null_safe_not_in("booking_label", codes.FOREIGN_SALON_LABELS))
    )
    return with_salon_by_label(
        bookings, salons, "booking_label", "area", "location_type"
    ).select(
        "file_name",
        "row_no",
        F.col("booking_label").alias("salon"),
        "pos_code",
        "area",
        "location_type",
        "registration_date",
        "exam_at",
        F.datediff("exam_at", "registration_date").alias("lead_time_days"),
        truncate_to_month("registration_date").alias("month"),
        F.year("registration_date").alias("year"),
        "source",
        "status_post",
        "client_id",
    )


def _extract_team_series(
    sheet_rows: DataFrame,
    sheet: str,
    period_of: Callable[[Column], Column],
    value_of: Callable[[Column], Column],
) -> DataFrame:
    """Return a wide sheet's team rows with a sorted ``series`` of (period, value) structs.

    Skips columns whose header duplicates an earlier one or cannot be parsed by ``period_of``, and
    cells that cannot be parsed by ``value_of``.
    """

    def parse_header(title: Column, index: Column) -> Column:
        is_first_occurrence = F.array_position("cells", title) == index + 1
        column_spec = F.struct(period_of(title).alias("period"), index.alias("index"))
        return F.when(is_first_occurrence & period_of(title).isNotNull(), column_spec)

    def parse_point(column_spec: Column) -> Column:
        value = value_of(F.get("cells", column_spec["index"]))
        return F.struct(column_spec["period"].alias("period"), value.alias("value"))

    label = F.get("cells", 0)
    points = F.filter(
        F.transform("layout", parse_point), lambda point: point["value"].isNotNull()
    )
    return (
        _with_layout(
            sheet_rows, sheet, F.array_compact(F.transform("cells", parse_header))
        )
        .where((label != TOTAL_ROW_LABEL) & ~label.startswith(FOOTER_PREFIX))
        .withColumns({"team_label": label, "series": F.sort_array(points)})
    )


def unpivot_baskets(sheet_rows: DataFrame, salons: DataFrame) -> DataFrame:
    """Return average order value per domestic team and year, with first-to-last-year growth."""
    teams = _extract_team_series(
        sheet_rows,
        "basket",
        period_of=lambda title: cast_if_matches(title, r"\d{4}", "int"),
        value_of=lambda cell: cast_if_matches(cell, r"\d+(?:\.\d{1,2})?", MONEY_TYPE),
    ).where(null_safe_not_in("team_label", codes.FOREIGN_TEAM_LABELS))
    first_aov, last_aov = (
        F.try_element_at("series", F.lit(index))["value"] for index in (1, -1)
    )
    return (
        with_salon_by_label(teams, salons, "team_label")
        .withColumn("growth", F.when(F.size("series") > 1, growth(last_aov, first_aov)))
        .select("*", F.inline("series").alias("year", "aov"))
        .select(
            "file_name", "row_no", "year", "team_label", "pos_code", "aov", "growth"
        )
    )


def _parse_lens_month(title: Column) -> Column:
    """Parse a lens sheet column header into the first day of its month.

    ``2023`` is January and ``2023.N`` is N months later, so ``2023.10`` differs from ``2023.1``.
    """
    parts = F.split(title, r"\.").cast("array<int>")
    month = F.make_date(parts[0], F.coalesce(F.get(parts, 1), F.lit(0)) + 1, F.lit(1))
    return F.when(matches_fully(title, rf"{YEAR_PATTERN}(?:\.(?:[1-9]|1[01]))?"), month)


def unpivot_lenses(sheet_rows: DataFrame, salons: DataFrame) -> DataFrame:
    """Return lenses sold per team and month, with the file's monthly total and the team's share.

    Totals are pre-aggregated and joined back per block of rows to avoid skew, so a very large file
    is never shuffled to a single task.
    """
    teams = _extract_team_series(
        sheet_rows,
        "lens",
        period_of=_parse_lens_month,
        value_of=lambda c: cast_if_matches(c, r"\d+", "bigint"),
    )
    volumes = teams.select(
        "file_name",
        "row_no",
        "team_label",
        F.floor(F.col("row_no") / _BLOCK_ROWS).alias("block"),
        F.inline("series").alias("month", "volume"),
    )
    block_keys = ["file_name", "month", "block"]
    month_total = F.sum(F.sum("volume")).over(Window.partitionBy("file_name", "month"))
    totals = volumes.groupBy(*block_keys).agg(month_total.alias("month_total"))
    return with_salon_by_label(
        volumes.join(totals, block_keys), salons, "team_label"
    ).select(
        "file_name",
        "row_no",
        "month",
        "team_label",
        "pos_code",
        "volume",
        "month_total",
        safe_divide("volume", "month_total").alias("share"),
    )


SHEET_TRANSFORMS = {
    "bookings": conform_bookings,
    "basket": unpivot_baskets,
    "lens": unpivot_lenses,
}


def load_sheet(
    sheet: str, sheet_rows: DataFrame, salons: DataFrame, store: TableStore
) -> DataFrame:
    """Transform all files of the given ``sheet`` type and replace the table of the same name."""
    return store.replace(sheet, SHEET_TRANSFORMS[sheet](sheet_rows, salons))
