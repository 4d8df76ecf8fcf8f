"""Reference SQL for each report, which the tests run on DuckDB and compare with Spark's output.

Each query is named after its report and stored in the ``sql`` directory of the report's package.
It defines the expected result, favouring clarity over scalability, and may use the shared
definitions in ``model/sql/vocabulary.sql``.
"""

from collections.abc import Callable
from importlib import resources


def read_report_sql(report: Callable) -> str | None:
    """Read a report's SQL file from its package, or return None if it does not exist."""
    sql_file = resources.files(report.__module__) / "sql" / f"{report.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def build_reference_sql(report: Callable) -> str | None:
    """Build a self-contained DuckDB query over views named after the source tables.

    Return None if the report has no SQL file.
    """
    report_sql = read_report_sql(report)
    if report_sql is None:
        return None
    shared_sql_file = resources.files("vergence.model") / "sql" / "vocabulary.sql"
    return f"{shared_sql_file.read_text('utf-8')}SELECT * FROM (\n{report_sql})"
