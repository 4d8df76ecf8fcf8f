"""Builders for small test corpora and reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Tokenizer edge cases: no words, unusual whitespace, non-Latin scripts and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Żółć ÉTÉ   世界 😀 a\x00b",
    "x" * 300,
]

# Patterns for PII candidates, which are validated separately.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from tuples and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples and a Spark DDL schema string."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_dataframe(spark, "doc_id long, text string", rows)


def prose(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text from random synthetic words that contain no digits."""
    to_letters = str.maketrans("0123456789", "aeioubdgkm")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(to_letters) for _ in range(n_words)
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each with its own name as its value."""
    return df.withColumns({name: F.lit(name) for name in names})


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_corpus_sql(corpus_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` on DuckDB, with the tables in ``corpus_dir`` registered as views."""
    with duckdb.connect() as connection:
        for file in Path(corpus_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).to_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def _is_valid(pii_type: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    if pii_type == "ip":
        return max(map(int, match.split("."))) <= 255
    if pii_type == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(digits)
        )
        return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return pii_type == "email" or 8 <= len(digits) <= 15


def find_reference_rule_matches(text: str) -> list[tuple[str, int, int]]:
    """Return the PII type, start and end of every valid match of ``REFERENCE_PATTERNS``."""
    return [
        (pii_type, *match.span())
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if _is_valid(pii_type, match[0])
    ]
