"""Validation and normalisation of manually entered Polish text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vergence.functions.columns import ColumnLike, as_column

# Polish letters with diacritics and their ASCII equivalents.
_ACCENTED_CHARS = "ąćęłńóśźż"
_ASCII_CHARS = "acelnoszz"


def has_text(text: ColumnLike) -> Column:
    """Check that ``text`` is neither null nor empty. Never returns null, so is safe to negate."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def empty_to_null(text: ColumnLike) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def null_safe_not_in(code: ColumnLike, excluded: tuple[str, ...]) -> Column:
    """Check that ``code`` is not in ``excluded``. Unlike SQL's ``NOT IN``, null yields true."""
    code = as_column(code)
    return code.isNull() | ~code.isin(*excluded)


def matches_fully(text: ColumnLike, pattern: str) -> Column:
    """Check that all of ``text``, including any trailing newline, matches ``pattern``."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: ColumnLike, pattern: str, data_type: str) -> Column:
    """Cast text that matches ``pattern``; return null for anything else instead of raising.

    The pattern is needed because Spark's casts are lenient: they would parse ``2024`` as a date
    and ``1e3`` as an amount.
    """
    return F.when(matches_fully(text, pattern), as_column(text).try_cast(data_type))


def normalise_text(text: ColumnLike) -> Column:
    """Lowercase and strip Polish diacritics, so that spelling variants compare equal."""
    return F.translate(F.lower(text), _ACCENTED_CHARS, _ASCII_CHARS)


def look_up(key: ColumnLike, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small literal ``mapping``; return null if it is missing."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), as_column(key))


def to_folder_name(name: ColumnLike) -> Column:
    """Slugify ``name`` into an ASCII folder name, with a short hash suffix to avoid collisions."""
    slug = F.regexp_replace(normalise_text(name), "[^a-z0-9]+", "-")
    return F.concat_ws("-", slug, F.substring(F.md5(name), 1, 8))
