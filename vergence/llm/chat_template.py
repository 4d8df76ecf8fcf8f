"""The chat template, as built-in Spark expressions: ``<|im_start|>role\\ntext<|im_end|>\\n``.

Text is escaped to prevent special token injection. Wherever ``<`` is followed by zero or more
backslashes and then ``|``, an extra backslash is inserted. All other text is unchanged. Roles
are percent-encoded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Escape special tokens in a text, treating null as an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def turn_header(role: Column) -> Column:
    """Build the header that precedes a turn's text, treating a null role as an empty string."""
    return F.concat(
        F.lit(TURN_START), F.url_encode(F.coalesce(role, F.lit(""))), F.lit("\n")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into one struct of ``role`` and ``text`` per turn."""

    def parse_turn(turn: Column) -> Column:
        header_end = F.instr(turn, "\n")
        text = F.substring(
            turn, header_end + 1, F.length(turn) - header_end - len(TURN_END)
        )
        role = F.url_decode(F.substring_index(turn, "\n", 1))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text covered by each span of a loss mask."""
    return F.transform(
        spans,
        lambda span: unescape(
            F.substring(formatted, span.start + 1, span.end - span.start)
        ),
    )
