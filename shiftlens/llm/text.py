"""Column expressions over texts that the document jobs share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of anything but ASCII white space, and the white space between them.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The text, empty if null."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content; repeated rows share it."""
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
