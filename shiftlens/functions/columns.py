"""Column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens a CSV cell may use for "missing".
NULL_TOKENS = ["", "NA", "N/A", "NaN", "null", "None"]

# A plain decimal number as written in a CSV cell: optional sign, digits with an optional
# fraction, or a fraction alone, with an optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; Spark would otherwise count NaN as a value and sort it highest."""
    return F.nanvl(col, F.lit(None).cast("double"))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_to_null` to every float and double column, keeping column order."""
    floats = (T.DoubleType, T.FloatType)
    return df.select(*[
        nan_to_null(F.col(f.name)).cast(f.dataType).alias(f.name)
        if isinstance(f.dataType, floats) else F.col(f.name)
        for f in df.schema.fields
    ])


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def encode_label(col: Column, strict: bool = False) -> Column:
    """Map decision text to 1 (``Y`` or ``1``) or 0 (``N`` or ``0``) after trimming white space.

    Comparison is case-sensitive. Unknown values give NULL, or fail the job when ``strict``.
    """
    s = strip_ws(col.cast("string"))
    known = F.when(s.isin("Y", "1"), F.lit(1)).when(s.isin("N", "0"), F.lit(0))
    if strict:
        return known.otherwise(
            F.when(col.isNull(), F.lit(None).cast("int")).otherwise(
                F.raise_error(F.concat(F.lit("unknown label value: "), col.cast("string"))).cast("int")))
    return known.otherwise(F.lit(None).cast("int"))


def parse_number(col: Column) -> Column:
    """A CSV cell as a double: NULL for null tokens and for anything not a plain decimal number."""
    s = col.cast("string")
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double")).otherwise(F.lit(None).cast("double"))


def null_token(col: Column) -> Column:
    """True where a CSV cell is one of the missing-value tokens."""
    return col.isNull() | col.isin(*NULL_TOKENS)


def round_half_up(col: Column, scale: int) -> Column:
    """Round halves away from zero (Spark's ``round``)."""
    return F.round(col, scale)
