"""Blank handling, numeric conversion and validation of text fields.

In the log format a missing value is blank text. These helpers treat SQL
NULL the same as ``""`` so that data arriving from other sources behaves
like the log. Numbers are parsed with Spark's ANSI casts: blank becomes 0,
valid text becomes its value and any other text raises, so a report never
silently turns garbage into zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# An integer field: optional sign and digits, surrounding spaces allowed.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

# A decimal field: optional sign, digits with an optional fraction, an
# optional exponent, surrounding spaces allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: ColumnOrName) -> Column:
    """The text of ``c`` with NULL read as ``""``."""
    return F.coalesce(_col(c), F.lit(""))


def is_blank(c: ColumnOrName) -> Column:
    """True when ``c`` is NULL or ``""``; a lone space is not blank."""
    return blank(c) == F.lit("")


def cast_int_column(c: ColumnOrName) -> Column:
    """Text to a 32-bit integer; blank becomes 0 and non-numeric text raises."""
    return F.coalesce(F.nullif(_col(c), F.lit("")).cast("int"), F.lit(0))


def cast_double_column(c: ColumnOrName) -> Column:
    """Text to a double; blank becomes 0.0 and non-numeric text raises."""
    return F.coalesce(F.nullif(_col(c), F.lit("")).cast("double"), F.lit(0.0))


def nullable_int(c: ColumnOrName) -> Column:
    """Text to a 32-bit integer, keeping blank as NULL."""
    return F.nullif(_col(c), F.lit("")).cast("int")


def nullable_double(c: ColumnOrName) -> Column:
    """Text to a double, keeping blank as NULL."""
    return F.nullif(_col(c), F.lit("")).cast("double")


def is_int_text(c: ColumnOrName) -> Column:
    """True when ``c`` is blank or a 32-bit integer written in decimal."""
    text = blank(c)
    return (text == F.lit("")) | (text.rlike(INT_PATTERN) & text.try_cast("int").isNotNull())


def is_decimal_text(c: ColumnOrName) -> Column:
    """True when ``c`` is blank or a decimal number (sign, fraction, exponent allowed)."""
    text = blank(c)
    return (text == F.lit("")) | text.rlike(DECIMAL_PATTERN)


def bucket_by_threshold(
    c: ColumnOrName, threshold: int, below: str, at_or_above: str
) -> Column:
    """Label each value ``below`` the threshold or ``at_or_above`` it."""
    return F.when(_col(c) < F.lit(threshold), F.lit(below)).otherwise(F.lit(at_or_above))


def conditional_column(condition: Column, when_true: Column, when_false: Column) -> Column:
    """Pick one of two expressions per row."""
    return F.when(condition, when_true).otherwise(when_false)
