"""Loaders for delimited text: positional fields, validation and typing.

The log is read with ``spark.read.text`` and split with ``split``; the CSV
reader is not used because it strips quotes, turns blanks into NULL and
skips empty lines, none of which the log format allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream import schemas
from clickstream.functions.nested import bag_is_malformed, decode_bag, decode_map, map_is_malformed
from clickstream.functions.text import blank, cast_double_column, is_decimal_text, is_int_text

# Quarantine reasons, in the order the fields are checked; a line is
# reported under the first field that fails.
REJECT_REASONS = [
    ("timespent", "bad_timespent"),
    ("day_second", "bad_day_second"),
    ("estimated_revenue", "bad_revenue"),
    ("page_info", "bad_page_info"),
    ("page_links", "bad_page_links"),
]


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder as column ``value``."""
    return spark.read.text(path)


def scan_delimited(
    lines: DataFrame,
    names: list[str] = schemas.PAGE_VIEW_COLUMNS,
    column: str = "value",
    keep: list[str] | None = None,
) -> DataFrame:
    """Split each line on U+0001 into positional text columns ``names``.

    Missing trailing fields become ``""`` and fields beyond ``names`` are
    ignored; nothing is trimmed or parsed. ``keep`` lists input columns to
    carry along (for example the raw line).
    """
    parts = F.split(F.col(column), schemas.FIELD_SEP, -1)
    fields = [F.coalesce(F.get(parts, i), F.lit("")).alias(name) for i, name in enumerate(names)]
    return lines.select(*[F.col(c) for c in (keep or [])], *fields)


def load_first_column(lines: DataFrame, column: str = "value", alias: str = "name") -> DataFrame:
    """Field 0 of each line: the text before the first U+0001, or the whole line."""
    return lines.select(F.substring_index(blank(column), schemas.FIELD_SEP, 1).alias(alias))


def load_users(df: DataFrame) -> DataFrame:
    """User records as six text columns with NULL as ``""``; names stay non-unique."""
    return df.select(*[blank(c).alias(c) for c in schemas.USER_COLUMNS])


def load_wide_page_views(df: DataFrame) -> DataFrame:
    """Wide rows: the four time and revenue fields as doubles (blank 0.0), the rest as text.

    Fields that ``df`` lacks are blank, so single page views load as wide rows without a second view.
    """
    cols = []
    for c in schemas.WIDE_COLUMNS:
        text = blank(c) if c in df.columns else F.lit("")
        cols.append((cast_double_column(text) if c in schemas.WIDE_DOUBLE_COLUMNS else text).alias(c))
    return df.select(*cols)


def reject_reason(fields: dict[str, Column] | None = None) -> Column:
    """The first failing check of a split page-view line, or NULL when it is valid."""
    f = fields or {name: F.col(name) for name in schemas.PAGE_VIEW_COLUMNS}
    checks = {
        "timespent": ~is_int_text(f["timespent"]),
        "day_second": ~is_int_text(f["day_second"]),
        "estimated_revenue": ~is_decimal_text(f["estimated_revenue"]),
        "page_info": map_is_malformed(f["page_info"]),
        "page_links": bag_is_malformed(f["page_links"]),
    }
    expr = None
    for field, reason in REJECT_REASONS:
        expr = (F.when(checks[field], F.lit(reason)) if expr is None
                else expr.when(checks[field], F.lit(reason)))
    return expr


def classify_view_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Split and check every line once: the raw ``value``, the nine fields and ``reason``.

    The reason is bound as the only element of an exploded array, so that a
    later filter on it reads the value instead of repeating the checks.
    """
    split = scan_delimited(lines.select(F.col(column).alias("value")), keep=["value"])
    return split.select("*", F.explode(F.array(reject_reason())).alias("reason"))


def typed_view_columns(df: DataFrame) -> list[Column]:
    """The nine page-view columns of valid split rows, nested fields decoded."""
    return [
        *[F.col(c) for c in schemas.PAGE_VIEW_SCALARS],
        decode_map("page_info", strict=False).alias("page_info"),
        decode_bag("page_links", strict=False).alias("page_links"),
    ]


def load_view_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Accepted lines as typed page views: seven text fields, a map and a bag of maps."""
    classified = classify_view_lines(lines, column)
    return classified.where(F.col("reason").isNull()).select(*typed_view_columns(classified))


def quarantine_view_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Rejected lines, unchanged, with the first reason each fails."""
    classified = classify_view_lines(lines, column)
    return classified.where(F.col("reason").isNotNull()).select("value", "reason")
