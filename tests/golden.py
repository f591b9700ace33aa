"""The small hand-checked dataset: eight page views, five user records, three wide rows.

All names, phones and addresses are made up for the tests. For legibility
the rows are written with ``|`` for U+0001, ``;`` for U+0002,
``,`` for U+0003 and ``=`` for U+0004.
"""

from pyspark.sql import DataFrame, SparkSession

from clickstream import schemas
from clickstream.sources import delimited

VIEWS = [
    "ann|1|10|cat|ip1|100|2.5|a=x|b=p;b=q",
    "ann|1|10|cat|ip1|100|2.5|a=x,c=y|b=p",
    "ann|2|9|cat|ip1|43200|2.50|c=y|c=r",
    "bob|2|||ip2|||a=z|b=s",
    "bob|2|||ip2|||a=z|b=s",
    "bob||5|dog|ip2|43199|0|a=z|b=t",
    "|1|7|dog|ip3|50000|4|c=w|b=u",
    "cy|1|3|cat|ip4|86399|10|a=v|;",
]

USERS = [
    "ann|111|a1|c1|s1|z1",
    "ann|222|a2|c2|s2|z2",
    "|333|a3|c3|s3|z3",
    "cy",
    "dee|444|a4|c4|s4|z4",
]

WIDEROW = ["ann|1|2", "eve|3|4", "eve|5|6"]


def encode(text: str) -> str:
    return text.replace("|", "\x01").replace(";", "\x02").replace(",", "\x03").replace("=", "\x04")


def lines(spark: SparkSession, rows: list[str]) -> DataFrame:
    return spark.createDataFrame([(encode(r),) for r in rows], "value string")


def views(spark: SparkSession) -> DataFrame:
    return delimited.scan_delimited(lines(spark, VIEWS), schemas.PAGE_VIEW_COLUMNS)


def users(spark: SparkSession) -> DataFrame:
    return delimited.scan_delimited(lines(spark, USERS), schemas.USER_COLUMNS)


def wide_names(spark: SparkSession) -> DataFrame:
    return delimited.load_first_column(lines(spark, WIDEROW))


def wide(spark: SparkSession) -> DataFrame:
    # The wide table read from nine-field lines: every second-view field is blank.
    return delimited.load_wide_page_views(
        delimited.scan_delimited(lines(spark, VIEWS), schemas.WIDE_COLUMNS))
