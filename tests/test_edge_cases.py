"""Edge cases of the value rules: blanks, strict numbers, malformed maps, wide sums, byte order."""

import pytest
from pyspark.sql import functions as F

from clickstream import schemas
from clickstream.functions import cast_double_column, cast_int_column
from clickstream.plans import reports
from tests.golden import encode


def views_of(spark, rows):
    return spark.createDataFrame([tuple(encode(x) for x in r) for r in rows],
                                 ", ".join(f"{c} string" for c in schemas.PAGE_VIEW_COLUMNS))


def test_numbers_blank_zero_spaces_and_garbage(spark):
    df = spark.createDataFrame([("",), (" 1",), ("01",), ("7",)], "s string")
    assert [r[0] for r in df.select(cast_int_column("s")).collect()] == [0, 1, 1, 7]
    assert [r[0] for r in df.select(cast_double_column("s")).collect()] == [0.0, 1.0, 1.0, 7.0]
    # Made-up garbage numbers.
    for bad in ["abc", "1.5"]:
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "s string").select(cast_int_column("s")).collect()
    with pytest.raises(Exception):
        spark.createDataFrame([("n/a",)], "s string").select(cast_double_column("s")).collect()


def test_malformed_map_fails_only_reports_that_read_it(spark):
    # Made-up view whose page_info entry has no value.
    views = views_of(spark, [("ann", "1", "5", "t", "ip", "10", "1", "a", "b=p")])
    assert [tuple(r) for r in reports.links_per_user(views).collect()] == [("ann", 1)]
    with pytest.raises(Exception, match="malformed map"):
        from clickstream.plans import loading
        loading.decode_page_info(views).collect()


def test_integer_sums_do_not_wrap(spark):
    views = views_of(spark, [("a", "1", "2147483647", "t", "ip", "10", "1", "", ""),
                             ("a", "1", "1", "t", "ip", "10", "1", "", "")])
    assert reports.global_totals(views).first().total_time == 2147483648
    assert reports.time_per_visit(views).first().total_time == 2147483648


def test_means_without_qualifying_rows_are_null(spark):
    zeros = views_of(spark, [("a", "1", "1", "t", "ip", "10", "0", "", ""),
                             ("b", "1", "1", "t", "ip", "10", "0.00", "", "")])
    assert reports.global_totals(zeros).first().avg_revenue is None
    assert reports.plain_average(zeros).first().avg_revenue == 0.0
    empty = zeros.where(F.lit(False))
    row = reports.global_totals(empty).first()
    assert row.total_time is None and row.avg_revenue is None


def test_terms_sort_by_utf8_bytes(spark):
    terms = ["z", "", "Z", "é", "e", "😀", "￯", "a b", "a"]
    views = views_of(spark, [("u", "1", "1", t, "ip", "1", "1", "", "") for t in terms])
    got = [r.query_term for r in reports.views_by_term(views).collect()]
    assert got == sorted(terms, key=lambda t: t.encode("utf-8"))
