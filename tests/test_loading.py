"""Loading raw lines: every line is loaded or quarantined, and sinks read back unchanged."""

import os

import pytest
from pyspark.sql import functions as F

from clickstream import schemas
from clickstream.plans import loading
from clickstream.sources import delimited, tables
from clickstream.sources.sinks import encode_lines, sink_text
from tests import brute


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_each_line_loaded_or_quarantined(spark, data_dir, dataset, scratch):
    root = f"{data_dir}/{dataset}"
    lines = tables.view_lines(spark, root)
    out = os.path.join(scratch, "load")
    written = loading.write_view_line_outcomes(lines, out)
    loaded = loading.read_loaded(spark, out)
    quarantined = loading.read_quarantined(spark, out)
    total = lines.count()
    assert written == total
    assert loaded.count() + quarantined.count() == total
    assert loaded.where(F.greatest(*[F.col(c).isNull() for c in schemas.PAGE_VIEW_COLUMNS])).count() == 0

    raw = [r.value for r in lines.collect()]
    expected_rejects = sorted((v, brute.reason(v)) for v in raw if brute.reason(v))
    assert sorted(tuple(r) for r in quarantined.collect()) == expected_rejects
    expected_loaded = sorted(
        (tuple(brute.fields(v)[:7]), sorted(brute.decode_map(brute.fields(v)[7]).items()),
         [sorted(m.items()) for m in brute.decode_bag(brute.fields(v)[8])])
        for v in raw if brute.reason(v) is None)
    got = sorted((tuple(r[c] for c in schemas.PAGE_VIEW_SCALARS), sorted(r.page_info.items()),
                  [sorted(m.items()) for m in r.page_links]) for r in loaded.collect())
    assert got == expected_loaded


def test_scan_delimited_pads_and_truncates(spark):
    # Made-up lines: short, long, empty and exactly nine fields.
    lines = ["a\x01b", "1\x012\x013\x014\x015\x016\x017\x018\x019\x0110\x0111", "",
             "u\x01a\x01t\x01q\x01i\x01d\x01r\x01p\x01l"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    rows = [tuple(r) for r in delimited.scan_delimited(df).collect()]
    assert rows[0] == ("a", "b", "", "", "", "", "", "", "")
    assert rows[1] == tuple(str(i) for i in range(1, 10))
    assert rows[2] == ("",) * 9
    assert "\x01".join(rows[3]) == lines[3]


def test_first_column(spark):
    df = spark.createDataFrame([("ann\x01x",), ("",), ("\x01\x01",), ("solo",)], "value string")
    assert [r.name for r in delimited.load_first_column(df).collect()] == ["ann", "", "", "solo"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_sink_text_round_trip(spark, data_dir, dataset, scratch):
    views = tables.page_views(spark, f"{data_dir}/{dataset}")
    out = os.path.join(scratch, "text")
    assert sink_text(views, out) == views.count()
    back = delimited.scan_delimited(spark.read.text(out))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in views.collect())


def test_sink_text_refuses_unwritable_values(spark, scratch):
    # Made-up rows holding a field separator and a line break.
    for i, bad in enumerate(["a\x01b", "line\nbreak", "cr\r"]):
        df = spark.createDataFrame([("ok", bad)], "a string, b string")
        with pytest.raises(Exception, match="not writable"):
            sink_text(df, os.path.join(scratch, f"bad{i}"))


def test_encoded_lines_carry_nested_values(spark):
    df = spark.createDataFrame([("u", {"a": "1"}, [{"b": "p"}, {}])],
                               "user string, info map<string,string>, links array<map<string,string>>")
    line = encode_lines(df).first().value
    f = brute.fields(line, 3)
    assert f[0] == "u" and brute.decode_map(f[1]) == {"a": "1"}
    assert brute.decode_bag(f[2]) == [{"b": "p"}, {}]


def test_decoded_columns_match_rules(spark, sf001):
    views = tables.page_views(spark, sf001)
    info = loading.decode_page_info(views).select("page_info").collect()
    links = loading.decode_page_links(views).select("page_links").collect()
    raw = views.select("page_info", "page_links").collect()
    assert [r.page_info for r in info] == [brute.decode_map(r.page_info) for r in raw]
    assert [r.page_links for r in links] == [brute.decode_bag(r.page_links) for r in raw]
