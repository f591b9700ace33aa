"""The nested map and bag expressions agree with plain-Python rules on many random texts."""

import random

from pyspark.sql import functions as F

from clickstream.functions import (bag_is_malformed, bag_size, decode_bag, decode_map, encode_bag,
                                   encode_map, is_decimal_text, is_int_text, map_is_malformed)
from tests import brute

ALPHABET = ["a", "b", "é", " ", "\x02", "\x03", "\x04", "\x04", "\x03"]


def random_texts(n=3000, seed=11):
    rnd = random.Random(seed)
    out = ["", "\x03", "\x02", "\x04", "a\x041\x03a\x042", "a\x04\x042", "a\x04", "a\x04\x04"]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 12))))
    return out


def test_map_decoding_matches_rules(spark):
    texts = random_texts()
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "s string")
    rows = df.select("s", map_is_malformed("s").alias("bad"),
                     decode_map("s", strict=False).alias("m")).collect()
    for r in rows:
        bad = brute.malformed(brute.decode_map, r.s)
        assert r.bad == bad, repr(r.s)
        if not bad:
            assert r.m == brute.decode_map(r.s), repr(r.s)


def test_bag_decoding_matches_rules(spark):
    texts = random_texts(seed=12)
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "s string")
    rows = df.select("s", bag_is_malformed("s").alias("bad"), bag_size("s").alias("n"),
                     decode_bag("s", strict=False).alias("b")).collect()
    for r in rows:
        bad = brute.malformed(brute.decode_bag, r.s)
        assert r.bad == bad, repr(r.s)
        if not bad:
            expected = brute.decode_bag(r.s)
            assert r.b == expected, repr(r.s)
            assert r.n == len(expected), repr(r.s)


def test_strict_decoding_raises_on_malformed_text(spark):
    # A made-up malformed entry: a key with no value separator.
    df = spark.createDataFrame([("a",)], "s string")
    try:
        df.select(decode_map("s")).collect()
    except Exception as exc:
        assert "malformed map text" in str(exc)
    else:
        raise AssertionError("expected an error")


def test_encoding_round_trips(spark):
    texts = [t for t in random_texts(seed=13) if not brute.malformed(brute.decode_bag, t)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    decoded = df.select(decode_bag("s").alias("b"), F.get(decode_bag("s"), 0).alias("m"))
    again = decoded.select("b", "m", decode_bag(encode_bag("b")).alias("b2"),
                           decode_map(encode_map(F.coalesce("m", F.create_map()))).alias("m2"))
    for r in again.collect():
        assert r.b2 == r.b
        assert r.m2 == (r.m or {})


def test_number_validation_matches_rules(spark):
    samples = ["", "0", "01", " 12 ", "+5", "-3", "2147483647", "2147483648", "-2147483648",
               "1.5", "abc", "12x", "-", "2.50", ".5", "5.", "1e5", "1E-3", "$3", "1,5", "n/a",
               " 2.5 ", "+.5e+2", "e5", "1e", "inf"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    for r in df.select("s", is_int_text("s").alias("i"), is_decimal_text("s").alias("d")).collect():
        assert r.i == brute.is_int(r.s), repr(r.s)
        assert r.d == brute.is_decimal(r.s), repr(r.s)


def test_text_lookup_matches_decoded_map(spark):
    from clickstream.functions import map_text_lookup

    texts = [t for t in random_texts(seed=14) if not brute.malformed(brute.decode_map, t)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", map_text_lookup("s", "a").alias("a"), map_text_lookup("s", "é").alias("e"))
    for r in got.collect():
        m = brute.decode_map(r.s)
        assert (r.a, r.e) == (m.get("a"), m.get("é")), repr(r.s)
