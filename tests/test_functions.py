"""Clean-up, strict parsing and the fingerprint on hand-built values (made up for the tests)."""

import hashlib
import json
import math
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

import plain_python as model
from callrefinery.functions import (
    canonical_key,
    clean,
    parse_date,
    parse_double,
    parse_long,
    parse_timestamp,
    record_hash,
    upper_code,
)
from callrefinery.operators.normalize import normalize


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_clean_trims_only_ascii_spaces(spark):
    values = ["  ", "", None, " U1 ", "\tU1", "U1 ", "a b"]
    got = [r[0] for r in one_column(spark, values).select(clean("v")).collect()]
    assert got == [None, None, None, "U1", "\tU1", "U1 ", "a b"]


def test_parse_long_cuts_fractions_and_nulls_junk(spark):
    values = ["0", "", "abc", "12.9", "-0.5", "-50.0", "-50", "+30", " -7 ", "n/a", "1e3", "1,5", "1 2",
              "9223372036854775807", "9223372036854775808", "\t12", None]
    got = [r[0] for r in one_column(spark, values).select(parse_long("v")).collect()]
    assert got == [0, None, None, 12, 0, -50, -50, 30, -7, None, None, None, None,
                   9223372036854775807, None, None, None]
    assert got == [model.parse_long(v) for v in values]


def test_parse_double_accepts_numbers_and_java_specials(spark):
    values = ["3", "3.00", "-0.12", "1e3", "NaN", "Infinity", "-Infinity", "nan", "inf", "1.5d", "1,25", "n/a", " 0.24 "]
    got = [r[0] for r in one_column(spark, values).select(parse_double("v")).collect()]
    expected = [model.parse_double(v) for v in values]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert (g is None and e is None) or (math.isnan(g) and math.isnan(e)) or g == e
    assert got[:4] == [3.0, 3.0, -0.12, 1000.0] and got[7:12] == [None] * 5


def test_parse_timestamp_is_strict_and_utc(spark):
    values = ["2026-10-21T04:27:51", " 2026-10-21T04:27:51 ", "2026-10-21 04:27:51", "2026-10-21T04:27:51Z",
              "2026-10-21T04:27:51.250", "2026-11-31T00:00:00", "2026-1-05T00:00:00", "bad", None]
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        got = [r[0] for r in one_column(spark, values).select(F.unix_seconds(parse_timestamp("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = int(datetime(2026, 10, 21, 4, 27, 51, tzinfo=timezone.utc).timestamp())
    assert got == [utc, utc] + [None] * 7


def test_parse_date_is_strict(spark):
    values = ["2026-10-02", "2026/10/02", "2026-02-30", "", None, "20261002"]
    got = [r[0] for r in one_column(spark, values).select(parse_date("v")).collect()]
    assert got == [date(2026, 10, 2), None, None, None, None, None]


def test_upper_codes_and_canonical_keys(spark):
    values = [" voice ", "Sms", "cl", "MMS", None, "  "]
    got = [r[0] for r in one_column(spark, values).select(upper_code("v")).collect()]
    assert got == ["VOICE", "SMS", "CL", "MMS", None, None]
    keys = [r[0] for r in one_column(spark, ["\tu1 ", " U 1", "U1"]).select(canonical_key("v")).collect()]
    assert keys == ["U1", "U1", "U1"]


RAW_ROWS = [
    # Made-up call rows covering padding, case, number spellings, nulls and odd text.
    ("C1", " U1 ", "2026-10-21T04:27:51", "2026-10-21T04:29:01", "70", " voice ", "cl", "CL", "3", "2026-10-21", "a.csv"),
    ("C1", "U1", "2026-10-21T04:27:51", "2026-10-21T04:29:01", "70", "VOICE", "CL", "CL", "3.00", "2026-10-21", "b.csv"),
    ("C2", None, "bad", None, "n/a", None, None, "US", "NaN", "2026/10/21", "b.csv"),
    ("C3", '__NULL__', "2026-10-21T04:27:51", "2026-10-21T04:29:01", "12.9", "Sms", "PT", "ES", "1e7", "2026-10-22", "c.csv"),
    ("C\"4\\", "\tU2", "2026-10-21T04:27:51", "2026-10-21T04:29:01", "-0.5", "DATA", "ES", None, "0.0001", "2026-10-22", "c.csv"),
]


def test_a_line_ending_after_the_value_makes_it_null(spark):
    for end in ("\r", "\n", "\u0085", "\r\n"):
        row = spark.createDataFrame([("12" + end, "1.5" + end, "2026-10-21" + end, "2026-10-21T04:27:51" + end)], "a string, b string, c string, d string")
        assert tuple(row.select(parse_long("a"), parse_double("b"), parse_date("c"), parse_timestamp("d")).first()) == (None,) * 4
