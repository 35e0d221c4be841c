"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.functions import as_measure, band, decode, encode_messages, signal_date, signal_ts, utc_date, utc_hour
from gustline.functions.clock import with_audit
from gustline.spec import MESSAGE_SCHEMA, WIRE_FIELDS

UTC = dt.timezone.utc

# Made-up logger time texts, clean and corrupted, with the date and time each names.
TIME_TEXTS = [
    ("05 03 2018 14:20", dt.date(2018, 3, 5), dt.datetime(2018, 3, 5, 14, 20)),
    (" 05 03 2018 14:20", dt.date(2018, 3, 5), dt.datetime(2018, 3, 5, 14, 20)),
    ("5 3 2018 4:20", dt.date(2018, 3, 5), dt.datetime(2018, 3, 5, 4, 20)),
    ("05 03 2018 14:20:59", dt.date(2018, 3, 5), dt.datetime(2018, 3, 5, 14, 20)),
    ("05 03 2018", dt.date(2018, 3, 5), None),
    ("05 03 2018 25:00", dt.date(2018, 3, 5), None),
    ("05 03 2018 24:00", dt.date(2018, 3, 5), None),
    ("05 03 2018 10:60", dt.date(2018, 3, 5), None),
    ("05 03 2018 xx", dt.date(2018, 3, 5), None),
    ("29 02 2016 23:59", dt.date(2016, 2, 29), dt.datetime(2016, 2, 29, 23, 59)),
    ("29 02 2018 00:00", None, None),
    ("31 02 2018 00:00", None, None),
    ("2018-03-05 14:20", None, None),
    ("05 03 18 14:20", None, None),
    ("00 00 0000 00:00", None, None),
    ("01 01 0000 00:00", None, None),
    ("01 01 1000 00:00", dt.date(1000, 1, 1), dt.datetime(1000, 1, 1, 0, 0)),
    ("unknown", None, None),
    ("#VALUE!", None, None),
    ("", None, None),
    (None, None, None),
]


def test_time_text(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TIME_TEXTS], "t string")
    got = {r["t"]: (r["d"], r["ts"]) for r in df.select(
        "t", signal_date("t").alias("d"), signal_ts("t").alias("ts")).collect()}
    for text, day, ts in TIME_TEXTS:
        assert got[text] == (day, ts), text


def test_time_fields_ignore_session_zone(spark):
    rows = [(dt.datetime(2018, 3, 25, 1, 30, tzinfo=UTC),), (dt.datetime(2018, 12, 31, 23, 59, tzinfo=UTC),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp")
    expected = [(1, dt.date(2018, 3, 25)), (23, dt.date(2018, 12, 31)), (None, None)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [(r[0], r[1]) for r in df.select(utc_hour("ts"), utc_date("ts")).collect()]
            assert got == expected, zone
            parsed = spark.createDataFrame([("25 03 2018 01:30",)], "t string").select(
                utc_hour(signal_ts("t"))).first()[0]
            assert parsed == 1, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


# Made-up measure texts, clean and corrupted, with the number each gives.
MEASURES = [
    ("1.5", 1.5), ("  12.5 ", 12.5), (" 2 ", 2.0), ("1e3", 1000.0), ("1.2345E+03", 1234.5),
    ("-3.25", -3.25), ("+4", 4.0), (".5", 0.5), ("0.000000000001", 1e-12),
    ("NaN", math.nan), ("+Infinity", None), ("Infinity", math.inf), ("-Infinity", -math.inf),
    ("n/a", None), ("12,5", None), ("-", None), ("", None), ("   ", None), (None, None),
    ("1d", None), ("0x10", None), ("nan", None), ("1.2.3", None), ("12 5", None),
    ("Error: sensor offline " * 20, None),
]


def test_measure_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in MEASURES], "t string")
    got = dict(df.select("t", as_measure("t").alias("v")).collect())
    for text, value in MEASURES:
        actual = got[text]
        if value is None:
            assert actual is None, text
        elif math.isnan(value):
            assert math.isnan(actual), text
        else:
            assert actual == value, text


BANDS = [
    (-2.5, "Low"), (-math.inf, "Low"), (0.0, "Low"), (199.999, "Low"), (200.0, "Medium"),
    (599.99, "Medium"), (600.0, "High"), (999.0, "High"), (1000.0, "Exceptional"),
    (3600.0, "Exceptional"), (math.inf, "Exceptional"), (math.nan, "Exceptional"), (None, "Exceptional"),
]


def test_bands(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(BANDS)], "i int, p double")
    got = dict(df.select("i", band("p").alias("b")).collect())
    assert [got[i] for i in range(len(BANDS))] == [b for _, b in BANDS]


def test_band_null_label(spark):
    df = spark.createDataFrame([(None,), (math.nan,)], "p double")
    assert [r[0] for r in df.select(band("p", null_label="Missing")).collect()] == ["Missing", "Exceptional"]


def test_band_rejects_bad_edges():
    with pytest.raises(ValueError):
        band("p", edges=(600.0, 200.0), labels=("a", "b", "c"))
    with pytest.raises(ValueError):
        band("p", edges=(200.0,), labels=("a",))


cell = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(cell, cell, cell, cell, cell), min_size=1, max_size=8))
def test_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    encoded = encode_messages(df)
    decoded = encoded.select(decode("value").alias("d")).select(
        *[F.col("d").getField(n) for n in WIRE_FIELDS])
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(rows, key=repr)


def test_encode_keeps_order_and_skips_nulls(spark):
    df = spark.createDataFrame([("01 01 2018 00:00", None, "5.0", None, "350.0"), (None,) * 5], MESSAGE_SCHEMA)
    values = [r[0] for r in encode_messages(df).collect()]
    assert values[0] == '{"Date/Time":"01 01 2018 00:00","Wind Speed (m/s)":"5.0","Wind Direction (°)":"350.0"}'
    assert values[1] == "{}"


MESSAGES = [
    # Made-up payloads for the decoding rules.
    (b'{"a":1.50,"z":1}', ("1.5", None)),
    (b'{"a":{"k":1}}', ('{"k":1}', None)),
    (b'{"A":"1"}', (None, None)),
    (b'nope', (None, None)),
    (b'{"a":"1",', (None, None)),
    (b'[{"a":"1"}]', (None, None)),
    (b'{"a": "x\\u00b0", "b" : "y"}', ("x°", "y")),
]


def test_decode_rules(spark):
    from pyspark.sql.types import StringType, StructField, StructType
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(MESSAGES)] + [(99, b""), (100, None)],
                               "i int, value binary")
    got = {r["i"]: r["d"] for r in df.select("i", decode("value", schema).alias("d")).collect()}
    for i, (_, expected) in enumerate(MESSAGES):
        assert tuple(got[i]) == expected, MESSAGES[i][0]
    assert got[99] is None and got[100] is None


def test_audit_stamp_fixed_and_live(spark):
    df = spark.createDataFrame([("x",), ("y",)], "a string")
    now = dt.datetime(2019, 2, 1, 12, 0, tzinfo=UTC)
    rows = with_audit(df, now).collect()
    assert {(r.create_date, r.create_ts) for r in rows} == {(dt.date(2019, 2, 1), dt.datetime(2019, 2, 1, 12, 0))}
    start = dt.datetime.now(UTC).replace(tzinfo=None) - dt.timedelta(seconds=1)
    live = with_audit(df).collect()
    end = dt.datetime.now(UTC).replace(tzinfo=None) + dt.timedelta(seconds=1)
    stamps = {r.create_ts for r in live}
    assert len(stamps) == 1 and start <= next(iter(stamps)) <= end
