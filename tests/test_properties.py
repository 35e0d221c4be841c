"""Properties against plain-Python versions of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.functions import as_measure, signal_date, signal_ts
from gustline.ml.power_model import hash_split_flag

NUMBER = re.compile(r"^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity) *$")


def python_number(text):
    if text is None or not NUMBER.match(text) or text.endswith("\n"):
        return None
    return float(text.strip(" "))


def python_date(text):
    if text is None:
        return None
    m = re.match(r"^ *([0-9]{1,2}) ([0-9]{1,2}) ([0-9]{4})", text)
    if not m:
        return None
    d, mo, y = (int(g) for g in m.groups())
    try:
        return dt.date(y, mo, d) if y > 0 else None
    except ValueError:
        return None


def python_ts(text):
    if text is None:
        return None
    m = re.match(r"^ *([0-9]{1,2}) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})", text)
    if not m:
        return None
    d, mo, y, h, mi = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi) if y > 0 else None
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=0, max_size=4)
number_like = st.one_of(
    st.builds(lambda pad, sign, a, dot, b, e, pad2: f"{pad}{sign}{a}{dot}{b}{e}{pad2}",
              st.sampled_from(["", " ", "  "]), st.sampled_from(["", "+", "-"]), digits,
              st.sampled_from(["", ".", ","]), digits,
              st.sampled_from(["", "e5", "E-3", "e+2", "e", "E+"]), st.sampled_from(["", " ", "\t"])),
    st.sampled_from(["NaN", "Infinity", "-Infinity", "+Infinity", "nan", "inf", "n/a", "-", "", " NaN "]),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(number_like, min_size=1, max_size=30))
def test_measure_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, value in df.select("t", as_measure("t")).collect():
        expected = python_number(text)
        if expected is None:
            assert value is None, repr(text)
        elif math.isnan(expected):
            assert math.isnan(value), repr(text)
        else:
            assert value == expected, repr(text)


time_like = st.builds(
    lambda pad, d, m, y, sep, h, mi, tail: f"{pad}{d} {m} {y}{sep}{h}:{mi}{tail}",
    st.sampled_from(["", " ", "  "]),
    st.integers(0, 32).map(str) | st.integers(0, 32).map(lambda v: f"{v:02d}"),
    st.integers(0, 13).map(str) | st.integers(0, 13).map(lambda v: f"{v:02d}"),
    st.sampled_from(["2018", "2016", "0000", "18", "20181", "1999"]),
    st.sampled_from([" ", "  ", "", "T"]),
    st.integers(0, 30).map(str),
    st.integers(0, 61).map(lambda v: f"{v:02d}"),
    st.sampled_from(["", ":45", " junk", "x"]),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(time_like, min_size=1, max_size=30))
def test_time_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, day, ts in df.select("t", signal_date("t"), signal_ts("t")).collect():
        assert day == python_date(text), repr(text)
        assert ts == python_ts(text), repr(text)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.dates(dt.date(1, 1, 1), dt.date(9999, 12, 31))),
                          st.one_of(st.none(), st.integers(0, 23))), min_size=1, max_size=20))
def test_hash_split_matches_python(spark, keys):
    df = spark.createDataFrame(keys, "signal_date date, hour int")
    for day, hour, flag in df.select("signal_date", "hour", hash_split_flag()).collect():
        k = 0 if day is None or hour is None else (day - dt.date(1970, 1, 1)).days * 24 + hour
        assert flag == ((k * 2654435761) % 4294967296 % 100 < 80)


WIRE = ["Date/Time", "LV ActivePower (kW)", "Wind Speed (m/s)", "Theoretical_Power_Curve (KWh)", "Wind Direction (°)"]
field_names = st.sampled_from(WIRE + ["date/time", "Blade Pitch Angle (°)", "note"])
field_values = st.one_of(st.none(), st.text(max_size=8), st.integers(-5, 5))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.dictionaries(field_names, field_values, max_size=6), min_size=1, max_size=20),
       st.booleans())
def test_decoding_matches_python_json(spark, objects, escape):
    import json

    from gustline.functions import decode

    # Made-up payloads: objects with wire keys, near-miss keys and extra keys.
    payloads = [json.dumps(o, ensure_ascii=escape).encode("utf-8") for o in objects]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value binary")
    got = {r["i"]: r["d"] for r in df.select("i", decode("value").alias("d")).collect()}
    for i, obj in enumerate(objects):
        for name in WIRE:
            value = obj.get(name)
            expected = None if value is None else (value if isinstance(value, str) else str(value))
            assert got[i][name] == expected, (obj, name)
