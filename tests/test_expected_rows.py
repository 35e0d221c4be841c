"""Counts and means over small made-up tables, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest

from gustline.plans import ingest_queries, readings_queries
from gustline.spec import COLUMN_KIND, DEFAULT_COLUMN_MAPPING, TOPIC_SCHEMA, readings_schema

UTC = dt.timezone.utc
DAY = dt.date(2018, 1, 1)
NAN = float("nan")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Five readings, six messages and the column mapping, all made up."""
    path = tmp_path_factory.mktemp("tables")

    def at(hour, minute):
        return dt.datetime(2018, 1, 1, hour, minute, tzinfo=UTC)

    early = (dt.date(2018, 2, 1), dt.datetime(2018, 2, 1, 12, tzinfo=UTC))
    late = (dt.date(2018, 2, 3), dt.datetime(2018, 2, 3, 12, tzinfo=UTC))
    spark.createDataFrame([
        (DAY, at(5, 0), *early, 199.0, None, 1.0, 1.0),
        (DAY, at(5, 30), *early, 200.0, 1.0, 1.0, 1.0),
        (DAY, at(6, 0), *early, 1000.0, 1.0, 1.0, 1.0),
        (DAY, at(7, 0), *late, NAN, 1.0, 1.0, 1.0),
        (None, None, *late, None, 1.0, 1.0, NAN),
    ], readings_schema()).write.parquet(str(path / "wind_readings.parquet"))

    messages = [
        (b"t1", '{"Date/Time": "01 01 2018 05:10", "LV ActivePower (kW)": "100", "Wind Speed (m/s)": "4"}'),
        (b"t1", '{"Date/Time": "01 01 2018 05:50", "LV ActivePower (kW)": "500", "Wind Speed (m/s)": "calm"}'),
        (b"t1", '{"Date/Time": "01 01 2018 06:00", "LV ActivePower (kW)": "1000"}'),
        (None, '{"Date/Time": "01 01 2018 05:00", "LV ActivePower (kW)": "700"}'),
        (b"t2", "no json"),
        (b"t2", '{"other": 1}'),
    ]
    spark.createDataFrame([
        (key, value.encode(), "telemetry", 0, offset, at(8, 0), 0) for offset, (key, value) in enumerate(messages)
    ], TOPIC_SCHEMA).write.parquet(str(path / "wind_messages.parquet"))

    spark.createDataFrame(
        [(COLUMN_KIND, *pair) for pair in DEFAULT_COLUMN_MAPPING],
        "map_kind string, sig_name string, sig_mapping_name string",
    ).write.parquet(str(path / "signal_names.parquet"))
    return str(path)


def test_readings_per_day_and_band(spark, folder):
    assert rows(readings_queries.reading_band_counts(spark, folder)) == sorted([
        (DAY, "Low", 1), (DAY, "Medium", 1), (DAY, "Exceptional", 2), (None, "Exceptional", 1),
    ], key=repr)


def test_hours_per_band(spark, folder):
    assert rows(readings_queries.hourly_band_counts(spark, folder)) == [("Exceptional", 3), ("Low", 1)]


def test_gaps_per_ingest_day(spark, folder):
    # Rows, then those without date, time, power, speed, curve and direction.
    assert rows(readings_queries.ingest_quality_counts(spark, folder)) == [
        (dt.date(2018, 2, 1), 3, 0, 0, 0, 1, 0, 0),
        (dt.date(2018, 2, 3), 2, 1, 1, 2, 0, 0, 1),
    ]


def test_messages_without_any_field_are_quarantined(spark, folder):
    found = ingest_queries.quarantine_undecodable_messages(spark, folder)
    assert rows(found.select("partition", "offset", "key_text", "message")) == [
        (0, 4, "t2", "no json"), (0, 5, "t2", '{"other": 1}'),
    ]


def test_hourly_features_of_each_sender(spark, folder):
    assert rows(ingest_queries.hourly_features_by_sender(spark, folder)) == sorted([
        ("t1", DAY, 5, 300.0, 4.0, None, None, "Medium"),
        ("t1", DAY, 6, 1000.0, None, None, None, "Exceptional"),
        (None, DAY, 5, 700.0, None, None, None, "High"),
        ("t2", None, None, None, None, None, None, "Exceptional"),
    ], key=repr)
