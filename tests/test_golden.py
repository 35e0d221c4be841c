"""An eleven-row logger export, made up for the tests, through every stage.

It covers the band edges, a repeated timestamp, bad and missing numbers,
negative power, a bad time and a bad date.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gustline.operators.aggregates import daily_distinct, hourly_averages
from gustline.operators.projections import readings_from_logger_rows, with_band
from gustline.plans import jobs
from gustline.sources.csv import read_csv
from gustline.sources.mappings import mapping_table
from gustline.sources.topic import Topic, replay
from gustline.spec import DEFAULT_COLUMN_MAPPING, DEFAULT_WIRE_MAPPING, READINGS_COLUMNS
from gustline.streaming.sinks import run_to_end
from gustline.workspace import fresh_path

GOLDEN_CSV = """\
Date/Time,LV ActivePower (kW),Wind Speed (m/s),Theoretical_Power_Curve (KWh),Wind Direction (°)
01 01 2018 00:00,100.0,4.0,120.0,350.0
01 01 2018 00:10,300.0,6.0,380.0,10.0
01 01 2018 00:10,200.0,5.0,250.0,180.0
01 01 2018 01:00,199.75,5.0,240.0,90.0
01 01 2018 01:10,n/a,5.5,260.0,100.0
01 01 2018 02:00,600.0,7.0,700.0,200.0
02 01 2018 00:00,1000.0,8.0,1100.0,210.0
02 01 2018 01:00,-2.5,1.0,0.0,220.0
02 01 2018 02:00,,3.0,20.0,230.0
03 01 2018 25:00,50.0,3.5,60.0,240.0
unknown,700.0,7.5,800.0,250.0
"""

ROW_BANDS = ["Low", "Medium", "Medium", "Low", "Exceptional", "High",
             "Exceptional", "Low", "Exceptional", "Low", "High"]

D1, D2, D3 = dt.date(2018, 1, 1), dt.date(2018, 1, 2), dt.date(2018, 1, 3)
HOURLY_FEATURES = {
    (D1, 0): (200.0, 5.0, 250.0, 180.0, "Medium"),
    (D1, 1): (199.75, 5.25, 250.0, 95.0, "Low"),
    (D1, 2): (600.0, 7.0, 700.0, 200.0, "High"),
    (D2, 0): (1000.0, 8.0, 1100.0, 210.0, "Exceptional"),
    (D2, 1): (-2.5, 1.0, 0.0, 220.0, "Low"),
    (D2, 2): (None, 3.0, 20.0, 230.0, "Exceptional"),
    (D3, None): (50.0, 3.5, 60.0, 240.0, "Low"),
    (None, None): (700.0, 7.5, 800.0, 250.0, "High"),
}


@pytest.fixture(scope="module")
def csv_path():
    folder = tempfile.mkdtemp(prefix="gustline-golden-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(GOLDEN_CSV)
    return path


@pytest.fixture(scope="module")
def readings(spark, csv_path):
    return readings_from_logger_rows(read_csv(spark, csv_path), names="wire").cache()


def test_csv_scan_strings(spark, csv_path):
    rows = read_csv(spark, csv_path)
    assert rows.columns[4] == "Wind Direction (°)"
    assert all(t.simpleString() == "string" for t in [f.dataType for f in rows.schema.fields])
    assert rows.where(F.col("`LV ActivePower (kW)`").isNull()).count() == 1
    assert rows.count() == 11


def test_row_bands(spark, csv_path):
    rows = read_csv(spark, csv_path).withColumn("n", F.monotonically_increasing_id())
    banded = with_band(rows, power="LV ActivePower (kW)").orderBy("n")
    assert [r.generation_indicator for r in banded.collect()] == ROW_BANDS


def test_daily_counts(readings):
    got = {r[0]: r[1] for r in daily_distinct(readings).collect()}
    assert got == {D1: 5, D2: 3, D3: 0, None: 0}


def test_hourly_features(spark, readings):
    features = jobs.hourly_features(readings, mapping_table(spark, DEFAULT_COLUMN_MAPPING))
    assert features.columns == list(jobs.FEATURE_COLUMNS)
    got = {(r[0], r[1]): tuple(r[2:]) for r in features.collect()}
    assert got == HOURLY_FEATURES


def test_hourly_direction_is_plain_mean(readings):
    row = hourly_averages(readings).where((F.col("signal_date") == D1) & (F.col("hour") == 0)).first()
    assert row.avg_wind_direction == 180.0


def test_labelled_signals(spark, readings):
    labelled = jobs.labelled_signals(readings, mapping_table(spark, DEFAULT_WIRE_MAPPING))
    assert labelled.count() == 44
    assert labelled.where(F.col("signal_value").isNull()).count() == 2
    assert labelled.where(F.col("signal_name").isNull()).count() == 0
    assert {r[0] for r in labelled.select("signal_name").distinct().collect()} == {n for _, n in DEFAULT_WIRE_MAPPING}


def test_unmapped_signals_survive(spark, readings):
    partial = mapping_table(spark, DEFAULT_WIRE_MAPPING[:1] + (("Wind Speed (m/s)", "speed_a"),
                                                               ("Wind Speed (m/s)", "speed_b")))
    labelled = jobs.labelled_signals(readings, partial)
    assert labelled.count() == 11 * 5
    assert labelled.where(F.col("signal_name").isNull()).count() == 22


def test_topic_route_equals_batch_route(spark, csv_path, readings):
    topic = Topic.files(fresh_path(spark, "golden-topic"))
    jobs.run_publish(spark, csv_path, topic)
    published = replay(spark, topic)
    assert published.where(F.col("key").isNotNull()).count() == 0
    table, checkpoint = fresh_path(spark, "golden-readings"), fresh_path(spark, "golden-checkpoint")
    run_to_end(jobs.run_ingest(spark, topic, table, checkpoint))
    streamed = spark.read.parquet(table)
    cols = [c for c in READINGS_COLUMNS if c not in ("create_date", "create_ts")]
    assert sorted(map(tuple, streamed.select(cols).collect()), key=repr) == sorted(
        map(tuple, readings.select(cols).collect()), key=repr)


def test_restart_stores_each_message_once(spark, csv_path):
    topic = Topic.files(fresh_path(spark, "restart-topic"))
    table, checkpoint = fresh_path(spark, "restart-readings"), fresh_path(spark, "restart-checkpoint")
    jobs.run_publish(spark, csv_path, topic)
    run_to_end(jobs.run_ingest(spark, topic, table, checkpoint))
    assert spark.read.parquet(table).count() == 11
    run_to_end(jobs.run_ingest(spark, topic, table, checkpoint))
    assert spark.read.parquet(table).count() == 11
    before_restart = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    jobs.run_publish(spark, csv_path, topic)
    run_to_end(jobs.run_ingest(spark, topic, table, checkpoint))
    stored = spark.read.parquet(table)
    assert stored.count() == 22
    assert stored.groupBy(*[c for c in READINGS_COLUMNS if not c.startswith("create")]).count() \
        .where("count != 2").count() == 0
    assert stored.where(F.col("create_ts") >= F.lit(before_restart)).count() == 11
