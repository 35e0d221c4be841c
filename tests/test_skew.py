"""A date holding a large share of all readings is spread over several tasks and files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from gustline.operators.aggregates import daily_distinct, hourly_averages
from gustline.plans import jobs
from gustline.plans.readings_queries import readings_table
from gustline.workspace import fresh_path
from tests.compare import plan_text
from tests.conftest import tables_dir

HOT = dt.date(2018, 6, 1)


def hot_readings(spark):
    """The sf0.1 readings with about 40% moved onto one date, as a stuck logger clock would,
    stored as 16 files like a table that many writers appended to.  The moved dates are
    made up for the test."""
    readings = readings_table(spark, tables_dir("sf0.1"))
    hot = F.pmod(F.xxhash64(*readings.columns), F.lit(10)) < 4
    moved = readings.withColumn("signal_date", F.when(hot, F.lit(HOT)).otherwise(F.col("signal_date")))
    path = fresh_path(spark, "test-hot-readings")
    moved.repartition(16).write.parquet(path)
    return spark.read.parquet(path)


def test_hot_date_is_split_over_files(spark):
    readings = hot_readings(spark)
    path = fresh_path(spark, "test-hot-date")
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        jobs.write_readings_by_date(readings, path)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    folder = os.path.join(path.removeprefix("file:"), f"signal_date={HOT.isoformat()}")
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert len(files) > 1
    assert jobs.read_readings_by_date(spark, path).where(F.col("signal_date") == F.lit(HOT)).count() == \
        readings.where(F.col("signal_date") == F.lit(HOT)).count()


def test_hot_date_aggregates_pre_reduce(spark):
    readings = hot_readings(spark)
    daily = daily_distinct(readings)
    plan = plan_text(daily)
    assert "partial_count(distinct" in plan
    exact = readings.where(F.col("signal_date") == F.lit(HOT)).select("signal_ts").where("signal_ts IS NOT NULL")
    got = daily.where(F.col("signal_date") == F.lit(HOT)).first()[1]
    assert got == exact.distinct().count()
    hours = hourly_averages(readings).where(F.col("signal_date") == F.lit(HOT)).count()
    assert hours == readings.where(F.col("signal_date") == F.lit(HOT)).select(
        F.floor(F.pmod(F.unix_micros("signal_ts"), F.lit(86_400_000_000)) / F.lit(3_600_000_000))).distinct().count()
