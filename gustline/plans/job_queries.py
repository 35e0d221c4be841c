"""Named queries over a folder of tables: the stored-table jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gustline.operators.projections import for_day
from gustline.plans import jobs
from gustline.plans.readings_queries import mapping, readings_table
from gustline.plans.sql_parts import HOURLY_FEATURES, SIGNALS_LONG
from gustline.spec import COLUMN_KIND, WIRE_KIND
from gustline.workspace import fresh_path

SIGNAL_REPORT_SQL = f"""
SELECT l.signal_date, l.signal_ts, l.create_date, l.create_ts, l.generation_indicator, l.signal_value,
       m.sig_mapping_name AS signal_name
FROM ({SIGNALS_LONG}) AS l
LEFT JOIN (SELECT sig_name, sig_mapping_name FROM signal_names WHERE map_kind = 'wire') AS m
  ON l.sig_name = m.sig_name
"""


def signal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and hourly reports, and the stored table of banded, labelled signals."""
    report = jobs.run_signal_report(spark, readings_table(spark, folder), mapping(spark, folder, WIRE_KIND),
                                    fresh_path(spark, "signal-report"))
    return report.labelled


HOURLY_FEATURES_REFRESH_SQL = HOURLY_FEATURES


def hourly_features_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report and the rebuilt hourly feature table."""
    refresh = jobs.run_hourly_features(spark, readings_table(spark, folder), mapping(spark, folder, COLUMN_KIND),
                                       fresh_path(spark, "hourly-features"))
    return refresh.features


HOURLY_FEATURES_UPSERT_SQL = HOURLY_FEATURES


READINGS_WRITE_BY_DATE_SQL = "SELECT * FROM wind_readings"


def readings_write_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """The readings stored with one folder per reading date, read back."""
    path = fresh_path(spark, "readings-by-date")
    jobs.write_readings_by_date(readings_table(spark, folder), path)
    return jobs.read_readings_by_date(spark, path)


def readings_of_day(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """One day's readings from a date-partitioned table; only that day's folder is read."""
    return for_day(jobs.read_readings_by_date(spark, path), day)
