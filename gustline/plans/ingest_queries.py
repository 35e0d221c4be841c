"""Named queries over a folder of tables: logger rows, messages and ingest.

Queries that publish or ingest write their tables under fresh folders in the
shared checkpoint folder (see :mod:`gustline.workspace`) and return the
stored result, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import with_audit
from gustline.functions.messages import decode
from gustline.functions.timeparse import signal_date, signal_ts
from gustline.operators.projections import flatten_signals as lift_signals
from gustline.operators.projections import readings_from_records
from gustline.operators.aggregates import hourly_averages_by
from gustline.operators.projections import with_band
from gustline.operators.quality import undecodable_records
from gustline.plans import jobs
from gustline.plans.readings_queries import mapping
from gustline.plans.sql_parts import band, number
from gustline.sources.tables import read_table, table_path, write_table
from gustline.sources.topic import Topic, message_text, replay
from gustline.spec import (
    COLUMN_KIND,
    MESSAGE_SCHEMA,
    PLAIN_FIELDS,
    POWER,
    SIGNALS,
    STATUS_COLUMN,
    WIRE_FIELDS,
    readings_schema,
)
from gustline.streaming.sinks import run_to_end
from gustline.workspace import fresh_path

AUDIT_NOW = dt.datetime(2019, 2, 1, 12, 0, tzinfo=dt.timezone.utc)
# Day-month-year prefixes, year 0 excluded: it names no calendar date.
DATE_PREFIX_SQL = r"'^ *([0-9]{1,2} [0-9]{1,2} ([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3}))'"
TS_PREFIX_SQL = (r"'^ *([0-9]{1,2} [0-9]{1,2} ([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})"
                 r" [0-9]{1,2}:[0-9]{1,2})'")


def logger_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "scada_export"))


def telemetry_topic(folder: str) -> Topic:
    """The telemetry topic stored as the ``wind_messages`` table."""
    return Topic.files(table_path(folder, "wind_messages"))


PARSE_SIGNAL_DATE_SQL = f"""
SELECT date_time,
       CAST(try_strptime(regexp_extract(date_time, {DATE_PREFIX_SQL}, 1), '%d %m %Y') AS DATE) AS signal_date
FROM (SELECT DISTINCT date_time FROM scada_export) AS t
"""


def parse_signal_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct logger time text with the date it names."""
    texts = logger_rows(spark, folder).select("date_time").distinct()
    return texts.select("date_time", signal_date("date_time").alias("signal_date"))


PARSE_SIGNAL_TS_SQL = f"""
SELECT date_time,
       try_strptime(regexp_extract(date_time, {TS_PREFIX_SQL}, 1), '%d %m %Y %H:%M') AT TIME ZONE 'UTC'
         AS signal_ts
FROM (SELECT DISTINCT date_time FROM scada_export) AS t
"""


def parse_signal_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct logger time text with the UTC minute it names."""
    texts = logger_rows(spark, folder).select("date_time").distinct()
    return texts.select("date_time", signal_ts("date_time").alias("signal_ts"))


FLATTEN_SIGNALS_SQL = """
SELECT lv_activepower_kw AS ActivePower_kW, wind_speed_m_s AS WindSpeed_m_s,
       theoretical_power_curve_kwh AS PowerCurve_kWh, wind_direction_deg AS WindDirection_deg
FROM scada_export
"""


def flatten_signals(spark: SparkSession, folder: str) -> DataFrame:
    """The four logger measures under storage-safe names, text unchanged."""
    return lift_signals(logger_rows(spark, folder), struct=None, names="plain")


def _json_object_sql(pairs) -> str:
    """SQL for one JSON object per row: a key per non-NULL cell, in column order."""
    members = ", ".join(f"""'"{wire}":' || to_json({plain})""" for plain, wire in pairs)
    return f"'{{' || concat_ws(',', {members}) || '}}'"


LOGGER_JSON_SQL = _json_object_sql(zip(PLAIN_FIELDS, WIRE_FIELDS))

JSON_ENCODE_ROWS_SQL = f"SELECT {LOGGER_JSON_SQL} AS value FROM scada_export"


def json_encode_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON object per logger row, keyed by wire names in column order."""
    return jobs.logger_messages(logger_rows(spark, folder), names="plain")


AUDIT_STAMP_SQL = """
SELECT *, DATE '2019-02-01' AS create_date, TIMESTAMPTZ '2019-02-01 12:00:00+00' AS create_ts
FROM scada_export
"""


def audit_stamp(spark: SparkSession, folder: str, now: dt.datetime | None = AUDIT_NOW) -> DataFrame:
    """Logger rows stamped with one ingest date and time."""
    rows = logger_rows(spark, folder)
    return with_audit(rows, now).select(*rows.columns, "create_date", "create_ts")


def csv_to_readings_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Logger rows loaded straight into a new readings table in one batch, read back."""
    table = fresh_path(spark, "readings-batch")
    jobs.load_logger_rows(logger_rows(spark, folder), table, names="plain")
    return read_table(spark, table, schema=readings_schema())


def topic_to_hourly_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly features straight from the topic's records, without a readings table."""
    readings = readings_from_records(replay(spark, telemetry_topic(folder)))
    return jobs.hourly_features(readings, mapping(spark, folder, COLUMN_KIND))


def hourly_features_by_sender(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means and band per sender (the record key as text) straight from the topic.

    One row per (sender, date, hour); keyless records form their own sender
    group.  A sender holding a large share of all records is reduced to one
    row per task before the shuffle, like any other hot key.
    """
    records = replay(spark, telemetry_topic(folder)).withColumn("sender", F.col("key").cast("string"))
    readings = readings_from_records(records, keep=["sender"])
    hourly = hourly_averages_by(readings, ["sender"], names=[s.feature for s in SIGNALS])
    return with_band(hourly, power=POWER.feature, out=STATUS_COLUMN)


REPLAY_TOPIC_MESSAGES_SQL = 'SELECT "partition", "offset", decode(value) AS message FROM wind_messages'


def replay_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the topic, earliest to latest, payload as text."""
    return message_text(replay(spark, telemetry_topic(folder)))


def json_decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's five wire fields as decoded from its JSON payload."""
    records = replay(spark, telemetry_topic(folder))
    decoded = records.select("partition", "offset", decode("value").alias("data"))
    return decoded.select("partition", "offset",
                          *[F.col("data").getField(f.name).alias(f.name) for f in MESSAGE_SCHEMA.fields])


def _wire_field(name: str) -> str:
    return f"json_extract_string(o, '$.\"{name}\"')"


# Payloads that are one JSON object, else NULL; fields of anything else are NULL.
DECODED_MESSAGES_SQL = f"""
SELECT {_wire_field('Date/Time')} AS t, {_wire_field('LV ActivePower (kW)')} AS p,
       {_wire_field('Wind Speed (m/s)')} AS s, {_wire_field('Theoretical_Power_Curve (KWh)')} AS c,
       {_wire_field('Wind Direction (°)')} AS d
FROM (
  SELECT CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
  FROM (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j FROM wind_messages) AS v
) AS m
"""

TOPIC_TO_HOURLY_FEATURES_SQL = f"""
SELECT signal_date, hour,
       avg(p) AS active_power_average, avg(s) AS wind_speed_average,
       avg(c) AS theo_power_curve_average, avg(d) AS wind_direction_average,
       {band('avg(p)')} AS generation_status
FROM (
  SELECT CAST(try_strptime(regexp_extract(t, {DATE_PREFIX_SQL}, 1), '%d %m %Y') AS DATE) AS signal_date,
         CAST(hour(try_strptime(regexp_extract(t, {TS_PREFIX_SQL}, 1), '%d %m %Y %H:%M')) AS INTEGER) AS hour,
         {number('p')} AS p, {number('s')} AS s, {number('c')} AS c, {number('d')} AS d
  FROM ({DECODED_MESSAGES_SQL}) AS f
) AS r
GROUP BY 1, 2
"""

_OBJECTS_SQL = """
SELECT "partition", "offset", key, "timestamp", value,
       CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j FROM wind_messages) AS v
"""

QUARANTINE_UNDECODABLE_MESSAGES_SQL = f"""
SELECT "partition", "offset", CAST(key AS VARCHAR) AS key_text, "timestamp", decode(value) AS message
FROM ({_OBJECTS_SQL}) AS m
WHERE coalesce({_wire_field('Date/Time')}, {_wire_field('LV ActivePower (kW)')}, {_wire_field('Wind Speed (m/s)')},
               {_wire_field('Theoretical_Power_Curve (KWh)')}, {_wire_field('Wind Direction (°)')}) IS NULL
"""



def quarantine_undecodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records without any wire field, written to a quarantine table and read back."""
    table = fresh_path(spark, "quarantine")
    write_table(undecodable_records(replay(spark, telemetry_topic(folder))), table)
    return read_table(spark, table)


def ingest_topic(spark: SparkSession, topic: Topic, name: str = "readings") -> DataFrame:
    """Stream a topic into a new readings table until caught up; the table read back."""
    table, checkpoint = fresh_path(spark, name), fresh_path(spark, f"{name}-checkpoint")
    run_to_end(jobs.run_ingest(spark, topic, table, checkpoint))
    return read_table(spark, table, schema=readings_schema())


def ingest_messages_to_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The telemetry topic streamed into a new readings table, read back."""
    return ingest_topic(spark, telemetry_topic(folder))


def publish_csv_files(spark: SparkSession, csv_path: str) -> DataFrame:
    """Publish logger CSV files to a new file topic; its records' keys and values."""
    topic = Topic.files(fresh_path(spark, "topic"))
    jobs.run_publish(spark, csv_path, topic)
    return replay(spark, topic).select("key", "value")


def csv_files_to_readings(spark: SparkSession, csv_path: str) -> DataFrame:
    """Publish logger CSV files to a new topic, then stream it into a readings table."""
    topic = Topic.files(fresh_path(spark, "topic"))
    jobs.run_publish(spark, csv_path, topic)
    return ingest_topic(spark, topic)


# Column names of logger rows as CSV files carry them, for writers of such files.
CSV_HEADER = dict(zip(PLAIN_FIELDS, WIRE_FIELDS))



HOURLY_FEATURES_BY_SENDER_SQL = f"""
SELECT sender, signal_date, hour,
       avg(p) AS active_power_average, avg(s) AS wind_speed_average,
       avg(c) AS theo_power_curve_average, avg(d) AS wind_direction_average,
       {band('avg(p)')} AS generation_status
FROM (
  SELECT CAST(key AS VARCHAR) AS sender,
         CAST(try_strptime(regexp_extract(t, {DATE_PREFIX_SQL}, 1), '%d %m %Y') AS DATE) AS signal_date,
         CAST(hour(try_strptime(regexp_extract(t, {TS_PREFIX_SQL}, 1), '%d %m %Y %H:%M')) AS INTEGER) AS hour,
         {number('p')} AS p, {number('s')} AS s, {number('c')} AS c, {number('d')} AS d
  FROM (
    SELECT key, {_wire_field('Date/Time')} AS t, {_wire_field('LV ActivePower (kW)')} AS p,
           {_wire_field('Wind Speed (m/s)')} AS s, {_wire_field('Theoretical_Power_Curve (KWh)')} AS c,
           {_wire_field('Wind Direction (°)')} AS d
    FROM ({_OBJECTS_SQL}) AS m
  ) AS f
) AS r
GROUP BY 1, 2, 3
"""
