"""Named queries over a folder of tables: continuous versions of the jobs.

Each query starts a stream over a table or the topic, lets it catch up
(``availableNow``), and returns what its sink holds.  Sinks and checkpoints
live in fresh folders under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import aggregates as agg
from gustline.plans import jobs
from gustline.plans.ingest_queries import REPLAY_TOPIC_MESSAGES_SQL, telemetry_topic
from gustline.plans.job_queries import SIGNAL_REPORT_SQL
from gustline.plans.readings_queries import (
    HOURLY_SIGNAL_AVERAGES_SQL,
    INGEST_QUALITY_COUNTS_SQL,
    TABLE_SCAN_READINGS_SQL,
    mapping,
)
from gustline.sources.tables import read_table, table_path
from gustline.sources.topic import message_text, unique_records
from gustline.plans.sql_parts import HOURLY_FEATURES
from gustline.spec import COLUMN_KIND, WIRE_KIND
from gustline.streaming.sinks import append_stream, run_to_end, snapshot_stream
from gustline.streaming.sources import stream_table, subscribe
from gustline.workspace import fresh_path


def _readings_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, table_path(folder, "wind_readings"))


def _append(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    table, checkpoint = fresh_path(spark, name), fresh_path(spark, f"{name}-checkpoint")
    run_to_end(append_stream(stream, table, checkpoint))
    return read_table(spark, table)


def _snapshot(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    table, checkpoint = fresh_path(spark, name), fresh_path(spark, f"{name}-checkpoint")
    run_to_end(snapshot_stream(stream, table, checkpoint))
    return read_table(spark, table)


STREAM_SUBSCRIBE_VALUES_SQL = REPLAY_TOPIC_MESSAGES_SQL
STREAM_COPY_READINGS_SQL = TABLE_SCAN_READINGS_SQL
STREAM_HOURLY_AVERAGES_SQL = HOURLY_SIGNAL_AVERAGES_SQL
STREAM_LABEL_SIGNALS_SQL = SIGNAL_REPORT_SQL
STREAM_INGEST_QUALITY_COUNTS_SQL = INGEST_QUALITY_COUNTS_SQL


def stream_subscribe_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record's payload, delivered once through a checkpointed stream."""
    return _append(spark, message_text(subscribe(spark, telemetry_topic(folder))), "topic-values")


def stream_copy_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table appended, batch by batch, to a new table."""
    return _append(spark, _readings_stream(spark, folder), "readings-copy")


def stream_hourly_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means kept current as readings stream in, late ones included."""
    return _snapshot(spark, agg.hourly_averages(_readings_stream(spark, folder)), "hourly-averages")


def stream_daily_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reading times per date, kept current as readings stream in."""
    return _snapshot(spark, agg.daily_distinct_approx(_readings_stream(spark, folder)), "daily-distinct-approx")


def stream_label_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Banded, labelled signal rows appended continuously from the readings stream."""
    labelled = jobs.labelled_signals(_readings_stream(spark, folder), mapping(spark, folder, WIRE_KIND))
    return _append(spark, labelled, "labelled-signals")


def stream_ingest_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest date, rows lacking a readable date, time or measure, kept current as readings stream in."""
    return _snapshot(spark, agg.ingest_quality_counts(_readings_stream(spark, folder)), "ingest-quality")


STREAM_HOURLY_FEATURES_SQL = HOURLY_FEATURES


def stream_hourly_features(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly feature table, kept current as readings stream in, late ones included."""
    features = jobs.hourly_features(_readings_stream(spark, folder), mapping(spark, folder, COLUMN_KIND))
    return _snapshot(spark, features, "hourly-features")


STREAM_UNIQUE_MESSAGES_SQL = """
SELECT decode(key) AS key_text, decode(value) AS message FROM (SELECT DISTINCT key, value FROM wind_messages) AS m
"""


def stream_unique_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the topic once, although producers send some records again."""
    unique = unique_records(subscribe(spark, telemetry_topic(folder)))
    texts = unique.select(F.col("key").cast("string").alias("key_text"), F.col("value").cast("string").alias("message"))
    return _append(spark, texts, "unique-messages")
