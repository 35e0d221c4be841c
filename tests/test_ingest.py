"""Streaming ingest over a topic of many files: bounded batches, one clock per batch, stop and resume."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from gustline.operators.projections import readings_from_records
from gustline.plans import jobs
from gustline.plans.ingest_queries import telemetry_topic
from gustline.sources.topic import Topic, replay
from gustline.streaming.sources import kafka_options
from gustline.streaming.sinks import run_to_end
from gustline.workspace import fresh_path
from tests.conftest import tables_dir

CLOCK = ("create_date", "create_ts")


@pytest.fixture(scope="module")
def topic(spark):
    records = replay(spark, telemetry_topic(tables_dir("sf0.01")))
    path = fresh_path(spark, "test-topic-files")
    records.repartition(10).write.parquet(path)
    return Topic.files(path), records.count()


def test_batches_are_bounded_and_stamped_once(spark, topic):
    files, total = topic
    table, checkpoint = fresh_path(spark, "test-ingest"), fresh_path(spark, "test-ingest-checkpoint")
    run_to_end(jobs.run_ingest(spark, files, table, checkpoint, max_per_trigger=3))
    stored = spark.read.parquet(table)
    assert stored.count() == total
    assert stored.select("create_ts").distinct().count() == 4
    assert stored.where(F.to_date("create_ts") != F.col("create_date")).count() == 0


def test_stop_mid_stream_then_resume(spark, topic):
    files, total = topic
    table, checkpoint = fresh_path(spark, "test-resume"), fresh_path(spark, "test-resume-checkpoint")
    query = jobs.run_ingest(spark, files, table, checkpoint, trigger="2 seconds", max_per_trigger=2)
    deadline = time.time() + 120
    while query.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    partial = spark.read.parquet(table).count()
    assert 0 < partial <= total
    run_to_end(jobs.run_ingest(spark, files, table, checkpoint, max_per_trigger=2))
    stored = spark.read.parquet(table)
    assert stored.count() == total
    expected = readings_from_records(replay(spark, files)).drop(*CLOCK)
    assert stored.drop(*CLOCK).exceptAll(expected).count() == 0
    assert expected.exceptAll(stored.drop(*CLOCK)).count() == 0


def test_kafka_streams_are_bounded_and_start_at_the_first_record():
    # Made-up broker address; only the options are looked at.
    topic = Topic.kafka("broker.invalid:9092", "turbine-telemetry")
    assert kafka_options(topic) == {
        "kafka.bootstrap.servers": "broker.invalid:9092", "subscribe": "turbine-telemetry",
        "startingOffsets": "earliest", "maxOffsetsPerTrigger": "10000000",
    }
    assert kafka_options(topic, "latest", 5)["maxOffsetsPerTrigger"] == "5"
