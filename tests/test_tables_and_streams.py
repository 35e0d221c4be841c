"""Stored tables, the incremental feature store and the streams, against batch results."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gustline.operators.aggregates import daily_distinct
from gustline.plans import jobs
from gustline.plans import job_queries, readings_queries, stream_queries
from gustline.plans.readings_queries import DEFAULT_CUT, mapping, readings_table
from gustline.sources.tables import read_table, write_table
from gustline.spec import COLUMN_KIND
from gustline.workspace import fresh_path
from tests.compare import assert_same_rows, normalised, plan_text
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.01")


def rows(df):
    return normalised(tuple(r) for r in df.collect())


def test_create_once_refuses_second_write(spark, folder):
    readings = readings_table(spark, folder)
    path = fresh_path(spark, "test-create")
    first = readings.where(F.col("signal_date") < F.lit(dt.date(2018, 2, 1)))
    write_table(first, path)
    with pytest.raises(Exception, match="(?i)already exists"):
        write_table(readings, path)
    assert rows(read_table(spark, path)) == rows(first)


def test_overwrite_replaces_whole_table(spark, folder):
    readings = readings_table(spark, folder)
    path = fresh_path(spark, "test-overwrite")
    write_table(readings, path)
    newer = readings.where(F.col("signal_date").isNull())
    write_table(newer, path, mode="overwrite")
    write_table(newer, path, mode="overwrite")
    assert rows(read_table(spark, path)) == rows(newer)


def test_date_partitions_and_pruning(spark, folder):
    readings = readings_table(spark, folder)
    path = fresh_path(spark, "test-by-date")
    jobs.write_readings_by_date(readings, path)
    local = path.removeprefix("file:")
    folders = [d for d in os.listdir(local) if d.startswith("signal_date=")]
    assert "signal_date=__HIVE_DEFAULT_PARTITION__" in folders
    assert len(folders) == readings.select("signal_date").distinct().count()
    day = dt.date(2018, 1, 1)
    one_day = job_queries.readings_of_day(spark, path, day)
    plan = plan_text(one_day)
    assert "PartitionFilters: [isnotnull(signal_date" in plan and "= 2018-01-01)]" in plan
    assert rows(one_day) == rows(readings_queries.day_filter(spark, folder, day))
    back = jobs.read_readings_by_date(spark, path)
    assert back.schema == readings.schema
    assert rows(back) == rows(readings)


def test_upsert_equals_full_refresh(spark, folder):
    readings = readings_table(spark, folder)
    column_mapping = mapping(spark, folder, COLUMN_KIND)
    store = fresh_path(spark, "test-store")
    old = readings.where(F.col("create_ts") < F.lit(DEFAULT_CUT))
    jobs.build_feature_store(old, column_mapping, store)
    local = store.removeprefix("file:")
    before = {d for d in os.listdir(local) if d.startswith("signal_month=")}
    new_months = {r[0] for r in readings.where(F.col("create_ts") >= F.lit(DEFAULT_CUT))
                  .select(F.trunc("signal_date", "month")).distinct().collect()}
    untouched = sorted(d for d in before if d != "signal_month=__HIVE_DEFAULT_PARTITION__"
                       and dt.date.fromisoformat(d.split("=")[1]) not in new_months)
    stamps = {d: {f: os.path.getmtime(os.path.join(local, d, f)) for f in os.listdir(os.path.join(local, d))}
              for d in untouched}
    merged = jobs.upsert_hourly_features(spark, readings, column_mapping, store, DEFAULT_CUT)
    assert_same_rows(merged, jobs.hourly_features(readings, column_mapping))
    after = {d for d in os.listdir(local) if d.startswith("signal_month=")}
    assert before <= after
    for d, files in stamps.items():
        assert {f: os.path.getmtime(os.path.join(local, d, f)) for f in os.listdir(os.path.join(local, d))} == files


def test_upsert_leaves_untouched_months(spark, folder):
    readings = readings_table(spark, folder)
    column_mapping = mapping(spark, folder, COLUMN_KIND)
    store = fresh_path(spark, "test-store-months")
    jobs.build_feature_store(readings, column_mapping, store)
    local = store.removeprefix("file:")
    january = os.path.join(local, "signal_month=2018-01-01")
    stamps = {f: os.path.getmtime(os.path.join(january, f)) for f in os.listdir(january)}
    later = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up late readings for one June hour, ingested after every stored row.
    extra = spark.createDataFrame(
        [(dt.date(2018, 6, 3), dt.datetime(2018, 6, 3, 5, 10), dt.date(2030, 1, 1), later, "5000", "1", "1", "1")],
        readings.schema)
    merged = jobs.upsert_hourly_features(spark, readings.unionByName(extra), column_mapping, store, later)
    assert {f: os.path.getmtime(os.path.join(january, f)) for f in os.listdir(january)} == stamps
    assert_same_rows(merged, jobs.hourly_features(readings.unionByName(extra), column_mapping))


def test_stream_copy_equals_table(spark, folder):
    assert rows(stream_queries.stream_copy_readings(spark, folder)) == rows(readings_table(spark, folder))


def test_stream_hourly_equals_batch(spark, folder):
    assert_same_rows(stream_queries.stream_hourly_averages(spark, folder),
                     readings_queries.hourly_signal_averages(spark, folder))


def test_stream_labels_equal_batch(spark, folder):
    assert rows(stream_queries.stream_label_signals(spark, folder)) == rows(
        jobs.labelled_signals(readings_table(spark, folder), mapping(spark, folder, "wire")))


def test_stream_values_equal_replay(spark, folder):
    from gustline.plans.ingest_queries import replay_topic_messages
    assert rows(stream_queries.stream_subscribe_values(spark, folder)) == rows(replay_topic_messages(spark, folder))


@pytest.mark.parametrize("approx", ["batch", "stream"])
def test_approx_distinct_within_bounds(spark, folder, approx):
    exact = {r[0]: r[1] for r in daily_distinct(readings_table(spark, folder)).collect()}
    query = readings_queries.daily_distinct_timestamps_approx if approx == "batch" \
        else stream_queries.stream_daily_distinct_approx
    estimate = {r[0]: r[1] for r in query(spark, folder).collect()}
    assert set(estimate) == set(exact)
    errors = []
    for day, count in exact.items():
        if count == 0:
            assert estimate[day] == 0
            continue
        err = abs(estimate[day] - count) / count
        assert err <= 0.25
        errors.append(err)
    assert sum(errors) / len(errors) <= 0.05


def test_stream_rerun_adds_nothing(spark, folder):
    from gustline.streaming.sinks import append_stream, run_to_end
    from gustline.streaming.sources import stream_table
    from gustline.sources.tables import table_path
    table, checkpoint = fresh_path(spark, "test-copy"), fresh_path(spark, "test-copy-checkpoint")
    source = table_path(folder, "wind_readings")
    run_to_end(append_stream(stream_table(spark, source), table, checkpoint))
    run_to_end(append_stream(stream_table(spark, source), table, checkpoint))
    assert spark.read.parquet(table).count() == readings_table(spark, folder).count()


def test_job_reports_equal_standalone_queries(spark, folder):
    from tests.compare import assert_same

    readings = readings_table(spark, folder)
    report = jobs.run_signal_report(spark, readings, mapping(spark, folder, "wire"), fresh_path(spark, "test-report"))
    assert_same(report.daily, readings_queries.DAILY_DISTINCT_TIMESTAMPS_SQL, folder)
    assert_same(report.hourly, readings_queries.HOURLY_SIGNAL_AVERAGES_SQL, folder)
    refresh = jobs.run_hourly_features(spark, readings, mapping(spark, folder, COLUMN_KIND),
                                       fresh_path(spark, "test-refresh"))
    assert_same(refresh.daily, readings_queries.DAILY_DISTINCT_TIMESTAMPS_SQL, folder)
    assert_same(refresh.features, readings_queries.RENAME_BY_MAPPING_SQL, folder)


def test_topic_features_equal_features_of_ingested_table(spark, folder):
    from gustline.plans import ingest_queries

    ingested = ingest_queries.ingest_messages_to_readings(spark, folder)
    assert_same_rows(ingest_queries.topic_to_hourly_features(spark, folder),
                     jobs.hourly_features(ingested, mapping(spark, folder, COLUMN_KIND)))


def test_streamed_aggregates_take_late_rows_across_batches(spark, folder):
    from gustline.operators.aggregates import daily_distinct_approx, hourly_averages
    from gustline.streaming.sinks import run_to_end, snapshot_stream
    from gustline.streaming.sources import stream_table

    readings = readings_table(spark, folder)
    staged = fresh_path(spark, "test-late-files")
    # Four files in ingest order, so later files carry late rows for hours seen before.
    for quarter in range(4):
        lo, hi = dt.datetime(2018, 1, 1) + dt.timedelta(days=91 * quarter), dt.datetime(2018, 1, 1) + \
            dt.timedelta(days=91 * (quarter + 1) if quarter < 3 else 10_000)
        readings.where((F.col("create_ts") >= F.lit(lo)) & (F.col("create_ts") < F.lit(hi))) \
            .coalesce(1).write.mode("append").parquet(staged)
    stream = stream_table(spark, staged, max_files_per_trigger=1)
    hourly_path, ck = fresh_path(spark, "test-late-hourly"), fresh_path(spark, "test-late-hourly-checkpoint")
    query = run_to_end(snapshot_stream(hourly_averages(stream), hourly_path, ck))
    assert len(query.recentProgress) >= 4
    assert_same_rows(spark.read.parquet(hourly_path), hourly_averages(readings))
    approx_path, ck2 = fresh_path(spark, "test-late-approx"), fresh_path(spark, "test-late-approx-checkpoint")
    run_to_end(snapshot_stream(daily_distinct_approx(stream), approx_path, ck2))
    assert spark.read.parquet(approx_path).count() == readings.select("signal_date").distinct().count()


def test_streamed_salted_label_join_equals_batch(spark, folder):
    from gustline.operators.joins import label_signals
    from gustline.operators.projections import signals_long
    from gustline.sources.tables import table_path
    from gustline.streaming.sinks import append_stream, run_to_end
    from gustline.streaming.sources import stream_table

    wire = mapping(spark, folder, "wire")
    stream = label_signals(signals_long(stream_table(spark, table_path(folder, "wind_readings"))), wire,
                           broadcast_max_rows=0, salts=8)
    table, checkpoint = fresh_path(spark, "test-salted"), fresh_path(spark, "test-salted-checkpoint")
    run_to_end(append_stream(stream, table, checkpoint))
    batch = label_signals(signals_long(readings_table(spark, folder)), wire)
    assert rows(spark.read.parquet(table)) == rows(batch)
