"""Physical plans: broadcast join, pushed filters, pruned columns, no Python in the plan."""

from __future__ import annotations

import re

import pytest

from gustline.ml.power_model import predict_day, train
from gustline.plans import jobs
from gustline.plans import ingest_queries, readings_queries
from gustline.plans.readings_queries import mapping, readings_table
from gustline.sources.tables import read_table, write_table
from gustline.spec import COLUMN_KIND
from gustline.workspace import fresh_path
from tests.compare import plan_text
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BATCH_QUERIES = [
    readings_queries.daily_distinct_timestamps, readings_queries.daily_distinct_timestamps_approx,
    readings_queries.hourly_signal_averages, readings_queries.band_readings, readings_queries.band_hourly,
    readings_queries.rename_by_mapping, readings_queries.signals_long, readings_queries.label_signals,
    readings_queries.day_filter, readings_queries.hourly_band_counts, readings_queries.reading_band_counts,
    readings_queries.hours_changed_since, readings_queries.ingest_quality_counts,
    readings_queries.measure_coercion, readings_queries.hour_of_day,
    ingest_queries.parse_signal_date, ingest_queries.parse_signal_ts, ingest_queries.json_encode_rows,
    ingest_queries.topic_to_hourly_features, ingest_queries.replay_topic_messages,
]


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.001")


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plan(spark, folder, query):
    plan = plan_text(query(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_label_join_broadcasts_mapping(spark, folder):
    plan = plan_text(readings_queries.label_signals(spark, folder))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan and "BuildRight" in plan
    assert "SortMergeJoin" not in plan


def test_label_join_salted_path_matches_broadcast(spark, folder):
    from gustline.operators.joins import label_signals
    from gustline.operators.projections import signals_long
    long = signals_long(readings_table(spark, folder))
    wire = mapping(spark, folder, "wire")
    broadcast = sorted(map(repr, label_signals(long, wire).collect()))
    shuffled_df = label_signals(long, wire, broadcast_max_rows=0, salts=4)
    assert "BroadcastHashJoin" not in plan_text(shuffled_df) or "_salt" in plan_text(shuffled_df)
    assert sorted(map(repr, shuffled_df.collect())) == broadcast


def test_day_filter_reaches_scan(spark, folder):
    plan = plan_text(readings_queries.day_filter(spark, folder))
    assert re.search(r"PushedFilters: \[IsNotNull\(signal_date\), EqualTo\(signal_date,2018-01-01\)\]", plan)


def test_daily_count_reads_two_columns(spark, folder):
    plan = plan_text(readings_queries.daily_distinct_timestamps(spark, folder))
    assert "ReadSchema: struct<signal_date:date,signal_ts:timestamp>" in plan


def test_hourly_aggregate_is_partial_then_final(spark, folder):
    plan = plan_text(readings_queries.hourly_signal_averages(spark, folder))
    tree = plan.split("\n\n")[0]
    assert tree.count("HashAggregate") == 2 and tree.count("Exchange") == 1
    assert "partial_avg" in plan


def test_cut_reaches_scan(spark, folder):
    plan = plan_text(readings_queries.hours_changed_since(spark, folder))
    assert "GreaterThanOrEqual(create_ts," in plan


def test_day_predictions_filter_before_model(spark, folder):
    features = jobs.hourly_features(readings_table(spark, folder), mapping(spark, folder, COLUMN_KIND))
    path = fresh_path(spark, "plan-features")
    write_table(features, path)
    stored = read_table(spark, path)
    model, _ = train(stored)
    plan = plan_text(predict_day(model, stored, "2018-01-01"))
    assert "EqualTo(signal_date,2018-01-01)" in plan


def test_upsert_reads_new_readings_through_a_pushed_cut(spark, folder):
    from pyspark.sql import functions as F

    from gustline.operators.aggregates import hourly_state
    from gustline.plans.readings_queries import DEFAULT_CUT

    fresh = readings_table(spark, folder).where(F.col("create_ts") >= F.lit(DEFAULT_CUT))
    assert "GreaterThanOrEqual(create_ts," in plan_text(hourly_state(fresh))


def test_ingest_by_create_date_prunes_old_ingests(spark):
    from pyspark.sql import functions as F

    from gustline.plans.ingest_queries import telemetry_topic
    from gustline.streaming.sinks import run_to_end

    table, checkpoint = fresh_path(spark, "plan-ingest"), fresh_path(spark, "plan-ingest-checkpoint")
    run_to_end(jobs.run_ingest(spark, telemetry_topic(tables_dir("sf0.001")), table, checkpoint,
                               partition_by=("create_date",)))
    recent = spark.read.parquet(table).where(F.col("create_date") >= F.current_date())
    assert "PartitionFilters: [isnotnull(create_date" in plan_text(recent)
    assert recent.count() == spark.read.parquet(table).count()


def test_merge_reads_only_touched_months(spark, folder):
    from pyspark.sql import functions as F

    from gustline.operators.aggregates import hourly_state
    from gustline.plans.readings_queries import DEFAULT_CUT

    readings = readings_table(spark, folder)
    store = fresh_path(spark, "plan-store")
    jobs.build_feature_store(readings.where(F.col("create_ts") < F.lit(DEFAULT_CUT)),
                             mapping(spark, folder, COLUMN_KIND), store)
    new_state = hourly_state(readings.where(F.col("create_ts") >= F.lit(DEFAULT_CUT)))
    plan = plan_text(jobs.touched_partials(read_table(spark, store), new_state))
    assert "dynamicpruningexpression(signal_month" in plan
