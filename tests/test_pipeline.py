"""The jobs chained as a data team runs them: publish, ingest, refresh features, train, predict."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gustline.plans import jobs
from gustline.sources.mappings import load_mapping
from gustline.sources.tables import table_path
from gustline.sources.topic import Topic
from gustline.spec import PLAIN_FIELDS, WIRE_FIELDS
from gustline.streaming.sinks import run_to_end
from gustline.workspace import fresh_path
from tests.compare import assert_same_rows
from tests.conftest import tables_dir


def test_publish_ingest_refresh_train(spark):
    folder = tables_dir("sf0.01")
    exports = spark.read.parquet(table_path(folder, "scada_export"))
    csv_path = fresh_path(spark, "pipeline-csv")
    (exports.select(*[F.col(p).alias(w) for p, w in zip(PLAIN_FIELDS, WIRE_FIELDS)])
            .write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(csv_path))

    topic = Topic.files(fresh_path(spark, "pipeline-topic"))
    jobs.run_publish(spark, csv_path, topic)
    readings_path, checkpoint = fresh_path(spark, "pipeline-readings"), fresh_path(spark, "pipeline-checkpoint")
    run_to_end(jobs.run_ingest(spark, topic, readings_path, checkpoint, partition_by=("create_date",)))
    readings = spark.read.parquet(readings_path)
    assert readings.count() == exports.count()

    columns = load_mapping(spark, table_path(folder, "signal_names"), kind="column")
    out = fresh_path(spark, "pipeline-features")
    first = jobs.run_hourly_features(spark, readings, columns, out).features.collect()
    refresh = jobs.run_hourly_features(spark, readings, columns, out)
    assert_same_rows(first, refresh.features)
    assert_same_rows(refresh.features, jobs.hourly_features(readings, columns))

    day = dt.date(2018, 3, 5)
    run = jobs.run_power_model(refresh.features, day, out_dir=fresh_path(spark, "pipeline-model"))
    metrics = run.metrics.first()
    assert metrics.test_rows > 0 and metrics.rmse >= metrics.mae >= 0
    predicted = run.day_predictions
    assert predicted.where(F.col("signal_date") != F.lit(day)).count() == 0
    assert predicted.count() == run.split.where(F.col("signal_date") == F.lit(day)).count()
