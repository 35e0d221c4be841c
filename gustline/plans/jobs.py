"""End-to-end jobs: publish, ingest, report, refresh features, train the model.

Each job takes its inputs as DataFrames or paths and writes its outputs as
tables, so jobs compose through storage the way separate applications do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from gustline.functions.messages import encode_messages
from gustline.ml.power_model import REG_PARAM, PowerModel, evaluate, predict_day, train
from gustline.functions.timeparse import hour_of_day
from gustline.operators.aggregates import (
    daily_distinct_from_state,
    hourly_averages,
    hourly_state,
    merged_state,
    ingested_since,
    report_state,
    state_means,
)
from gustline.operators.joins import label_signals
from gustline.operators.projections import (
    readings_from_logger_rows,
    readings_from_records,
    signals_long,
    with_band,
)
from gustline.operators.renames import rename_columns
from gustline.sources.csv import read_csv
from gustline.sources.tables import DEFAULT_FORMAT, read_table, replace_partitions, write_table
from gustline.sources.topic import Topic, publish
from gustline.spec import (
    BAND_COLUMN,
    MODEL_FEATURES,
    PLAIN_FIELDS,
    POWER,
    READINGS_COLUMNS,
    SIGNALS,
    TIME_COLUMNS,
    WIRE_FIELDS,
)
from gustline.streaming.sinks import append_stream
from gustline.streaming.sources import subscribe
from gustline.workspace import fresh_path, stable

FEATURE_COLUMNS = (
    "signal_date", "hour", "active_power_average", "wind_speed_average",
    "theo_power_curve_average", "wind_direction_average", "generation_status",
)
LABELLED_COLUMNS = TIME_COLUMNS + (BAND_COLUMN, "signal_value", "signal_name")


# Publishing and ingest ---------------------------------------------------------


def logger_messages(rows: DataFrame, names: str = "wire") -> DataFrame:
    """``value``: one JSON object per logger row, keyed by wire names in column order.

    ``rows`` holds the five logger columns under ``wire`` names (as a CSV
    header gives them) or ``plain`` names, which are mapped back to wire names.
    """
    if names == "plain":
        rows = rows.select(*[F.col(p).alias(w) for p, w in zip(PLAIN_FIELDS, WIRE_FIELDS)])
    return encode_messages(rows)


def run_publish(spark: SparkSession, csv_path: str, topic: Topic, multi_line: bool = True) -> None:
    """Publish every row of the CSV files at ``csv_path`` as one keyless JSON message.

    Without ``multi_line``, several tasks can share one large file; its cells
    must then hold no line breaks.
    """
    publish(encode_messages(read_csv(spark, csv_path, multi_line)), topic)


def ingest_stream(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """The readings stream of a topic: decoded, parsed, typed and stamped per micro-batch."""
    return readings_from_records(subscribe(spark, topic, "earliest", max_per_trigger))


def run_ingest(spark: SparkSession, topic: Topic, table: str, checkpoint: str,
               fmt: str = DEFAULT_FORMAT, trigger: str | None = "available_now",
               max_per_trigger: int | None = None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Stream ``topic`` into the readings table at ``table``.

    Every record gives one reading.  The checkpoint makes restarts resume after
    the last committed batch; ``trigger="available_now"`` stops once the
    records present at start are stored, another trigger runs until stopped.
    ``partition_by=("create_date",)`` lays the table out by ingest date, so
    jobs that read only recent ingests skip the older folders.
    """
    return append_stream(ingest_stream(spark, topic, max_per_trigger), table, checkpoint, fmt, trigger,
                         partition_by=partition_by)


def load_logger_rows(rows: DataFrame, table: str, names: str = "plain",
                     fmt: str = DEFAULT_FORMAT, now: dt.datetime | None = None) -> None:
    """Append logger rows to the readings table in one batch, without a topic.

    Rows come out as the streaming route makes them; ``create_ts`` is one
    clock value for the whole load.
    """
    write_table(readings_from_logger_rows(rows, names, now), table, fmt, mode="append")


# Reports and features ------------------------------------------------------------


def hourly_features(readings: DataFrame, column_mapping: DataFrame) -> DataFrame:
    """The hourly feature table: means per date and hour, a power band, mapped names.

    The means are first named as Spark would name unaliased averages
    (``avg(ActivePower_kW)`` and so on) and the band ``generation_indicator``,
    so a mapping keyed by those names renames them.
    """
    hourly = hourly_averages(readings, names=[s.generated_avg for s in SIGNALS])
    banded = with_band(hourly, power=POWER.generated_avg)
    return rename_columns(banded, column_mapping)


def banded_long(readings: DataFrame) -> DataFrame:
    """Four signal rows per reading, each with the band of the reading's power."""
    return signals_long(with_band(readings), keep=[BAND_COLUMN])


def labelled_signals(readings: DataFrame, wire_mapping: DataFrame) -> DataFrame:
    """Banded long signal rows with their mapped ``signal_name``."""
    labelled = label_signals(banded_long(readings), wire_mapping, keys=[s.wire for s in SIGNALS])
    return labelled.select(*LABELLED_COLUMNS)


@dataclass
class SignalReport:
    daily: DataFrame
    hourly: DataFrame
    labelled: DataFrame


def run_signal_report(spark: SparkSession, readings: DataFrame, wire_mapping: DataFrame,
                      out_dir: str, fmt: str = DEFAULT_FORMAT) -> SignalReport:
    """Report daily distinct times and hourly averages; store the labelled signals.

    Both reports come from one aggregation of the readings, checkpointed
    once (one row per hour); the labelled rows take a second scan.  The two
    reports replace their tables on every run; the labelled table is written
    first, and the job fails before it replaces a report if that table exists.
    """
    state = stable(report_state(readings))
    write_table(labelled_signals(readings, wire_mapping), f"{out_dir}/labelled_signals", fmt, "errorifexists")
    write_table(daily_distinct_from_state(state), f"{out_dir}/daily_distinct_timestamps", fmt, "overwrite")
    write_table(state_means(state), f"{out_dir}/hourly_signal_averages", fmt, "overwrite")
    return SignalReport(
        read_table(spark, f"{out_dir}/daily_distinct_timestamps", fmt),
        read_table(spark, f"{out_dir}/hourly_signal_averages", fmt),
        read_table(spark, f"{out_dir}/labelled_signals", fmt),
    )


@dataclass
class FeatureRefresh:
    daily: DataFrame
    features: DataFrame


def features_from_state(state: DataFrame, column_mapping: DataFrame) -> DataFrame:
    """Hourly features from hourly partials, named as :func:`hourly_features` names them."""
    means = state_means(state, names=[s.generated_avg for s in SIGNALS])
    return rename_columns(with_band(means, power=POWER.generated_avg), column_mapping)


def run_hourly_features(spark: SparkSession, readings: DataFrame, column_mapping: DataFrame,
                        out_dir: str, fmt: str = DEFAULT_FORMAT) -> FeatureRefresh:
    """Report daily distinct times and rebuild the whole hourly feature table.

    One scan of the readings feeds both tables through a checkpointed
    hourly aggregate.  Both tables are overwritten, so a rerun leaves the
    same tables.  A Parquet overwrite replaces the files, so DataFrames read
    from an earlier run must be collected or stored before the rerun; a Delta
    table keeps earlier versions readable.
    """
    state = stable(report_state(readings))
    write_table(daily_distinct_from_state(state), f"{out_dir}/daily_distinct_timestamps", fmt, "overwrite")
    write_table(features_from_state(state, column_mapping), f"{out_dir}/hourly_features", fmt, "overwrite")
    return FeatureRefresh(
        read_table(spark, f"{out_dir}/daily_distinct_timestamps", fmt),
        read_table(spark, f"{out_dir}/hourly_features", fmt),
    )


# Incremental feature store ---------------------------------------------------------


STORE_PARTITION = "signal_month"
INGEST_PARTITION = "ingest_month"


def _ingests_path(path: str) -> str:
    """Where a feature store at ``path`` keeps its partials by ingest date."""
    return f"{path.rstrip('/')}-by-ingest"


def _by_ingest(readings: DataFrame) -> DataFrame:
    """Hourly partials of each ingest date, and the month folder they belong in."""
    return hourly_state(readings, ["create_date"]).withColumn(INGEST_PARTITION, F.trunc("create_date", "month"))


def _with_features(state: DataFrame, column_mapping: DataFrame) -> DataFrame:
    """Partials with the features they give, and the month folder they belong in."""
    with_means = state_means(state, names=[s.generated_avg for s in SIGNALS], keep_state=True)
    named = rename_columns(with_band(with_means, power=POWER.generated_avg), column_mapping)
    return named.withColumn(STORE_PARTITION, F.trunc("signal_date", "month"))


def build_feature_store(readings: DataFrame, column_mapping: DataFrame, path: str,
                        fmt: str = DEFAULT_FORMAT) -> None:
    """Write an hourly feature store: features plus mergeable partials, one folder per month.

    A month of hourly rows is a few hundred rows, so month folders keep files
    well filled while an update still rewrites only the months it touches.
    Rows without a date live in a folder of their own.  A second table beside
    it, ``<path>-by-ingest``, keeps the partials of each ingest date, so a later
    merge need not read old readings again.
    """
    ingests = _ingests_path(path)
    write_table(_by_ingest(readings), ingests, fmt, "errorifexists", partition_by=[INGEST_PARTITION])
    state = merged_state(read_table(readings.sparkSession, ingests, fmt))
    write_table(_with_features(state, column_mapping), path, fmt, "errorifexists", partition_by=[STORE_PARTITION])


def _state_columns() -> set[str]:
    names = {"rows", STORE_PARTITION}
    for s in SIGNALS:
        names |= {f"sum_{s.column}", f"n_{s.column}"}
    return names


def read_feature_store(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The feature columns of a feature store, named as its mapping named them."""
    stored = read_table(spark, path, fmt)
    state = _state_columns()
    return stored.select(*[f"`{c}`" for c in stored.columns if c not in state])


def touched_partials(stored: DataFrame, new_state: DataFrame) -> DataFrame:
    """The stored partials of the months that ``new_state`` touches, and of undated hours.

    The month filter is a semi join on the partition column, which Spark turns
    into dynamic partition pruning: only the touched month folders are read.
    """
    touched = new_state.select(F.trunc("signal_date", "month").alias(STORE_PARTITION)).distinct()
    kept = (stored.join(touched, STORE_PARTITION, "left_semi")
                  .unionByName(stored.where(F.col(STORE_PARTITION).isNull())))
    return kept.select(*new_state.columns)


def _in_touched_hour(hour: Column) -> Column:
    """Whether a row lies in a touched hour; NULL keys match."""
    return F.col("signal_date").eqNullSafe(F.col("touched_date")) & hour.eqNullSafe(F.col("touched_hour"))


def _start_of_day(moment: dt.datetime) -> dt.datetime:
    """Midnight, UTC, of a time that is in UTC unless it names a zone."""
    utc = moment.replace(tzinfo=dt.timezone.utc) if moment.tzinfo is None else moment.astimezone(dt.timezone.utc)
    return utc.replace(hour=0, minute=0, second=0, microsecond=0)


def _replace_ingests(spark: SparkSession, ingests: str, readings: DataFrame, first: dt.date, fmt: str) -> None:
    """Store the partials of ``readings``, all those ingested from the date ``first`` on, in place of earlier ones."""
    stored = read_table(spark, ingests, fmt)
    same_month = stored.where((F.col(INGEST_PARTITION) == F.lit(first.replace(day=1))) & (F.col("create_date") < F.lit(first)))
    staging = fresh_path(spark, "feature-ingests-staging")
    write_table(same_month.unionByName(_by_ingest(readings)), staging, fmt, "errorifexists")
    replace_partitions(read_table(spark, staging, fmt), ingests, [INGEST_PARTITION], fmt)


def upsert_hourly_features(spark: SparkSession, readings: DataFrame, column_mapping: DataFrame,
                           path: str, since: dt.datetime, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Refresh the hours of the feature store at ``path`` that got readings since ``since``.

    Only readings ingested on the cut's UTC date or later are read.  Their
    partials replace those stored for the same ingest dates, so repeating a
    merge, or merging from an earlier cut, changes nothing.  Every ``(signal_date,
    hour)`` with a reading ingested at or after the cut is then added up from the
    partials of all ingest dates and replaces the stored row (NULL keys match
    NULL keys).  Only the month folders that received new readings, and the small
    folder of undated readings (at most one row per hour), are rewritten; all
    other folders keep their files.  The merged rows are staged in the shared
    folder first, so no folder is read while it is replaced.
    """
    fresh = ingested_since(readings, since)
    hours = stable(fresh.select(
        F.col("signal_date").alias("touched_date"), hour_of_day("signal_ts").alias("touched_hour")).distinct())
    ingests = _ingests_path(path)
    _replace_ingests(spark, ingests, ingested_since(readings, _start_of_day(since)), _start_of_day(since).date(), fmt)
    partials = read_table(spark, ingests, fmt).join(F.broadcast(hours), _in_touched_hour(F.col("hour")), "left_semi")
    new_state = stable(merged_state(partials))
    stored = touched_partials(read_table(spark, path, fmt), new_state)
    kept = stored.join(hours, _in_touched_hour(F.col("hour")), "left_anti")
    merged = _with_features(kept.unionByName(new_state), column_mapping)
    staging = fresh_path(spark, "feature-store-staging")
    write_table(merged, staging, fmt, "errorifexists")
    replace_partitions(read_table(spark, staging, fmt), path, [STORE_PARTITION], fmt)
    return read_feature_store(spark, path, fmt)


# Model ---------------------------------------------------------------------------------


@dataclass
class PowerModelRun:
    model: PowerModel
    split: DataFrame
    metrics: DataFrame
    day_predictions: DataFrame


def run_power_model(hours: DataFrame, day: dt.date | str = "2018-01-01", split: str = "hash",
                    seed: int = 42, out_dir: str | None = None, fmt: str = DEFAULT_FORMAT,
                    reg: float = REG_PARAM, features: Sequence[str] = MODEL_FEATURES) -> PowerModelRun:
    """Train, evaluate on the held-out rows, and predict one day's hours.

    ``hours`` is the hourly feature table; it is checkpointed first so that
    fitting, scoring and the day's predictions share one computation.  With
    ``out_dir`` the job also reports: the holdout RMSE and MAE are written
    as a table there, and the fitted pipeline is saved beside it.
    """
    hours = stable(hours)
    model, split_rows = train(hours, split, reg=reg, features=features, seed=seed)
    test = split_rows.where(~F.col("is_train"))
    metrics = evaluate(model.transform(test))
    if out_dir is not None:
        write_table(metrics, f"{out_dir}/holdout_metrics", fmt, "overwrite")
        model.pipeline.write().overwrite().save(f"{out_dir}/power_model")
        metrics = read_table(hours.sparkSession, f"{out_dir}/holdout_metrics", fmt)
    return PowerModelRun(model, split_rows, metrics, predict_day(model, hours, day))


# Storage layouts ---------------------------------------------------------------------------


def write_readings_by_date(readings: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Store readings with one folder per ``signal_date``; NULL dates get their own folder.

    A filter on ``signal_date`` then reads only the matching folders.
    """
    write_table(readings, path, fmt, "errorifexists", partition_by=["signal_date"])


def read_readings_by_date(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read a date-partitioned readings table with its stored column types and order.

    The partition column is read as a date, not inferred from folder names,
    and put back in its place among the readings columns.
    """
    stored = spark.read.format(fmt).load(path).schema
    fields = {f.name: f for f in stored.fields}
    fields["signal_date"] = StructField("signal_date", DateType(), True)
    order = [c for c in READINGS_COLUMNS if c in fields] + [c for c in fields if c not in READINGS_COLUMNS]
    return read_table(spark, path, fmt, schema=StructType([fields[c] for c in order]))
