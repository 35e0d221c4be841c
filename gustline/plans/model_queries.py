"""Named queries over a folder of tables: the power model.

All model queries work on the usable hourly rows, those whose four means are
finite, of the hourly feature table computed from the readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.ml.power_model import (
    assembler,
    coefficients,
    features_as_array,
    fit_status_index,
    status_index_table,
    usable_hours,
    with_split,
)
from gustline.plans import jobs
from gustline.plans.readings_queries import DEFAULT_DAY, mapping, readings_table
from gustline.plans.sql_parts import USABLE_HOURS
from gustline.spec import COLUMN_KIND, MODEL_LABEL
from gustline.workspace import fresh_path, stable


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly features of the readings, computed once and checkpointed."""
    features = jobs.hourly_features(readings_table(spark, folder), mapping(spark, folder, COLUMN_KIND))
    return stable(features)


STATUS_INDEX_SQL = f"""
SELECT generation_status, hours,
       CAST(row_number() OVER (ORDER BY hours DESC, generation_status) - 1 AS DOUBLE)
         AS generation_status_index
FROM (SELECT generation_status, count(*) AS hours FROM ({USABLE_HOURS}) AS u GROUP BY 1) AS c
"""


def status_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each status of the usable hours with its count and frequency rank."""
    usable = usable_hours(feature_table(spark, folder))
    return status_index_table(usable, fit_status_index(usable))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vector, as an array, and label of each usable hour."""
    usable = usable_hours(feature_table(spark, folder))
    indexed = fit_status_index(usable).transform(usable)
    assembled = assembler().transform(indexed)
    return assembled.select("signal_date", "hour", features_as_array(assembled).alias("features"),
                            F.col(MODEL_LABEL).alias("label"))


HASH_TRAIN_TEST_SPLIT_SQL = f"""
SELECT signal_date, hour,
       (coalesce((signal_date - DATE '1970-01-01') * 24 + hour, 0)::HUGEINT * 2654435761
          % 4294967296 + 4294967296) % 4294967296 % 100 < 80 AS is_train
FROM ({USABLE_HOURS}) AS u
"""


HOURS_WITH_INDEX_SQL = f"""
SELECT u.*, s.generation_status_index,
       (coalesce((u.signal_date - DATE '1970-01-01') * 24 + u.hour, 0)::HUGEINT * 2654435761
          % 4294967296 + 4294967296) % 4294967296 % 100 < 80 AS is_train
FROM ({USABLE_HOURS}) AS u JOIN ({STATUS_INDEX_SQL}) AS s USING (generation_status)
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT signal_date, hour,
       [wind_speed_average, theo_power_curve_average, wind_direction_average, generation_status_index] AS features,
       active_power_average AS label
FROM ({HOURS_WITH_INDEX_SQL}) AS h
"""

_X = ("wind_speed_average", "theo_power_curve_average", "wind_direction_average", "generation_status_index")
_REG = 0.1


def _ridge_solution_sql() -> str:
    """Closed-form ridge fit in SQL: moments of the training rows, then Gauss-Jordan elimination.

    Solves ``(C + (reg / sd(y)) diag(C)) beta = c`` for the population
    covariance ``C`` of the features and ``c`` of features with the label.
    """
    n = len(_X)
    idx = range(1, n + 1)
    moments = ", ".join(
        ["count(*) AS train_rows", "avg(active_power_average) AS my", "stddev_pop(active_power_average) AS sy"]
        + [f"avg({x}) AS mx{i}" for i, x in zip(idx, _X)]
        + [f"covar_pop({_X[i - 1]}, {_X[j - 1]}) AS c{i}_{j}" for i in idx for j in idx]
        + [f"covar_pop({x}, active_power_average) AS d{i}" for i, x in zip(idx, _X)]
    )
    keep = "train_rows, my, sy, " + ", ".join(f"mx{i}" for i in idx)
    start = ", ".join(
        [f"c{i}_{j} + {'(' + str(_REG) + ' / sy) * c' + str(i) + '_' + str(j) if i == j else '0'} AS a{i}_{j}"
         for i in idx for j in idx] + [f"d{i} AS b{i}" for i in idx]
    )
    ctes = [f"m AS (SELECT {moments} FROM ({HOURS_WITH_INDEX_SQL}) AS h WHERE is_train)",
            f"g0 AS (SELECT {keep}, {start} FROM m)"]
    for k in idx:
        cols = []
        for i in idx:
            for j in idx:
                if i == k:
                    cols.append(f"a{k}_{j} / a{k}_{k} AS a{i}_{j}")
                else:
                    cols.append(f"a{i}_{j} - a{i}_{k} * (a{k}_{j} / a{k}_{k}) AS a{i}_{j}")
            if i == k:
                cols.append(f"b{k} / a{k}_{k} AS b{i}")
            else:
                cols.append(f"b{i} - a{i}_{k} * (b{k} / a{k}_{k}) AS b{i}")
        ctes.append(f"g{k} AS (SELECT {keep}, {', '.join(cols)} FROM g{k - 1})")
    intercept = "my - (" + " + ".join(f"b{i} * mx{i}" for i in idx) + ")"
    ctes.append(f"ridge AS (SELECT b1, b2, b3, b4, {intercept} AS intercept, train_rows FROM g{n})")
    return "WITH " + ",\n".join(ctes)


RIDGE_SOLUTION_SQL = _ridge_solution_sql()

RIDGE_FIT_COEFFICIENTS_SQL = RIDGE_SOLUTION_SQL + """
SELECT b1 AS coef_wind_speed, b2 AS coef_power_curve, b3 AS coef_wind_direction, b4 AS coef_status_index,
       intercept, train_rows
FROM ridge
"""

_PREDICTION = ("r.intercept + r.b1 * h.wind_speed_average + r.b2 * h.theo_power_curve_average"
               " + r.b3 * h.wind_direction_average + r.b4 * h.generation_status_index")

PREDICT_ALL_HOURS_SQL = RIDGE_SOLUTION_SQL + f"""
SELECT h.signal_date, h.hour, h.active_power_average, h.is_train, {_PREDICTION} AS prediction
FROM ({HOURS_WITH_INDEX_SQL}) AS h CROSS JOIN ridge AS r
"""

SCORE_HOLDOUT_SQL = RIDGE_SOLUTION_SQL + f"""
SELECT h.signal_date, h.hour, h.active_power_average AS label, {_PREDICTION} AS prediction
FROM ({HOURS_WITH_INDEX_SQL}) AS h CROSS JOIN ridge AS r
WHERE NOT h.is_train
"""

HOLDOUT_RMSE_SQL = RIDGE_SOLUTION_SQL + f"""
SELECT sqrt(avg(power({_PREDICTION} - h.active_power_average, 2))) AS rmse, count(*) AS test_rows
FROM ({HOURS_WITH_INDEX_SQL}) AS h CROSS JOIN ridge AS r
WHERE NOT h.is_train
"""

HOLDOUT_MAE_SQL = RIDGE_SOLUTION_SQL + f"""
SELECT avg(abs({_PREDICTION} - h.active_power_average)) AS mae, count(*) AS test_rows
FROM ({HOURS_WITH_INDEX_SQL}) AS h CROSS JOIN ridge AS r
WHERE NOT h.is_train
"""

POWER_MODEL_DAY_PREDICTIONS_SQL = RIDGE_SOLUTION_SQL + f"""
SELECT h.signal_date, h.hour, h.active_power_average, {_PREDICTION} AS prediction
FROM ({HOURS_WITH_INDEX_SQL}) AS h CROSS JOIN ridge AS r
WHERE h.signal_date = DATE '2018-01-01'
"""


def hash_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training or test side of each usable hour by a hash of its date and hour."""
    return with_split(usable_hours(feature_table(spark, folder)), "hash").select("signal_date", "hour", "is_train")


def random_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training or test side of each usable hour, drawn at random with seed 42."""
    return with_split(usable_hours(feature_table(spark, folder)), "random").select(
        "signal_date", "hour", "is_train"
    )


def _run(spark: SparkSession, folder: str, split: str = "hash", day: dt.date = DEFAULT_DAY,
         report: bool = False) -> jobs.PowerModelRun:
    features = jobs.hourly_features(readings_table(spark, folder), mapping(spark, folder, COLUMN_KIND))
    out_dir = fresh_path(spark, "power-model") if report else None
    return jobs.run_power_model(features, day, split, out_dir=out_dir)


def ridge_fit_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients, intercept and training rows of the ridge model."""
    run = _run(spark, folder)
    return coefficients(run.model.regression, run.model.train_rows, spark)


def score_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Label and prediction of each test hour."""
    run = _run(spark, folder)
    test = run.split.where(~F.col("is_train"))
    return run.model.transform(test).select("signal_date", "hour", F.col(MODEL_LABEL).alias("label"), "prediction")


def holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared error on the test hours."""
    return _run(spark, folder).metrics.select("rmse", "test_rows")


def holdout_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error on the test hours."""
    return _run(spark, folder).metrics.select("mae", "test_rows")


def predict_all_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction for every usable hour, training and test alike."""
    run = _run(spark, folder)
    return run.model.transform(run.split).select("signal_date", "hour", MODEL_LABEL, "is_train", "prediction")


def power_model_day_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the hash split, report holdout RMSE and MAE, and predict the hours of 2018-01-01."""
    return _run(spark, folder, report=True).day_predictions


def power_model_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """The model job with a seeded random 80/20 split: reported metrics, one day's predictions."""
    return _run(spark, folder, split="random", report=True).day_predictions
