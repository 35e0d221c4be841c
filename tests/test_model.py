"""The power model against a closed-form ridge solution, and split properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.ml.power_model import fit_status_index, status_index_table, usable_hours, with_split
from gustline.plans import model_queries as model
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.01")


@pytest.fixture(scope="module")
def assembled(spark, folder):
    features = model.assemble_features(spark, folder)
    split = model.hash_train_test_split(spark, folder)
    keys = features["signal_date"].eqNullSafe(split["signal_date"]) & features["hour"].eqNullSafe(split["hour"])
    return features.join(split, keys).select(features["*"], split["is_train"]).toPandas()


def closed_form(x: np.ndarray, y: np.ndarray, lam: float):
    """Ridge with standardised features and label, in the original units."""
    xc, yc = x - x.mean(axis=0), y - y.mean()
    cov = xc.T @ xc / len(y)
    cxy = xc.T @ yc / len(y)
    sigma = math.sqrt((yc @ yc) / len(y))
    beta = np.linalg.solve(cov + (lam / sigma) * np.diag(np.diag(cov)), cxy)
    return beta, y.mean() - beta @ x.mean(axis=0)


def test_ridge_matches_closed_form(spark, folder, assembled):
    train = assembled[assembled.is_train]
    x = np.vstack(train.features.to_numpy())
    y = train.label.to_numpy()
    beta, intercept = closed_form(x, y, 0.1)
    row = model.ridge_fit_coefficients(spark, folder).first()
    got = np.array([row.coef_wind_speed, row.coef_power_curve, row.coef_wind_direction, row.coef_status_index])
    assert row.train_rows == len(train)
    np.testing.assert_allclose(got, beta, rtol=1e-6, atol=1e-8)
    assert row.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-8)

    test = assembled[~assembled.is_train]
    pred = np.vstack(test.features.to_numpy()) @ beta + intercept
    err = pred - test.label.to_numpy()
    rmse = model.holdout_rmse(spark, folder).first()
    mae = model.holdout_mae(spark, folder).first()
    assert rmse.test_rows == mae.test_rows == len(test)
    assert rmse.rmse == pytest.approx(math.sqrt(np.mean(err ** 2)), rel=1e-6)
    assert mae.mae == pytest.approx(np.mean(np.abs(err)), rel=1e-6)


def test_predictions_cover_usable_hours(spark, folder, assembled):
    everything = model.predict_all_hours(spark, folder)
    assert everything.count() == len(assembled)
    day = model.power_model_day_predictions(spark, folder)
    assert day.where(F.col("signal_date") != F.lit("2018-01-01")).count() == 0
    assert day.count() == everything.where(F.col("signal_date") == F.lit("2018-01-01")).count()
    scored = model.score_holdout(spark, folder)
    assert scored.count() == int((~assembled.is_train).sum())


def test_status_index_order(spark):
    rows = [("Low",)] * 3 + [("High",)] * 2 + [("Exceptional",)] * 2 + [("Medium",)]
    df = spark.createDataFrame(rows, "generation_status string")
    table = {r[0]: (r[1], r[2]) for r in status_index_table(df, fit_status_index(df)).collect()}
    assert table == {"Low": (3, 0.0), "Exceptional": (2, 1.0), "High": (2, 2.0), "Medium": (1, 3.0)}


def test_usable_hours_drop_non_finite(spark):
    rows = [(1.0, 1.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0), (float("nan"), 1.0, 1.0, 1.0),
            (1.0, float("inf"), 1.0, 1.0), (1.0, 1.0, float("-inf"), 1.0), (1.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "active_power_average double, wind_speed_average double, "
                                     "theo_power_curve_average double, wind_direction_average double")
    assert usable_hours(df).count() == 1


def test_hash_split_ignores_partitioning_and_handles_null_keys(spark):
    rows = [(None, None), (None, 3), ("1969-12-31", 23), ("1970-01-01", 0), ("2018-01-01", 5), ("9999-12-31", 23)]
    df = spark.createDataFrame(rows, "d string, hour int").select(F.col("d").cast("date").alias("signal_date"), "hour")
    one = {(r[0], r[1]): r[2] for r in with_split(df.coalesce(1), "hash").collect()}
    many = {(r[0], r[1]): r[2] for r in with_split(df.repartition(5), "hash").collect()}
    assert one == many and len(one) == len(rows)
    for (day, hour), flag in one.items():
        k = 0 if day is None or hour is None else (day.toordinal() - 719163) * 24 + hour
        assert flag == ((k * 2654435761) % 4294967296 % 100 < 80)


def test_random_split_is_complete_repeatable_and_near_weights(spark, folder):
    usable = usable_hours(model.feature_table(spark, folder))
    first = with_split(usable, "random").select("signal_date", "hour", "is_train")
    second = with_split(usable, "random").select("signal_date", "hour", "is_train")
    a = {(r[0], r[1]): r[2] for r in first.collect()}
    b = {(r[0], r[1]): r[2] for r in second.collect()}
    n = usable.count()
    assert len(a) == n and a == b
    share = sum(a.values()) / n
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / n)


def test_model_job_reports_metrics_and_saves_pipeline(spark, folder):
    from pyspark.ml import PipelineModel

    from gustline.plans import jobs
    from gustline.plans.readings_queries import mapping, readings_table
    from gustline.workspace import fresh_path

    out = fresh_path(spark, "test-model-report")
    hours = jobs.hourly_features(readings_table(spark, folder), mapping(spark, folder, "column"))
    run = jobs.run_power_model(hours, "2018-01-01", out_dir=out)
    stored = spark.read.parquet(f"{out}/holdout_metrics").first()
    assert stored.test_rows == run.split.where("NOT is_train").count()
    reloaded = PipelineModel.load(f"{out}/power_model")
    day = run.day_predictions.orderBy("hour").collect()
    again = reloaded.transform(run.split.where("signal_date = DATE'2018-01-01'")).orderBy("hour").collect()
    assert [r.prediction for r in day] == [r.prediction for r in again]


def test_regularisation_strength_is_used(spark, folder, assembled):
    from gustline.ml.power_model import train

    strong, _ = train(model.feature_table(spark, folder), reg=10.0)
    rows = assembled[assembled.is_train]
    beta, intercept = closed_form(np.vstack(rows.features.to_numpy()), rows.label.to_numpy(), 10.0)
    np.testing.assert_allclose(strong.regression.coefficients.toArray(), beta, rtol=1e-6, atol=1e-8)
    assert strong.regression.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-8)
