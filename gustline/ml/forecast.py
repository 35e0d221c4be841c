"""Forecast of each turbine's mean power one hour ahead."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.ml.power_model import MEAN_COLUMNS, REG_PARAM, assembler, evaluate, fit_power_model, usable_hours
from gustline.spec import MODEL_LABEL
from gustline.workspace import stable


class Forecast(NamedTuple):
    """Predictions for the test hours, and their ``rmse, mae, test_rows``."""

    predictions: DataFrame
    errors: DataFrame


def next_hour_cases(features: DataFrame) -> DataFrame:
    """Usable turbine hours that follow another one directly, with its means as ``last_...`` columns."""
    hours = usable_hours(features).where("turbine IS NOT NULL AND signal_date IS NOT NULL AND hour IS NOT NULL")
    hours = hours.withColumn("at", F.unix_date("signal_date") * 24 + F.col("hour"))
    order = Window.partitionBy("turbine").orderBy("at")
    earlier = {f"last_{c}": F.lag(c).over(order) for c in ("at", *MEAN_COLUMNS)}
    return hours.withColumns(earlier).where("at = last_at + 1").drop("at", "last_at")


def forecast_next_hour(features: DataFrame, test_from: dt.date, reg: float = REG_PARAM) -> Forecast:
    """Fit on the hours before ``test_from`` and predict those from then on."""
    cases = stable(next_hour_cases(features))
    vectors = assembler([f"last_{c}" for c in MEAN_COLUMNS]).transform(cases)
    model = fit_power_model(vectors.where(F.col("signal_date") < F.lit(test_from)), reg)
    scored = model.transform(vectors.where(F.col("signal_date") >= F.lit(test_from))).select(
        "turbine", "signal_date", "hour", MODEL_LABEL, "prediction")
    return Forecast(scored, evaluate(scored))
