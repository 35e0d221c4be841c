"""Ridge regression of hourly mean power.

The model predicts ``active_power_average`` of an hour from its mean wind
speed, theoretical power, wind direction and generation status index.  The
status is a banding of the label itself, so the model leaks its target and
its errors do not measure forecasting skill; the feature list is a parameter
for that reason.

All steps run on the hourly feature table, which has one row per hour and is
small next to the readings: the job checkpoints it once so that fitting,
scoring and evaluation never re-aggregate the readings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.measures import is_finite
from gustline.spec import CURVE, DIRECTION, MODEL_FEATURES, MODEL_LABEL, POWER, SPEED, STATUS_COLUMN
from gustline.workspace import stable

STATUS_INDEX = "generation_status_index"
REG_PARAM = 0.1
TRAIN_WEIGHTS = (0.8, 0.2)
SEED = 42
# Multiplicative hash constant of the split, and its modulus (2^32).
HASH_MULTIPLIER = 2654435761
HASH_MODULUS = 4294967296

MEAN_COLUMNS = (POWER.feature, SPEED.feature, CURVE.feature, DIRECTION.feature)


def usable_hours(features: DataFrame) -> DataFrame:
    """Hourly rows whose four means are all finite: neither NULL, NaN nor infinite."""
    cond = None
    for c in MEAN_COLUMNS:
        cond = is_finite(c) if cond is None else cond & is_finite(c)
    return features.where(cond)


def fit_status_index(hours: DataFrame, status: str = STATUS_COLUMN) -> StringIndexerModel:
    """Index statuses 0.0, 1.0, ... by descending frequency, ties by ascending text."""
    indexer = StringIndexer(inputCol=status, outputCol=STATUS_INDEX,
                            stringOrderType="frequencyDesc", handleInvalid="error")
    return indexer.fit(hours)


def status_index_table(hours: DataFrame, model: StringIndexerModel) -> DataFrame:
    """``generation_status, hours, generation_status_index`` for the statuses seen."""
    counts = hours.groupBy(model.getInputCol()).agg(F.count(F.lit(1)).alias("hours"))
    return model.transform(counts).select(model.getInputCol(), "hours", model.getOutputCol())


def assembler(features: Sequence[str] = MODEL_FEATURES, handle_invalid: str = "error") -> VectorAssembler:
    """Builds the ``features`` vector in ``features`` order; invalid values raise by default."""
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid=handle_invalid)


def features_as_array(df: DataFrame) -> Column:
    return vector_to_array(F.col("features"), "float64")


def hash_split_flag(date_col: str = "signal_date", hour_col: str = "hour",
                    train_percent: int = 80) -> Column:
    """True for training rows, from a multiplicative hash of date and hour.

    ``k = days since 1970-01-01 * 24 + hour`` (0 when either is NULL), and a
    row trains when ``(k * 2654435761 mod 2^32) mod 100 < train_percent``.
    The product is taken in exact decimal arithmetic, so no key overflows, and
    ``pmod`` keeps negative keys in range.  The flag depends on the key only:
    any partitioning or seed gives the same split.
    """
    k = F.coalesce(F.unix_date(F.col(date_col)).cast("bigint") * F.lit(24) + F.col(hour_col).cast("bigint"),
                   F.lit(0).cast("bigint"))
    product = k.cast("decimal(20,0)") * F.lit(HASH_MULTIPLIER).cast("decimal(10,0)")
    bucket = F.pmod(F.pmod(product, F.lit(HASH_MODULUS).cast("decimal(11,0)")), F.lit(100).cast("decimal(3,0)"))
    return bucket < F.lit(train_percent)


def with_split(hours: DataFrame, method: str = "hash", weights: Sequence[float] = TRAIN_WEIGHTS,
               seed: int = SEED) -> DataFrame:
    """Add ``is_train``.

    ``hash`` uses :func:`hash_split_flag` and ignores ``seed``.  ``random``
    draws a seeded uniform number per row after sorting each partition by its
    key, so the same input with the same partitioning splits the same way, as
    ``DataFrame.randomSplit`` does; the share of training rows is
    ``weights[0] / sum(weights)``.
    """
    if method == "hash":
        share = weights[0] / sum(weights)
        return hours.withColumn("is_train", hash_split_flag(train_percent=round(share * 100)))
    if method == "random":
        share = weights[0] / sum(weights)
        ordered = hours.sortWithinPartitions("signal_date", "hour")
        return ordered.withColumn("is_train", F.rand(seed) < F.lit(share))
    raise ValueError(f"unknown split method {method!r}")


def fit_power_model(train: DataFrame, reg: float = REG_PARAM, label: str = MODEL_LABEL) -> LinearRegressionModel:
    """L2-regularised least squares with intercept and standardisation.

    Solved through the normal equations: one distributed pass gathers the
    feature moments, and the small system is solved on the driver.
    """
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          regParam=reg, elasticNetParam=0.0, fitIntercept=True,
                          standardization=True, solver="normal")
    return lr.fit(train)


def coefficients(model: LinearRegressionModel, train_rows: int, spark) -> DataFrame:
    """One row: the four coefficients in feature order, the intercept, the training rows."""
    beta = [float(b) for b in model.coefficients.toArray()]
    row = (*beta, float(model.intercept), int(train_rows))
    return spark.createDataFrame(
        [row],
        "coef_wind_speed double, coef_power_curve double, coef_wind_direction double, "
        "coef_status_index double, intercept double, train_rows bigint",
    )


def evaluate(scored: DataFrame, label: str = MODEL_LABEL) -> DataFrame:
    """``rmse, mae, test_rows`` of ``prediction`` against ``label`` in one pass."""
    err = F.col("prediction") - F.col(label)
    return scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.count(F.lit(1)).alias("test_rows"),
    )


@dataclass
class PowerModel:
    """A fitted status index, assembler and regression, applied as one pipeline."""

    pipeline: PipelineModel
    train_rows: int

    @property
    def index(self) -> StringIndexerModel:
        return self.pipeline.stages[0]

    @property
    def regression(self) -> LinearRegressionModel:
        return self.pipeline.stages[-1]

    def transform(self, hours: DataFrame) -> DataFrame:
        return self.pipeline.transform(hours)


def train(hours: DataFrame, split: str = "hash", reg: float = REG_PARAM,
          features: Sequence[str] = MODEL_FEATURES, seed: int = SEED) -> tuple[PowerModel, DataFrame]:
    """Fit the status index on all usable rows, then the regression on the training side.

    Returns the model and the usable rows with ``is_train``.  The split is
    checkpointed before fitting, so training, scoring and evaluation all see
    one and the same split.
    """
    usable = usable_hours(hours)
    index = fit_status_index(usable)
    split_rows = stable(with_split(usable, split, seed=seed))
    assemble = assembler(features)
    train_rows = split_rows.where("is_train")
    assembled = assemble.transform(index.transform(train_rows))
    regression = fit_power_model(assembled, reg)
    model = PowerModel(PipelineModel(stages=[index, assemble, regression]),
                       int(regression.summary.numInstances))
    return model, split_rows


def predict_day(model: PowerModel, hours: DataFrame, day: dt.date | str) -> DataFrame:
    """``signal_date, hour, active_power_average, prediction`` for the usable hours of one day.

    The day filter comes before the model stages, so it reaches the scan.
    """
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    one_day = usable_hours(hours).where(F.col("signal_date") == F.lit(day))
    return model.transform(one_day).select("signal_date", "hour", MODEL_LABEL, "prediction")
