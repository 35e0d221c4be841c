"""Readings by turbine: clean-up of resent records, energy, outages, power curves.

These take readings that also store the record's ``sender`` and the turbine
named in its payload, ``payload_turbine``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.bands import band
from gustline.functions.measures import is_finite, measure
from gustline.functions.timeparse import utc_date
from gustline.operators.aggregates import hourly_averages_by
from gustline.operators.projections import with_band
from gustline.spec import BAND_COLUMN, CURVE, MEASURE_COLUMNS, POWER, SIGNALS, SPEED, STATUS_COLUMN, TIME_COLUMNS

TURBINE_PREFIX = "WTG-"
LONGEST_GAP_MINUTES = 60
WIND_CLASS_WIDTH = 0.5
READINGS_PER_HOUR = 6


def turbine() -> Column:
    """The turbine of a reading: the one its payload names, else a sender that is a turbine."""
    named = F.when(F.col("payload_turbine") != "", F.col("payload_turbine"))
    return F.coalesce(named, F.when(F.col("sender").startswith(TURBINE_PREFIX), F.col("sender")))


def turbine_hourly_features(readings: DataFrame) -> DataFrame:
    """Hourly means and band per turbine; readings of no known turbine form a group of their own."""
    means = hourly_averages_by(readings.withColumn("turbine", turbine()), ["turbine"], [s.feature for s in SIGNALS])
    return with_band(means, power=POWER.feature, out=STATUS_COLUMN)


def latest_readings(readings: DataFrame) -> DataFrame:
    """One reading per turbine and time: the one ingested last.

    Readings without a turbine or a time cannot be matched and are all kept.
    They are spread by their record, so they do not meet in one task.
    """
    rows = readings.withColumn("turbine", turbine())
    unmatched = F.col("turbine").isNull() | F.col("signal_ts").isNull()
    same = Window.partitionBy("turbine", "signal_ts", F.when(unmatched, F.col("record_id")))
    place = F.row_number().over(same.orderBy(F.desc("create_ts"), F.desc("record_id")))
    return rows.withColumn("place", place).where(unmatched | (F.col("place") == 1)).select(
        "record_id", "turbine", *TIME_COLUMNS, *MEASURE_COLUMNS)


def _measured(latest: DataFrame, **measures: str) -> DataFrame:
    """``record_id``, ``turbine``, ``signal_ts`` and the named measures of readings where all of them are finite."""
    rows = latest.where("turbine IS NOT NULL AND signal_ts IS NOT NULL").select(
        "record_id", "turbine", "signal_ts", *[measure(latest, column).alias(name) for name, column in measures.items()])
    for name in measures:
        rows = rows.where(is_finite(name))
    return rows


def daily_energy(latest: DataFrame) -> DataFrame:
    """Energy per turbine and UTC day beside what the theoretical curve promised, in kWh.

    Each reading is the mean power of ten minutes.  Missing readings are not estimated.
    """
    rows = _measured(latest, power=POWER.column, curve=CURVE.column)
    sums = rows.groupBy("turbine", utc_date("signal_ts").alias("day")).agg(
        F.count("*").alias("readings"),
        (F.sum("power") / READINGS_PER_HOUR).alias("energy_kwh"),
        (F.sum("curve") / READINGS_PER_HOUR).alias("theoretical_kwh"))
    return sums.withColumns({
        "lost_kwh": F.col("theoretical_kwh") - F.col("energy_kwh"),
        "performance": F.try_divide("energy_kwh", "theoretical_kwh"),
    })


def outages(readings: DataFrame, longest_gap_minutes: int = LONGEST_GAP_MINUTES) -> DataFrame:
    """Stretches longer than ``longest_gap_minutes`` between two neighbouring readings of a turbine.

    Times are made distinct first, so a turbine's window holds one row per
    reading minute at most, however often its records were sent.
    """
    times = readings.select(turbine().alias("turbine"), F.col("signal_ts").alias("next_seen")).where(
        "turbine IS NOT NULL AND next_seen IS NOT NULL").distinct()
    before = F.lag("next_seen").over(Window.partitionBy("turbine").orderBy("next_seen"))
    gap = F.unix_micros("next_seen") - F.unix_micros("last_seen")
    minute = 60_000_000
    return times.withColumn("last_seen", before).where(gap > longest_gap_minutes * minute).select(
        "turbine", "last_seen", "next_seen", F.floor(gap / minute).alias("gap_minutes"))


def curve_readings(latest: DataFrame) -> DataFrame:
    """Readings with a finite ``speed``, ``power`` and ``curve``, and the lower end of their ``wind_class``."""
    rows = _measured(latest, speed=SPEED.column, power=POWER.column, curve=CURVE.column)
    wind_class = F.floor(F.col("speed") / WIND_CLASS_WIDTH) * F.lit(WIND_CLASS_WIDTH)
    # From 2 to the power of 52 on, speeds are whole numbers and soon too large for floor.
    return rows.withColumn("wind_class", F.when(F.abs("speed") < 2.0**52, wind_class).otherwise(F.col("speed")))


def power_curve(latest: DataFrame) -> DataFrame:
    """Mean measured and theoretical power per turbine and wind speed class."""
    return curve_readings(latest).groupBy("turbine", "wind_class").agg(
        F.count("*").alias("readings"), F.avg("power").alias("mean_power_kw"), F.avg("curve").alias("mean_theoretical_kw"))


def fleet_status(readings: DataFrame) -> DataFrame:
    """Each turbine's latest reading time, power and band, and its number of readings.

    Works on a stream too: the state is one row per turbine.
    """
    rows = readings.withColumn("turbine", turbine()).where("turbine IS NOT NULL AND signal_ts IS NOT NULL")
    latest = F.max(F.struct("signal_ts", "create_ts", "record_id", measure(rows, POWER.column).alias("power_kw")))
    return rows.groupBy("turbine").agg(latest.alias("latest"), F.count("*").alias("readings")).select(
        "turbine", F.col("latest.signal_ts").alias("last_signal_ts"), "latest.power_kw",
        band(F.col("latest.power_kw")).alias(BAND_COLUMN), "readings")
