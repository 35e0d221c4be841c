"""Turbine readings over time: as-of comparison, even series, past states, silences, turning points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.measures import is_finite, measure
from gustline.functions.timeparse import utc_date
from gustline.operators.fleet import LONGEST_GAP_MINUTES, turbine
from gustline.spec import MEASURE_COLUMNS, POWER, SPEED

GATEWAY_PREFIX = "gw-"
SLOT_MICROS = 10 * 60_000_000
MINUTE_MICROS = 60_000_000


def nearest_own_reading(readings: DataFrame) -> DataFrame:
    """Each gateway reading beside the latest reading its turbine had sent itself by then.

    Readings meet per turbine and day; what a day starts with is carried over
    from the days before through one row per turbine and day, so a busy
    turbine is spread over its days.
    """
    power = measure(readings, POWER.column).alias("power_kw")
    rows = readings.select("record_id", turbine().alias("turbine"), "sender", "signal_ts", "create_ts", power).where(
        "turbine IS NOT NULL AND signal_ts IS NOT NULL")
    own = F.when(F.col("sender") == F.col("turbine"), F.struct("signal_ts", "create_ts", "record_id", "power_kw"))
    relayed = F.col("sender").startswith(GATEWAY_PREFIX)
    rows = rows.select("record_id", "turbine", "signal_ts", "power_kw", relayed.alias("relayed"), own.alias("own"),
                       utc_date("signal_ts").alias("day")).where("relayed OR own IS NOT NULL")
    until_now = Window.partitionBy("turbine", "day").orderBy("signal_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days_before = Window.partitionBy("turbine").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("turbine", "day").agg(F.max("own").alias("last")).select(
        "turbine", "day", F.max("last").over(days_before).alias("carried"))
    latest = rows.withColumn("latest", F.max("own").over(until_now)).where("relayed").join(carried, ["turbine", "day"])
    nearest = F.coalesce("latest", "carried")
    return latest.select(
        "record_id", "turbine", "signal_ts", "power_kw", nearest["record_id"].alias("own_record_id"),
        nearest["signal_ts"].alias("own_signal_ts"), nearest["power_kw"].alias("own_power_kw"))


def ten_minute_series(latest: DataFrame, longest_gap_minutes: int = LONGEST_GAP_MINUTES) -> DataFrame:
    """An even series of power and wind speed per turbine, with short gaps on a straight line.

    ``latest`` holds each reading once.  Slots start at full ten minutes, UTC,
    and hold the mean of their finite measures.  Between two measured slots that
    start at most ``longest_gap_minutes`` apart the missing ones are filled.
    """
    slot = F.floor(F.unix_micros("signal_ts") / SLOT_MICROS) * SLOT_MICROS
    names = {"power": POWER.column, "wind_speed": SPEED.column}
    values = [measure(latest, column).alias(name) for name, column in names.items()]
    rows = latest.where("turbine IS NOT NULL AND signal_ts IS NOT NULL").select("turbine", slot.alias("slot"), *values)
    means = rows.groupBy("turbine", "slot").agg(*[F.avg(F.when(is_finite(name), F.col(name))).alias(name) for name in names])
    measured = means.unpivot(["turbine", "slot"], list(names), "measure", "value").where("value IS NOT NULL")
    order = Window.partitionBy("turbine", "measure").orderBy("slot")
    measured = measured.withColumns({"next_slot": F.lead("slot").over(order), "next_value": F.lead("value").over(order)})
    near = F.col("next_slot") - F.col("slot") <= longest_gap_minutes * MINUTE_MICROS
    last = F.when(near, F.col("next_slot") - SLOT_MICROS).otherwise(F.col("slot"))
    spread = measured.withColumn("at", F.explode(F.sequence("slot", last, F.lit(SLOT_MICROS))))
    filled = F.col("at") > F.col("slot")
    share = (F.col("at") - F.col("slot")) / (F.col("next_slot") - F.col("slot"))
    value = F.when(filled, F.col("value") + (F.col("next_value") - F.col("value")) * share).otherwise(F.col("value"))
    spread = spread.select("turbine", "at", "measure", value.alias("value"), filled.alias("filled"))

    def of(name: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == name, F.col(column)))

    return spread.groupBy("turbine", "at").agg(
        of("power", "value").alias("power_kw"), of("wind_speed", "value").alias("wind_speed_m_s"),
        F.coalesce(of("power", "filled"), F.lit(False)).alias("power_filled"),
        F.coalesce(of("wind_speed", "filled"), F.lit(False)).alias("wind_speed_filled"),
    ).withColumn("slot_ts", F.timestamp_micros("at")).select(
        "turbine", "slot_ts", "power_kw", "wind_speed_m_s", "power_filled", "wind_speed_filled")


def reading_history(readings: DataFrame) -> DataFrame:
    """Every record that was ever the valid one, with the time from and until which it was.

    A record is replaced by the next one ingested for its turbine and time.
    Records without a turbine or a time are never replaced.
    """
    rows = readings.withColumn("turbine", turbine())
    unmatched = F.col("turbine").isNull() | F.col("signal_ts").isNull()
    same = Window.partitionBy("turbine", "signal_ts", F.when(unmatched, F.col("record_id"))).orderBy("create_ts", "record_id")
    next_known = F.when(~unmatched, F.lead("create_ts").over(same))
    return rows.withColumn("known_to", next_known).where("known_to IS NULL OR known_to > create_ts").select(
        "record_id", "turbine", "signal_date", "signal_ts", F.col("create_ts").alias("known_from"), "known_to", *MEASURE_COLUMNS)


def as_known_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The readings that were valid at ``moment``."""
    at = F.lit(moment)
    return history.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))


def underperformance_onset(daily: DataFrame) -> DataFrame:
    """The day from which each turbine lost a greater share of its promised energy, and the extra loss since.

    ``daily`` is the result of ``fleet.daily_energy``.  The running sum of a
    turbine's losses beyond its average share falls while it does well and
    rises afterwards; the onset is the day after its lowest point.  Turbines
    whose sum never falls below zero have none.
    """
    days = Window.partitionBy("turbine").orderBy("day")
    before, after = days.rowsBetween(Window.unboundedPreceding, 0), days.rowsBetween(1, Window.unboundedFollowing)
    total = Window.partitionBy("turbine")
    share = F.try_divide(F.sum("lost_kwh").over(total), F.sum("theoretical_kwh").over(total))
    excess = daily.withColumn("excess", F.col("lost_kwh") - share * F.col("theoretical_kwh"))
    sums = {f"{column}_{name}": F.sum(f"{column}_kwh").over(span)
            for column in ("lost", "theoretical") for name, span in (("before", before), ("after", after))}
    turns = excess.withColumns({"sum": F.sum("excess").over(before), "onset_day": F.lead("day").over(days), **sums})
    lowest = turns.where("onset_day IS NOT NULL AND sum IS NOT NULL").groupBy("turbine").agg(
        F.min(F.struct("sum", "day", "onset_day", *sums)).alias("turn")).where("turn.sum < 0").select("turbine", "turn.*")
    loss_before = F.try_divide("lost_before", "theoretical_before")
    return lowest.select(
        "turbine", "onset_day", loss_before.alias("loss_before"),
        F.try_divide("lost_after", "theoretical_after").alias("loss_after"),
        (F.col("lost_after") - loss_before * F.col("theoretical_after")).alias("extra_lost_kwh"))


def _merged(stretches: DataFrame, *keys: str) -> DataFrame:
    """Join the stretches, ``since`` to ``until``, of one key that overlap or touch."""
    order = Window.partitionBy(*keys).orderBy("since", "until")
    reached = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("since") <= F.col("reached"), 0).otherwise(1)
    numbered = stretches.withColumn("reached", reached).withColumn("part", F.sum(starts).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "part").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("part")


def heard_stretches(readings: DataFrame, known: DataFrame | None = None, longest_silence_minutes: int = LONGEST_GAP_MINUTES) -> DataFrame:
    """When each turbine was known to be alive: ``turbine``, ``since``, ``until``.

    A reading vouches for its turbine from its ingest until
    ``longest_silence_minutes`` after its own time; one that comes later vouches
    for nothing.  ``known`` holds the stretches of earlier readings.  The row
    without a turbine reaches to the latest ingest of any reading.
    """
    until = F.timestamp_micros(F.unix_micros("signal_ts") + longest_silence_minutes * MINUTE_MICROS)
    heard = readings.select(turbine().alias("turbine"), F.col("create_ts").alias("since"), until.alias("until")).where(
        "turbine IS NOT NULL AND since <= until")
    by_day = _merged(heard.withColumn("day", utc_date("since")), "turbine", "day").drop("day")
    clock = readings.agg(F.max("create_ts").alias("until")).where("until IS NOT NULL").select(
        F.lit(None).cast("string").alias("turbine"), F.timestamp_micros(F.lit(0)).alias("since"), "until")
    rows = by_day.unionByName(clock)
    return _merged(rows if known is None else rows.unionByName(known), "turbine")


def silences(heard: DataFrame) -> DataFrame:
    """Every silence between and after a turbine's ``heard_stretches``: ``turbine``, ``alert_ts``, ``back_ts``.

    A turbine that is still silent has no ``back_ts``.
    """
    back = F.lead("since").over(Window.partitionBy("turbine").orderBy("since"))
    now = heard.where("turbine IS NULL").select(F.unix_micros("until")).first()
    rows = heard.where("turbine IS NOT NULL").select("turbine", F.col("until").alias("alert_ts"), back.alias("back_ts"))
    return rows.where(F.col("back_ts").isNotNull() | (F.unix_micros("alert_ts") < F.lit(now[0] if now else None)))
