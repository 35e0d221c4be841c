"""Readings whose power is unusual for their turbine and wind speed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators.fleet import curve_readings
from gustline.workspace import stable

ABNORMAL_FACTOR = 5.0
SKETCH_ACCURACY = 10_000


def group_medians(rows: DataFrame, keys: Sequence[str], value: str, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """The exact ``median`` of a finite ``value`` per group; the mean of the middle two where their number is even.

    A group never meets in one task.  A quantile sketch first gives two values
    that surely enclose the middle, at most a share of ``10 / accuracy`` of the
    group apart.  Values beyond them count as the nearer one, so only the
    distinct values in between are sorted, with how often each occurs.
    """
    margin = 4 / accuracy
    bounds = rows.groupBy(*keys).agg(F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias("bounds"))
    place = F.greatest(F.least(F.col(value), F.col("bounds")[1]), F.col("bounds")[0])
    held = rows.join(bounds, [*keys]).groupBy(*keys, place.alias("place")).agg(F.count("*").alias("held"))
    group = Window.partitionBy(*keys)
    ranked = held.withColumns({"upto": F.sum("held").over(group.orderBy("place")), "total": F.sum("held").over(group)})
    middle = ranked.where("2 * upto >= total AND 2 * (upto - held) <= total")
    return middle.groupBy(*keys).agg(((F.min("place") + F.max("place")) / 2).alias("median"))


def abnormal_readings(latest: DataFrame, factor: float = ABNORMAL_FACTOR) -> DataFrame:
    """Readings whose power is more than ``factor`` spreads away from the usual one.

    The usual power is the median over the turbine's readings in the same wind
    speed class, and the spread is the median distance from it.  Half of a class
    may be faulty before either moves much.  Where most readings of a class agree
    exactly, the spread is 0 and any other power is abnormal.
    """
    keys = ["turbine", "wind_class"]
    rows = stable(curve_readings(latest).select("record_id", *keys, "signal_ts", F.col("power").alias("power_kw")))
    usual = group_medians(rows, keys, "power_kw").withColumnRenamed("median", "usual_kw")
    compared = stable(rows.join(usual, keys).withColumn("distance", F.abs(F.col("power_kw") - F.col("usual_kw"))))
    spread = group_medians(compared, keys, "distance").withColumnRenamed("median", "spread_kw")
    return compared.join(spread, keys).where(F.col("distance") > factor * F.col("spread_kw")).select(
        "record_id", "turbine", "signal_ts", "wind_class", "power_kw", "usual_kw", "spread_kw")
