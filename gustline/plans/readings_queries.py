"""Named queries over a folder of tables: readings analytics.

Every query takes a Spark session and the folder that holds the tables as
``<name>.parquet``, reads what it needs and returns a DataFrame.  The
``*_SQL`` constants state in DuckDB SQL, over views named after the tables,
the rows each query returns; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.measures import as_measure
from gustline.functions.timeparse import hour_of_day as hour_expr

from gustline.operators import aggregates as agg
from gustline.operators.joins import label_signals as join_labels
from gustline.operators.projections import for_day, signals_long as to_long, with_band
from gustline.operators.renames import rename_columns
from gustline.plans import jobs
from gustline.plans.sql_parts import HOURLY_FEATURES, HOURLY_MEANS, SIGNALS_LONG, band, number, utc_hour
from gustline.sources.mappings import mapping_of_kind
from gustline.sources.tables import preview, read_table, table_path
from gustline.spec import COLUMN_KIND, POWER, SIGNALS, WIRE_KIND

DEFAULT_DAY = dt.date(2018, 1, 1)
DEFAULT_CUT = dt.datetime(2018, 7, 1, tzinfo=dt.timezone.utc)


def readings_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "wind_readings"))


def signal_names_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "signal_names"))


def mapping(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return mapping_of_kind(signal_names_table(spark, folder), kind)


DAILY_DISTINCT_TIMESTAMPS_SQL = """
SELECT signal_date, count(DISTINCT signal_ts) AS distinct_signal_ts_count
FROM wind_readings GROUP BY 1
"""


def daily_distinct_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reading times per reading date, NULL date included."""
    return agg.daily_distinct(readings_table(spark, folder))


def daily_distinct_timestamps_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct reading times per date, in fixed memory per date."""
    return agg.daily_distinct_approx(readings_table(spark, folder))


HOURLY_SIGNAL_AVERAGES_SQL = HOURLY_MEANS


def hourly_signal_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the four signals per reading date and UTC hour."""
    return agg.hourly_averages(readings_table(spark, folder))


BAND_READINGS_SQL = f"""
SELECT *, {band(number('ActivePower_kW'))} AS generation_indicator FROM wind_readings
"""


def band_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with the generation band of its active power."""
    return with_band(readings_table(spark, folder))


BAND_HOURLY_SQL = f"""
SELECT *, {band('avg_active_power')} AS generation_indicator FROM ({HOURLY_MEANS}) AS h
"""


def band_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means with the band of the mean active power."""
    return with_band(agg.hourly_averages(readings_table(spark, folder)), power=POWER.hourly)


RENAME_BY_MAPPING_SQL = HOURLY_FEATURES


def rename_by_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Banded hourly means renamed by the column mapping."""
    readings = readings_table(spark, folder)
    hourly = agg.hourly_averages(readings, names=[s.generated_avg for s in SIGNALS])
    banded = with_band(hourly, power=POWER.generated_avg)
    return rename_columns(banded, mapping(spark, folder, COLUMN_KIND))


SIGNALS_LONG_SQL = f"""
SELECT signal_date, signal_ts, create_date, create_ts, sig_name, signal_value FROM ({SIGNALS_LONG}) AS l
"""


def signals_long(spark: SparkSession, folder: str) -> DataFrame:
    """Four rows per reading, one per signal, keyed by wire name."""
    return to_long(readings_table(spark, folder))


LABEL_SIGNALS_SQL = f"""
SELECT l.signal_date, l.signal_ts, l.create_date, l.create_ts, l.signal_value,
       m.sig_mapping_name AS signal_name
FROM ({SIGNALS_LONG}) AS l
LEFT JOIN (SELECT sig_name, sig_mapping_name FROM signal_names WHERE map_kind = 'wire') AS m
  ON l.sig_name = m.sig_name
"""


def label_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Long signal rows with the wire mapping's signal name, unmapped rows kept."""
    long = to_long(readings_table(spark, folder))
    labelled = join_labels(long, mapping(spark, folder, WIRE_KIND), keys=[s.wire for s in SIGNALS])
    return labelled.select("signal_date", "signal_ts", "create_date", "create_ts", "signal_value", "signal_name")


DAY_FILTER_SQL = "SELECT * FROM wind_readings WHERE signal_date = DATE '2018-01-01'"


def day_filter(spark: SparkSession, folder: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """The readings of one reading date."""
    return for_day(readings_table(spark, folder), day)


HOURLY_BAND_COUNTS_SQL = f"""
SELECT generation_status, count(*) AS hours FROM ({HOURLY_FEATURES}) AS f GROUP BY 1
"""


def hourly_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly feature rows per generation band."""
    features = jobs.hourly_features(readings_table(spark, folder), mapping(spark, folder, COLUMN_KIND))
    return agg.band_counts(features)


READING_BAND_COUNTS_SQL = f"""
SELECT signal_date, {band(number('ActivePower_kW'))} AS generation_indicator, count(*) AS readings
FROM wind_readings GROUP BY 1, 2
"""


def reading_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per reading date and generation band."""
    return agg.reading_band_counts(readings_table(spark, folder))


HOURS_CHANGED_SINCE_SQL = f"""
SELECT signal_date, {utc_hour('signal_ts')} AS hour, count(*) AS new_readings,
       min(create_ts) AS first_create_ts, max(create_ts) AS last_create_ts
FROM wind_readings
WHERE create_ts >= TIMESTAMPTZ '2018-07-01 00:00:00+00'
GROUP BY 1, 2
"""


def hours_changed_since(spark: SparkSession, folder: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Hourly groups that received readings at or after an ingest-time cut."""
    return agg.hours_changed_since(readings_table(spark, folder), cut)


def _missing(text: str) -> str:
    return f"({number(text)} IS NULL OR isnan({number(text)}))"


INGEST_QUALITY_COUNTS_SQL = f"""
SELECT create_date, count(*) AS rows,
       count_if(signal_date IS NULL) AS no_date,
       count_if(signal_ts IS NULL) AS no_time,
       count_if({_missing('ActivePower_kW')}) AS no_power,
       count_if({_missing('WindSpeed_m_s')}) AS no_speed,
       count_if({_missing('PowerCurve_kWh')}) AS no_curve,
       count_if({_missing('WindDirection_deg')}) AS no_direction
FROM wind_readings GROUP BY 1
"""


def ingest_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest date, rows lacking a readable date, time or measure."""
    return agg.ingest_quality_counts(readings_table(spark, folder))


TABLE_SCAN_READINGS_SQL = "SELECT * FROM wind_readings"


def table_scan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table as stored."""
    return readings_table(spark, folder)


def preview_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to twenty readings, all columns, full values."""
    return preview(readings_table(spark, folder), 20)


MAPPING_LOOKUP_SQL = "SELECT sig_name, sig_mapping_name FROM signal_names WHERE map_kind = 'column'"


def mapping_lookup(spark: SparkSession, folder: str, kind: str = COLUMN_KIND) -> DataFrame:
    """The signal-name mappings of one kind."""
    return mapping(spark, folder, kind)


HOUR_OF_DAY_SQL = f"SELECT DISTINCT signal_ts, {utc_hour('signal_ts')} AS hour FROM wind_readings"


def hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """UTC hour of each distinct reading time."""
    return readings_table(spark, folder).select("signal_ts").distinct().select(
        "signal_ts", hour_expr("signal_ts").alias("hour")
    )


MEASURE_COERCION_SQL = f"""
SELECT text, {number('text')} AS number FROM (
  SELECT ActivePower_kW AS text FROM wind_readings
  UNION SELECT WindSpeed_m_s FROM wind_readings
  UNION SELECT PowerCurve_kWh FROM wind_readings
  UNION SELECT WindDirection_deg FROM wind_readings
) AS t
"""


def measure_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct measure text with its number."""
    readings = readings_table(spark, folder)
    texts = readings.select(F.explode(F.array(*[F.col(s.column) for s in SIGNALS])).alias("text")).distinct()
    return texts.select("text", as_measure("text").alias("number"))
