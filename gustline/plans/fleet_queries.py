"""Named queries over a folder of tables: readings by turbine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gustline.ml.forecast import forecast_next_hour
from gustline.operators import abnormal, fleet, fleet_history
from gustline.plans.sql_parts import band, number, utc_hour
from gustline.sources.tables import read_table, table_path, write_table
from gustline.streaming.sinks import folded_stream, run_to_end, snapshot_stream
from gustline.streaming.sources import stream_table
from gustline.workspace import fresh_path

FORECAST_FROM = dt.date(2018, 10, 1)

_READINGS = """
SELECT *, coalesce(nullif(payload_turbine, ''), CASE WHEN starts_with(sender, 'WTG-') THEN sender END) AS turbine
FROM turbine_readings
"""


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "turbine_readings"))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(spark, name)
    write_table(df, path, mode="overwrite")
    return read_table(spark, path)


TURBINE_HOURLY_FEATURES_SQL = f"""
SELECT *, {band('active_power_average')} AS generation_status
FROM (SELECT turbine, signal_date, {utc_hour('signal_ts')} AS hour,
             avg({number('ActivePower_kW')}) AS active_power_average,
             avg({number('WindSpeed_m_s')}) AS wind_speed_average,
             avg({number('PowerCurve_kWh')}) AS theo_power_curve_average,
             avg({number('WindDirection_deg')}) AS wind_direction_average
      FROM ({_READINGS}) AS r GROUP BY ALL) AS h
"""


def turbine_hourly_features(spark: SparkSession, folder: str) -> DataFrame:
    """The stored hourly feature table per turbine, gateway records split by their payload's turbine."""
    return _stored(spark, fleet.turbine_hourly_features(_readings(spark, folder)), "turbine-hourly-features")


LATEST_TURBINE_READINGS_SQL = f"""
SELECT record_id, turbine, signal_date, signal_ts, create_date, create_ts,
       ActivePower_kW, WindSpeed_m_s, PowerCurve_kWh, WindDirection_deg
FROM ({_READINGS}) AS r
QUALIFY turbine IS NULL OR signal_ts IS NULL
     OR row_number() OVER (PARTITION BY turbine, signal_ts ORDER BY create_ts DESC, record_id DESC) = 1
"""


def latest_turbine_readings(spark: SparkSession, folder: str) -> DataFrame:
    """A stored readings table in which resent and corrected records count once."""
    return _stored(spark, fleet.latest_readings(_readings(spark, folder)), "latest-turbine-readings")


_MEASURED = f"""
SELECT record_id, turbine, signal_ts, {number('WindSpeed_m_s')} AS speed, {number('ActivePower_kW')} AS power,
       {number('PowerCurve_kWh')} AS curve
FROM ({LATEST_TURBINE_READINGS_SQL}) AS l
WHERE turbine IS NOT NULL AND signal_ts IS NOT NULL
"""

TURBINE_DAILY_ENERGY_SQL = f"""
SELECT *, theoretical_kwh - energy_kwh AS lost_kwh, energy_kwh / nullif(theoretical_kwh, 0) AS performance
FROM (SELECT turbine, CAST(signal_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
             sum(power) / 6 AS energy_kwh, sum(curve) / 6 AS theoretical_kwh
      FROM ({_MEASURED}) AS m WHERE isfinite(power) AND isfinite(curve) GROUP BY ALL) AS d
"""


def turbine_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Each turbine's daily energy, what its theoretical curve promised, and the difference."""
    return fleet.daily_energy(fleet.latest_readings(_readings(spark, folder)))


TURBINE_OUTAGES_SQL = f"""
SELECT turbine, last_seen, next_seen, date_diff('second', last_seen, next_seen) // 60 AS gap_minutes
FROM (SELECT turbine, signal_ts AS next_seen,
             lag(signal_ts) OVER (PARTITION BY turbine ORDER BY signal_ts) AS last_seen
      FROM (SELECT DISTINCT turbine, signal_ts FROM ({_READINGS}) AS r
            WHERE turbine IS NOT NULL AND signal_ts IS NOT NULL) AS t) AS g
WHERE next_seen - last_seen > INTERVAL 60 MINUTE
"""


def turbine_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of more than an hour in which a turbine sent no reading."""
    return fleet.outages(_readings(spark, folder))


TURBINE_POWER_CURVE_SQL = f"""
SELECT turbine, floor(speed * 2) / 2 AS wind_class, count(*) AS readings,
       avg(power) AS mean_power_kw, avg(curve) AS mean_theoretical_kw
FROM ({_MEASURED}) AS m WHERE isfinite(speed) AND isfinite(power) AND isfinite(curve) GROUP BY ALL
"""


def turbine_power_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Each turbine's mean power per wind speed class, beside the theoretical one."""
    return fleet.power_curve(fleet.latest_readings(_readings(spark, folder)))


ABNORMAL_POWER_READINGS_SQL = f"""
WITH m AS (SELECT record_id, turbine, signal_ts, floor(speed * 2) / 2 AS wind_class, power AS power_kw
           FROM ({_MEASURED}) AS r WHERE isfinite(speed) AND isfinite(power) AND isfinite(curve)),
     u AS (SELECT *, median(power_kw) OVER (PARTITION BY turbine, wind_class) AS usual_kw FROM m),
     s AS (SELECT *, median(abs(power_kw - usual_kw)) OVER (PARTITION BY turbine, wind_class) AS spread_kw FROM u)
SELECT record_id, turbine, signal_ts, wind_class, power_kw, usual_kw, spread_kw FROM s
WHERE abs(power_kw - usual_kw) > 5 * spread_kw
"""


def abnormal_power_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far from the power that their turbine usually gives at that wind speed: curtailed, iced or faulty."""
    return abnormal.abnormal_readings(fleet.latest_readings(_readings(spark, folder)))


def next_hour_power_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-hour power of each turbine in the last quarter of 2018, learnt from the months before.

    The errors over these hours are reported on standard output.
    """
    forecast = forecast_next_hour(fleet.turbine_hourly_features(_readings(spark, folder)), FORECAST_FROM)
    forecast.errors.show()
    return forecast.predictions


STREAM_TURBINE_STATUS_SQL = f"""
SELECT turbine, last_signal_ts, power_kw, {band('power_kw')} AS generation_indicator, readings
FROM (SELECT turbine, signal_ts AS last_signal_ts, {number('ActivePower_kW')} AS power_kw,
             count(*) OVER (PARTITION BY turbine) AS readings,
             row_number() OVER (PARTITION BY turbine ORDER BY signal_ts DESC, create_ts DESC, record_id DESC) AS place
      FROM ({_READINGS}) AS r WHERE turbine IS NOT NULL AND signal_ts IS NOT NULL) AS s
WHERE place = 1
"""


def stream_turbine_status(spark: SparkSession, folder: str) -> DataFrame:
    """When each turbine last reported, its power and band, kept current as readings stream in."""
    board, checkpoint = fresh_path(spark, "turbine-status"), fresh_path(spark, "turbine-status-checkpoint")
    stream = stream_table(spark, table_path(folder, "turbine_readings"))
    run_to_end(snapshot_stream(fleet.fleet_status(stream), board, checkpoint))
    return read_table(spark, board)


NEAREST_OWN_READING_SQL = f"""
WITH r AS (SELECT *, {number('ActivePower_kW')} AS power_kw FROM ({_READINGS}) AS t WHERE turbine IS NOT NULL AND signal_ts IS NOT NULL),
     own AS (SELECT turbine, signal_ts, record_id, power_kw FROM r WHERE sender = turbine
             QUALIFY row_number() OVER (PARTITION BY turbine, signal_ts ORDER BY create_ts DESC, record_id DESC) = 1)
SELECT g.record_id, g.turbine, g.signal_ts, g.power_kw,
       own.record_id AS own_record_id, own.signal_ts AS own_signal_ts, own.power_kw AS own_power_kw
FROM (SELECT * FROM r WHERE starts_with(sender, 'gw-')) AS g
ASOF LEFT JOIN own ON g.turbine = own.turbine AND g.signal_ts >= own.signal_ts
"""


def nearest_own_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading that a gateway relayed beside the latest one that the turbine had sent itself."""
    return fleet_history.nearest_own_reading(_readings(spark, folder))


def _series_sql(column: str, name: str) -> str:
    return f"""
    SELECT turbine, unnest(generate_series(slot, CASE WHEN next_slot - slot <= 3600 THEN next_slot - 600 ELSE slot END, 600)) AS filled_slot,
           slot, value, next_slot, next_value, '{name}' AS measure
    FROM (SELECT *, lead(slot) OVER w AS next_slot, lead(value) OVER w AS next_value
          FROM (SELECT turbine, CAST(floor(epoch(signal_ts) / 600) * 600 AS BIGINT) AS slot, avg({number(column)}) AS value
                FROM ({LATEST_TURBINE_READINGS_SQL}) AS l
                WHERE turbine IS NOT NULL AND signal_ts IS NOT NULL AND isfinite({number(column)}) GROUP BY ALL) AS m
          WINDOW w AS (PARTITION BY turbine ORDER BY slot)) AS n
    """


TEN_MINUTE_SERIES_SQL = f"""
SELECT turbine, to_timestamp(filled_slot) AS slot_ts,
       max(value + CASE WHEN filled_slot > slot THEN (next_value - value) * (filled_slot - slot) / (next_slot - slot) ELSE 0 END)
           FILTER (measure = 'power') AS power_kw,
       max(value + CASE WHEN filled_slot > slot THEN (next_value - value) * (filled_slot - slot) / (next_slot - slot) ELSE 0 END)
           FILTER (measure = 'speed') AS wind_speed_m_s,
       bool_or(measure = 'power' AND filled_slot > slot) AS power_filled, bool_or(measure = 'speed' AND filled_slot > slot) AS wind_speed_filled
FROM ({_series_sql('ActivePower_kW', 'power')} UNION ALL {_series_sql('WindSpeed_m_s', 'speed')}) AS s
GROUP BY ALL
"""


def ten_minute_series(spark: SparkSession, folder: str) -> DataFrame:
    """An even ten-minute series of power and wind speed per turbine, short gaps filled."""
    return fleet_history.ten_minute_series(fleet.latest_readings(_readings(spark, folder)))


READINGS_AS_KNOWN_AT_SQL = f"""
SELECT record_id, turbine, signal_date, signal_ts, create_ts AS known_from,
       CASE WHEN turbine IS NOT NULL AND signal_ts IS NOT NULL THEN
           (SELECT min(n.create_ts) FROM ({_READINGS}) AS n
            WHERE n.turbine = r.turbine AND n.signal_ts = r.signal_ts AND n.create_ts > r.create_ts) END AS known_to,
       ActivePower_kW, WindSpeed_m_s, PowerCurve_kWh, WindDirection_deg
FROM ({_READINGS}) AS r
QUALIFY turbine IS NULL OR signal_ts IS NULL
     OR record_id = max(record_id) OVER (PARTITION BY turbine, signal_ts, create_ts)
"""


def readings_as_known_at(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history of readings: which record was the valid one, and when."""
    return _stored(spark, fleet_history.reading_history(_readings(spark, folder)), "reading-history")


UNDERPERFORMANCE_ONSET_SQL = f"""
WITH d AS ({TURBINE_DAILY_ENERGY_SQL}),
     s AS (SELECT d.turbine, day, sum(lost_kwh - p * theoretical_kwh) OVER (PARTITION BY d.turbine ORDER BY day) AS fall
           FROM d JOIN (SELECT turbine, sum(lost_kwh) / sum(theoretical_kwh) AS p FROM d GROUP BY turbine
                        HAVING sum(theoretical_kwh) != 0) AS t ON d.turbine = t.turbine
           QUALIFY lead(day) OVER (PARTITION BY d.turbine ORDER BY day) IS NOT NULL),
     low AS (SELECT turbine, day FROM s QUALIFY row_number() OVER (PARTITION BY turbine ORDER BY fall, day) = 1 AND fall < 0)
SELECT turbine, onset_day, loss_before, loss_after, lost_after - loss_before * theoretical_after AS extra_lost_kwh
FROM (SELECT low.turbine, min(d.day) FILTER (d.day > low.day) AS onset_day,
             sum(lost_kwh) FILTER (d.day <= low.day) / nullif(sum(theoretical_kwh) FILTER (d.day <= low.day), 0) AS loss_before,
             sum(lost_kwh) FILTER (d.day > low.day) / nullif(sum(theoretical_kwh) FILTER (d.day > low.day), 0) AS loss_after,
             sum(lost_kwh) FILTER (d.day > low.day) AS lost_after,
             sum(theoretical_kwh) FILTER (d.day > low.day) AS theoretical_after
      FROM low JOIN d ON d.turbine = low.turbine GROUP BY low.turbine) AS o
"""


def underperformance_onset(spark: SparkSession, folder: str) -> DataFrame:
    """The day from which each turbine lost more of its promised energy than before, and the extra loss since."""
    return fleet_history.underperformance_onset(turbine_daily_energy(spark, folder))


STREAM_OUTAGE_ALERTS_SQL = f"""
WITH v AS (SELECT turbine, create_ts AS since, signal_ts + INTERVAL 60 MINUTE AS until FROM ({_READINGS}) AS r
           WHERE turbine IS NOT NULL AND create_ts <= signal_ts + INTERVAL 60 MINUTE)
SELECT turbine, reached AS alert_ts, next_since AS back_ts
FROM (SELECT turbine, max(until) OVER (PARTITION BY turbine ORDER BY since, until ROWS UNBOUNDED PRECEDING) AS reached,
             lead(since) OVER (PARTITION BY turbine ORDER BY since, until) AS next_since FROM v) AS g
WHERE next_since > reached OR (next_since IS NULL AND reached < (SELECT max(create_ts) FROM turbine_readings))
"""


def outage_alerts(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """The alert table of a stream of readings, once the stream has caught up."""
    alerts, state, checkpoint = (fresh_path(spark, f"outage-alerts{part}") for part in ("", "-state", "-checkpoint"))
    run_to_end(folded_stream(stream, fleet_history.heard_stretches, fleet_history.silences, alerts, state, checkpoint))
    return read_table(spark, alerts)


def stream_outage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every silence of over an hour of a turbine, raised while it lasts, and when it ended."""
    return outage_alerts(spark, stream_table(spark, table_path(folder, "turbine_readings")))
