"""Shared pieces of the DuckDB statements that state what the queries return.

Each statement runs over views named after the tables (``wind_readings``,
``signal_names``, ``scada_export``, ``wind_messages``) and spells out, in
plain SQL, the rows a query must give.
"""

from __future__ import annotations


def number(text: str) -> str:
    """SQL for the number of a measure text, NULL when it is not a number."""
    return (
        f"CASE WHEN regexp_full_match({text}, "
        r"'^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity) *$') "
        f"THEN TRY_CAST(trim({text}) AS DOUBLE) END"
    )


def band(power: str) -> str:
    """SQL for the generation band of a power value."""
    return (
        f"CASE WHEN {power} < 200 THEN 'Low' WHEN {power} < 600 THEN 'Medium' "
        f"WHEN {power} < 1000 THEN 'High' ELSE 'Exceptional' END"
    )


def utc_hour(ts: str) -> str:
    return f"CAST(hour({ts} AT TIME ZONE 'UTC') AS INTEGER)"


HOURLY_MEANS = f"""
SELECT signal_date, {utc_hour('signal_ts')} AS hour,
       avg({number('ActivePower_kW')}) AS avg_active_power,
       avg({number('WindSpeed_m_s')}) AS avg_wind_speed,
       avg({number('PowerCurve_kWh')}) AS avg_power_curve,
       avg({number('WindDirection_deg')}) AS avg_wind_direction
FROM wind_readings
GROUP BY 1, 2
"""

HOURLY_FEATURES = f"""
SELECT signal_date, hour,
       avg_active_power AS active_power_average,
       avg_wind_speed AS wind_speed_average,
       avg_power_curve AS theo_power_curve_average,
       avg_wind_direction AS wind_direction_average,
       {band('avg_active_power')} AS generation_status
FROM ({HOURLY_MEANS}) AS h
"""

SIGNALS_LONG = f"""
SELECT signal_date, signal_ts, create_date, create_ts,
       {band(number('ActivePower_kW'))} AS generation_indicator,
       'LV ActivePower (kW)' AS sig_name, {number('ActivePower_kW')} AS signal_value
FROM wind_readings
UNION ALL
SELECT signal_date, signal_ts, create_date, create_ts,
       {band(number('ActivePower_kW'))}, 'Wind Speed (m/s)', {number('WindSpeed_m_s')}
FROM wind_readings
UNION ALL
SELECT signal_date, signal_ts, create_date, create_ts,
       {band(number('ActivePower_kW'))}, 'Theoretical_Power_Curve (KWh)', {number('PowerCurve_kWh')}
FROM wind_readings
UNION ALL
SELECT signal_date, signal_ts, create_date, create_ts,
       {band(number('ActivePower_kW'))}, 'Wind Direction (°)', {number('WindDirection_deg')}
FROM wind_readings
"""

USABLE_HOURS = f"""
SELECT * FROM ({HOURLY_FEATURES}) AS f
WHERE isfinite(active_power_average) AND isfinite(wind_speed_average)
  AND isfinite(theo_power_curve_average) AND isfinite(wind_direction_average)
"""
