"""Signal names, message schema and band settings shared by every job.

A logger reading carries one time text and four measures.  Each measure is
known under four names along its way through the system:

* the *wire* name, used in CSV headers and JSON messages;
* the *plain* name, the wire name lower-cased with punctuation removed, as a
  header-aware CSV loader with name cleaning returns it;
* the *column* name, safe for Parquet and Delta storage in the readings table;
* the *hourly* alias of its hourly mean, and the *feature* name that the
  name mapping gives that mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Signal:
    wire: str
    plain: str
    column: str
    hourly: str
    feature: str

    @property
    def generated_avg(self) -> str:
        """The name Spark gives ``avg(column)`` when it is not aliased."""
        return f"avg({self.column})"


# The time field of a message, and its plain name.
WIRE_TIME = "Date/Time"
PLAIN_TIME = "date_time"

# The four measures: wire name, plain name, readings column, hourly alias,
# feature name.  The wire names keep their spaces, slash, parentheses and the
# degree sign (U+00B0).
POWER = Signal("LV ActivePower (kW)", "lv_activepower_kw", "ActivePower_kW",
               "avg_active_power", "active_power_average")
SPEED = Signal("Wind Speed (m/s)", "wind_speed_m_s", "WindSpeed_m_s",
               "avg_wind_speed", "wind_speed_average")
CURVE = Signal("Theoretical_Power_Curve (KWh)", "theoretical_power_curve_kwh",
               "PowerCurve_kWh", "avg_power_curve", "theo_power_curve_average")
DIRECTION = Signal("Wind Direction (°)", "wind_direction_deg", "WindDirection_deg",
                   "avg_wind_direction", "wind_direction_average")

SIGNALS: tuple[Signal, ...] = (POWER, SPEED, CURVE, DIRECTION)

# Column order of the logger CSV files, by wire and by plain name.
WIRE_FIELDS: tuple[str, ...] = (WIRE_TIME,) + tuple(s.wire for s in SIGNALS)
PLAIN_FIELDS: tuple[str, ...] = (PLAIN_TIME,) + tuple(s.plain for s in SIGNALS)

# A decoded message: the five wire fields, all strings.
MESSAGE_SCHEMA = StructType([StructField(name, StringType(), True) for name in WIRE_FIELDS])

# Key columns of the time series.
TIME_COLUMNS: tuple[str, ...] = ("signal_date", "signal_ts", "create_date", "create_ts")
MEASURE_COLUMNS: tuple[str, ...] = tuple(s.column for s in SIGNALS)
READINGS_COLUMNS: tuple[str, ...] = TIME_COLUMNS + MEASURE_COLUMNS
HOURLY_KEYS: tuple[str, ...] = ("signal_date", "hour")


def readings_schema(measure_type=DoubleType()) -> StructType:
    """Schema of the readings table; measures are doubles once ingested here."""
    return StructType(
        [
            StructField("signal_date", DateType(), True),
            StructField("signal_ts", TimestampType(), True),
            StructField("create_date", DateType(), True),
            StructField("create_ts", TimestampType(), True),
        ]
        + [StructField(c, measure_type, True) for c in MEASURE_COLUMNS]
    )


# Columns of a topic record, as Spark's Kafka source returns them.
TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

# Generation bands of active power in kW: below 200 Low, below 600 Medium,
# below 1000 High, anything else (1000 and up, missing, NaN) Exceptional.
BAND_EDGES: tuple[float, ...] = (200.0, 600.0, 1000.0)
BAND_LABELS: tuple[str, ...] = ("Low", "Medium", "High", "Exceptional")
BAND_COLUMN = "generation_indicator"
STATUS_COLUMN = "generation_status"

# Mapping kinds in the signal-name table.
WIRE_KIND = "wire"
COLUMN_KIND = "column"

# The mappings the jobs were first written with: wire names to signal names,
# and generated hourly column names to feature names.
DEFAULT_WIRE_MAPPING: tuple[tuple[str, str], ...] = (
    ("LV ActivePower (kW)", "active_power_average"),
    ("Wind Speed (m/s)", "wind_speed_average"),
    ("Theoretical_Power_Curve (KWh)", "theo_power_curve_average"),
    ("Wind Direction (°)", "wind_direction_average"),
)
DEFAULT_COLUMN_MAPPING: tuple[tuple[str, str], ...] = (
    ("avg(ActivePower_kW)", "active_power_average"),
    ("avg(WindSpeed_m_s)", "wind_speed_average"),
    ("avg(PowerCurve_kWh)", "theo_power_curve_average"),
    ("avg(WindDirection_deg)", "wind_direction_average"),
    ("generation_indicator", "generation_status"),
)

# Feature columns of the power model, in vector order, and its label.
MODEL_FEATURES: tuple[str, ...] = (
    SPEED.feature,
    CURVE.feature,
    DIRECTION.feature,
    "generation_status_index",
)
MODEL_LABEL = POWER.feature
