"""gustline: wind-turbine telemetry analytics on Apache Spark.

Logger readings travel from CSV exports through a telemetry topic into a
readings table; daily and hourly aggregates, generation bands, signal-name
mappings and a ridge model of power output run on that table as Spark jobs.
"""

__version__ = "0.1.0"
