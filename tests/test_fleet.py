"""Readings by turbine: agreement with stated SQL, hand-written rows and the forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from gustline.ml.forecast import forecast_next_hour, next_hour_cases
from gustline.operators import abnormal, fleet, fleet_history
from gustline.plans import fleet_queries as queries
from gustline.streaming import stream_table
from gustline.workspace import fresh_path
from tests.compare import assert_same, assert_same_rows, duckdb_rows
from tests.conftest import tables_dir
from tests.test_model import closed_form

CASES = {
    "hourly features": (queries.turbine_hourly_features, queries.TURBINE_HOURLY_FEATURES_SQL),
    "latest readings": (queries.latest_turbine_readings, queries.LATEST_TURBINE_READINGS_SQL),
    "daily energy": (queries.turbine_daily_energy, queries.TURBINE_DAILY_ENERGY_SQL),
    "outages": (queries.turbine_outages, queries.TURBINE_OUTAGES_SQL),
    "power curve": (queries.turbine_power_curve, queries.TURBINE_POWER_CURVE_SQL),
    "abnormal power": (queries.abnormal_power_readings, queries.ABNORMAL_POWER_READINGS_SQL),
    "nearest own reading": (queries.nearest_own_reading, queries.NEAREST_OWN_READING_SQL),
    "ten-minute series": (queries.ten_minute_series, queries.TEN_MINUTE_SERIES_SQL),
    "reading history": (queries.readings_as_known_at, queries.READINGS_AS_KNOWN_AT_SQL),
    "underperformance onset": (queries.underperformance_onset, queries.UNDERPERFORMANCE_ONSET_SQL),
    "outage alerts": (queries.stream_outage_alerts, queries.STREAM_OUTAGE_ALERTS_SQL),
    "status": (queries.stream_turbine_status, queries.STREAM_TURBINE_STATUS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, tables):
    query, sql = CASES[name]
    assert_same(query(spark, tables_dir(tables)), sql, tables_dir(tables))


def readings(spark, rows):
    """Made-up readings of (record, sender, payload turbine, minute of 5 March or None, power)."""
    start = dt.datetime(2018, 3, 5, tzinfo=dt.timezone.utc)
    full = []
    for record, sender, named, minute, power in rows:
        at = None if minute is None else start + dt.timedelta(minutes=minute)
        ingested = start + dt.timedelta(days=1, minutes=record)
        full.append((record, sender, named, at and at.date(), at, ingested.date(), ingested, power, "7.99", "600", "90"))
    return spark.createDataFrame(full, (
        "record_id long, sender string, payload_turbine string, signal_date date, signal_ts timestamp, create_date date, "
        "create_ts timestamp, ActivePower_kW string, WindSpeed_m_s string, PowerCurve_kWh string, WindDirection_deg string"))


def test_hand_written_readings(spark):
    rows = readings(spark, [
        (1, "WTG-1", None, 0, "300"), (2, "gw-a", "WTG-1", 0, "600"),  # a correction through a gateway
        (3, "WTG-1", "", 60, "n/a"), (4, "WTG-1", None, 121, "-60"),
        (5, "gw-a", None, 0, "1"), (6, "gw-a", None, 0, "1"), (7, "WTG-1", None, None, "1"),
    ])
    latest = fleet.latest_readings(rows)
    assert sorted(r.record_id for r in latest.collect()) == [2, 3, 4, 5, 6, 7]
    assert [tuple(r) for r in fleet.daily_energy(latest).collect()] == [
        ("WTG-1", dt.date(2018, 3, 5), 2, 90.0, 200.0, 110.0, 0.45)]
    assert [(r.turbine, r.gap_minutes) for r in fleet.outages(rows).collect()] == [("WTG-1", 61)]
    assert [tuple(r) for r in fleet.power_curve(latest).collect()] == [("WTG-1", 7.5, 2, 270.0, 600.0)]
    status = fleet.fleet_status(rows).collect()
    assert [(r.turbine, r.power_kw, r.generation_indicator, r.readings) for r in status] == [("WTG-1", -60.0, "Low", 4)]


MINUTE = dt.timedelta(minutes=1)
START = dt.datetime(2018, 3, 5)


def test_hand_written_abnormal_readings(spark):
    """One reading is far off, one differs where the others agree; a lone or evenly split class gives none."""
    powers = {"WTG-1": [100, 110, 90, 105, 95, 900, 60], "WTG-2": [5], "WTG-3": [0, 1000], "WTG-4": [7, 7, 7, 8]}
    cases = [(name, minute, str(power)) for name, own in powers.items() for minute, power in enumerate(own)]
    rows = readings(spark, [(i, name, None, minute, power) for i, (name, minute, power) in enumerate(cases)])
    found = abnormal.abnormal_readings(fleet.latest_readings(rows)).collect()
    assert sorted((r.turbine, r.wind_class, r.power_kw, r.usual_kw, r.spread_kw) for r in found) == [
        ("WTG-1", 7.5, 900.0, 100.0, 10.0), ("WTG-4", 7.5, 8.0, 7.0, 0.0)]


def test_very_fast_wind_has_its_own_class(spark):
    speeds = {"7.99": 7.5, "-0.1": -0.5, "1e18": 1e18, "1e300": 1e300}  # the last two are faulty sensors
    row = readings(spark, [(1, "WTG-1", None, 0, "300")]).drop("WindSpeed_m_s")
    rows = row.crossJoin(spark.createDataFrame([(s,) for s in speeds], "WindSpeed_m_s string")).withColumn("turbine", fleet.turbine())
    assert sorted(r.wind_class for r in fleet.power_curve(rows).collect()) == sorted(speeds.values())


def test_medians_are_exact_whatever_the_sketch(spark):
    """With a coarse sketch, most readings lie outside its bounds."""
    rng = np.random.default_rng(4)
    groups = {name: rng.permutation(values) for name, values in {
        "one": [3.0], "two": [1.0, 2.0], "even": rng.normal(size=6000), "odd": rng.normal(size=6001),
        "ties": rng.integers(0, 4, 5000).astype(float), "halves": np.repeat([0.0, 1.0], 2500), "same": np.full(3000, 7.0)}.items()}
    cases = [(name, float(value)) for name, own in groups.items() for value in own]
    rows = spark.createDataFrame(cases, "name string, value double").repartition(7)
    for accuracy in (20, 200, abnormal.SKETCH_ACCURACY):
        found = {r.name: r.median for r in abnormal.group_medians(rows, ["name"], "value", accuracy).collect()}
        assert found == {name: np.median(own) for name, own in groups.items()}


def test_hand_written_comparison_with_own_readings(spark):
    rows = readings(spark, [
        (1, "WTG-1", None, 0, "300"), (2, "WTG-1", None, 0, "n/a"), (3, "WTG-1 ", "WTG-1", 5, "7"), (4, "WTG-1", None, 30, "500"),
        (5, "gw-a", "WTG-1", 10, "310"), (6, "gw-a", "WTG-1", 30, "x"), (7, "gw-a", "WTG-1", 3 * 1440, "1"),
        (8, "gw-a", "WTG-1", -1, "2"), (9, "gw-a", "WTG-2", 5, "3"), (10, "gw-a", None, 5, "3"), (11, "gw-a", "WTG-1", None, "3"),
    ])
    found = {r.record_id: (r.power_kw, r.own_record_id, r.own_power_kw) for r in fleet_history.nearest_own_reading(rows).collect()}
    assert found == {5: (310.0, 2, None), 6: (None, 4, 500.0), 7: (1.0, 4, 500.0), 8: (2.0, None, None), 9: (3.0, None, None)}


def test_hand_written_series(spark):
    rows = readings(spark, [(1, "WTG-1", None, 1, "100"), (2, "WTG-1", None, 9, "300"), (3, "WTG-1", None, 30, "800"),
                            (4, "WTG-1", None, 40, "n/a"), (5, "WTG-1", None, 100, "NaN"), (6, "WTG-1", None, 110, "5")])
    power = {(r.slot_ts - START) // MINUTE: (r.power_kw, r.power_filled) for r in fleet_history.ten_minute_series(rows.withColumn(
        "turbine", fleet.turbine())).collect()}
    assert {slot: value for slot, value in power.items() if value[0] is not None} == {
        0: (200.0, False), 10: (400.0, True), 20: (600.0, True), 30: (800.0, False), 110: (5.0, False)}
    assert set(power) == {*range(0, 120, 10)}  # wind speeds fill the hour from 40 to 100


def test_history_gives_any_past_state(spark):
    rows = spark.read.parquet(f"{tables_dir('odd')}/turbine_readings.parquet")
    history = fleet_history.reading_history(rows)
    for moment in (dt.datetime(2018, 2, 1), dt.datetime(2018, 7, 9, 12), dt.datetime(2030, 1, 1)):
        then = fleet.latest_readings(rows.where(rows.create_ts <= moment)).select("record_id")
        assert_same_rows(fleet_history.as_known_at(history, moment).select("record_id"), then)


def test_hand_written_onset(spark):
    days = [(name, dt.date(2018, 3, day), float(lost), 100.0) for name, losses in
            {"falls": [10, 10, 10, 30, 50], "steady": [10, 10], "improves": [50, 10], "one day": [40]}.items()
            for day, lost in enumerate(losses, 1)]
    daily = spark.createDataFrame(days, "turbine string, day date, lost_kwh double, theoretical_kwh double")
    assert [tuple(r) for r in fleet_history.underperformance_onset(daily).collect()] == [
        ("falls", dt.date(2018, 3, 4), pytest.approx(0.1), pytest.approx(0.4), pytest.approx(60.0))]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 1, 3, 0, 2]])
def test_alerts_do_not_depend_on_batches(spark, order):
    """Readings in files that are read one a batch give the alerts of the whole table, in any order."""
    rows = spark.read.parquet(f"{tables_dir('odd')}/turbine_readings.parquet")
    path = fresh_path(spark, "test-batches")
    step = rows.agg({"record_id": "max"}).first()[0] // 5 + 1
    for part in order:
        rows.where((rows.record_id / step).cast("int") == part).coalesce(1).write.mode("append").parquet(path)
    found = queries.outage_alerts(spark, stream_table(spark, path, max_files_per_trigger=1))
    assert_same_rows(found, duckdb_rows(queries.STREAM_OUTAGE_ALERTS_SQL, tables_dir("odd"))[1])


def test_alert_is_raised_while_the_turbine_is_silent(spark):
    def batch(*rows):
        return spark.createDataFrame([(sender, None, START + heard * MINUTE, START + came * MINUTE) for sender, heard, came in rows],
                                     "sender string, payload_turbine string, signal_ts timestamp, create_ts timestamp")

    def told(heard):
        return sorted((r.turbine, (r.alert_ts - START) // MINUTE, r.back_ts and (r.back_ts - START) // MINUTE)
                      for r in fleet_history.silences(heard).collect())

    heard = fleet_history.heard_stretches(batch(("WTG-1", 0, 1), ("WTG-2", 0, 1), ("WTG-2", 50, 51)))
    assert told(heard) == []
    heard = fleet_history.heard_stretches(batch(("WTG-2", 70, 71), ("WTG-1", 5, 72)), heard)  # the second comes too late to vouch
    assert told(heard) == [("WTG-1", 60, None)]
    heard = fleet_history.heard_stretches(batch(("WTG-1", 90, 95)), heard)
    assert told(heard) == [("WTG-1", 60, 95)]


def test_forecast_equals_closed_form(spark):
    features = queries.turbine_hourly_features(spark, tables_dir("sf0.01"))
    cases = next_hour_cases(features).toPandas()
    x = cases[[c for c in cases if c.startswith("last_")]].to_numpy()
    y = cases["active_power_average"].to_numpy()
    train = (cases["signal_date"] < queries.FORECAST_FROM).to_numpy()
    beta, intercept = closed_form(x[train], y[train], 0.1)
    expected = dict(zip(zip(cases["turbine"], cases["signal_date"], cases["hour"]), intercept + x @ beta))
    found = forecast_next_hour(features, queries.FORECAST_FROM).predictions.collect()
    assert len(found) == (~train).sum() > 0
    for r in found:
        assert r.prediction == pytest.approx(expected[r.turbine, r.signal_date, r.hour], rel=1e-6, abs=1e-6)
