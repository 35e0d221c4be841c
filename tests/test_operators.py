"""Operator laws on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gustline.ml.power_model import assembler
from gustline.operators.aggregates import daily_distinct, hourly_averages
from gustline.operators.renames import rename_columns
from gustline.sources.mappings import mapping_table
from gustline.sources.tables import preview
from tests.compare import plan_text
from tests.conftest import tables_dir


def test_daily_distinct_ignores_repeats(spark):
    readings = spark.read.parquet(f"{tables_dir('sf0.01')}/wind_readings.parquet")
    once = sorted(map(tuple, daily_distinct(readings).collect()), key=repr)
    thrice = sorted(map(tuple, daily_distinct(readings.unionByName(readings).unionByName(readings)).collect()),
                    key=repr)
    assert once == thrice


def test_hourly_means_weight_repeats(spark):
    rows = [(dt.date(2018, 1, 1), dt.datetime(2018, 1, 1, 5, 0), "10"),
            (dt.date(2018, 1, 1), dt.datetime(2018, 1, 1, 5, 10), "40"),
            (dt.date(2018, 1, 1), dt.datetime(2018, 1, 1, 5, 10), "40")]
    df = spark.createDataFrame(rows, "signal_date date, signal_ts timestamp, ActivePower_kW string") \
        .withColumn("WindSpeed_m_s", F.lit(None).cast("string")) \
        .withColumn("PowerCurve_kWh", F.lit("NaN")) \
        .withColumn("WindDirection_deg", F.lit("n/a"))
    row = hourly_averages(df).first()
    assert row.hour == 5 and row.avg_active_power == 30.0
    assert row.avg_wind_speed is None and row.avg_wind_direction is None
    assert row.avg_power_curve != row.avg_power_curve


def test_preview_orders_when_asked(spark):
    df = spark.range(100).select((F.col("id") * 7 % 100).alias("k"))
    assert [r.k for r in preview(df, 5, order_by=["k"]).collect()] == [0, 1, 2, 3, 4]
    assert "TakeOrderedAndProject" in plan_text(preview(df, 5, order_by=["k"]))
    assert preview(df, 20).count() == 20
    assert preview(df.limit(3), 20).count() == 3


def test_rename_rules(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`avg(a)` int, b int, c int")
    renamed = rename_columns(df, mapping_table(spark, [("avg(a)", "x"), ("AVG(a)", "y"), ("avg(z)", "q"),
                                                       ("avg(a)", "x")]))
    assert renamed.columns == ["x", "b", "c"] and tuple(renamed.first()) == (1, 2, 3)
    with pytest.raises(ValueError, match="one name"):
        rename_columns(df, mapping_table(spark, [("b", "c")]))
    with pytest.raises(ValueError, match="no name"):
        rename_columns(df, mapping_table(spark, [("b", None)]))


@pytest.mark.parametrize("names", [["w", "x"], ["x", "w"], ["x", "\U0001f300", "w", "\uff5e"], [None, "x", "w", "x"]])
def test_first_of_several_names_wins_in_any_row_order(spark, names):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_columns(df, mapping_table(spark, [("a", name) for name in names])).columns == ["w", "b"]


def test_losing_names_cause_no_clash(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    pairs = [("a", "second"), ("b", "second"), ("a", "first")]
    assert rename_columns(df, mapping_table(spark, pairs)).columns == ["first", "second"]
    with pytest.raises(ValueError, match="one name"):
        rename_columns(df, mapping_table(spark, [*pairs, ("b", "first")]))


def test_assembler_skips_invalid_when_asked(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 0.0), (None, 2.0, 3.0, 1.0), (float("nan"), 1.0, 1.0, 1.0)],
                               "wind_speed_average double, theo_power_curve_average double, "
                               "wind_direction_average double, generation_status_index double")
    assert assembler(handle_invalid="skip").transform(df).count() == 1
    with pytest.raises(Exception):
        assembler().transform(df).collect()


def test_measures_as_numbers_converts_text_tables(spark):
    from gustline.operators import measures_as_numbers
    from gustline.spec import MEASURE_COLUMNS

    readings = spark.read.parquet(f"{tables_dir('sf0.01')}/wind_readings.parquet")
    typed = measures_as_numbers(readings)
    assert typed.columns == readings.columns
    assert all(typed.schema[c].dataType.simpleString() == "double" for c in MEASURE_COLUMNS)
    assert typed.count() == readings.count()


def test_delta_tables_go_through_the_delta_source(spark):
    from gustline.sources.tables import read_table, write_table
    from gustline.workspace import fresh_path

    try:
        spark._jvm.java.lang.Class.forName("io.delta.sql.DeltaSparkSessionExtension")
    except Exception:
        pass
    else:
        pytest.skip("the Delta connector is installed")
    path = fresh_path(spark, "test-delta")
    with pytest.raises(Exception, match="(?i)delta"):
        write_table(spark.range(3), path, fmt="delta")
    with pytest.raises(Exception, match="(?i)delta"):
        read_table(spark, path, fmt="delta").collect()
