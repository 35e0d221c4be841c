"""The command-line runner lists and runs named queries."""

from __future__ import annotations

from gustline.__main__ import main
from gustline.plans.registry import named_queries
from tests.conftest import tables_dir


def test_list_names_every_query(spark, capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in named_queries():
        assert f"{name}:" in out


def test_run_shows_rows(spark, capsys):
    assert main(["run", "mapping_lookup", "--tables", tables_dir("sf0.001"), "--show", "3"]) == 0
    out = capsys.readouterr().out
    assert "sig_mapping_name" in out


def test_run_writes_result(spark, tmp_path):
    target = str(tmp_path / "daily")
    assert main(["run", "daily_distinct_timestamps", "--tables", tables_dir("sf0.001"), "--out", target]) == 0
    assert spark.read.parquet(target).count() > 0
