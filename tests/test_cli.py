"""The command line lists and runs jobs."""

from __future__ import annotations

from adega import cli


def test_runs_a_job_and_writes_it(spark, sf0001, scratch, capsys):
    out = f"{scratch}/cli-out"
    assert cli.main(["run", "units_in_year", sf0001, "--out", out, "--show", "1"]) == 0
    assert spark.read.parquet(out).columns == ["total_units"]
    assert "total_units" in capsys.readouterr().out
