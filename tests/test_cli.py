"""The command line lists jobs and runs one into a folder."""

from __future__ import annotations

import tempfile

from marketlens.__main__ import job_names, main
from tests.conftest import data_root


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"monthly_revenue", "run_report_suite", "streaming_daily_revenue", "export_report"} <= set(listed)


def test_runs_a_job_into_a_folder(spark):
    out = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/preview"
    assert main(["run", "preview_report", "--source", f"{data_root()}/sf0.001", "--out", out,
                 "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.count() == 5 and back.columns[0] == "month"
