"""Every job runs over the copy of the tables with nulls, repeated rows and
repeated keys, and returns a result with stable columns."""

from __future__ import annotations

import tempfile

import pytest

from marketlens import jobs
from marketlens.__main__ import job_names
from marketlens.sources.sinks import export_frame
from marketlens.sources.tables import load_tables
from tests.conftest import data_root


@pytest.mark.parametrize("name", job_names())
def test_job_runs_on_odd_rows(spark, name):
    folder = f"{data_root()}/odd"
    if name == "csv_exports_to_report":
        exports = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for table, rows in load_tables(spark, folder).by_name().items():
            export_frame(rows, f"{exports}/{table}.csv", "csv")
        folder = exports
    result = getattr(jobs, name)(spark, folder)
    rows = result.collect()
    assert len(result.columns) == len(set(result.columns))
    assert all(len(r) == len(result.columns) for r in rows)
