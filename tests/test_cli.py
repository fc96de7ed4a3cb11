"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from touchline.__main__ import available_jobs, main


def test_job_result_is_written(spark, scratch_dir):
    out = os.path.join(scratch_dir, "referee_workload")
    main(["referee_workload", "--tables", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["team_rows", "referee", "cards"]


def test_list_names_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert all(name in out for name in available_jobs())
