"""Complete match records, published uploads, club packs and the CSV files behind them."""

from __future__ import annotations

import csv
import datetime as dt
import glob

import pytest

from tests.conftest import data_dir
from tests.sqlcheck import normalise, spark_rows
from touchline import jobs
from touchline.plans import batch


def upload(file, lines, day):
    return [(file, k, line, dt.datetime(2024, 9, day)) for k, line in lines]


def test_batch_chooses_the_regular_player_itself(spark, scratch_dir):
    tables = data_dir("sf0.001")
    chosen = jobs.featured_player(spark, tables)
    for name, player in (("chosen", None), ("named", chosen)):
        jobs.report_batch(spark, tables, f"{scratch_dir}/{name}", player=player)
    saved = [normalise(spark_rows(spark.read.csv(f"{scratch_dir}/{n}/player_home_matches", header=True))[1]) for n in ("chosen", "named")]
    assert saved[0] == saved[1] and set(batch.REPORTS) >= {"player_home_matches"}
