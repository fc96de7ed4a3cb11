"""Relations between reports that must hold on any input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.sqlcheck import normalise
from touchline.plans import referees
from touchline.tables import APPEARANCES, MATCH_SIDES, read_table

TEAM = "Harbour Athletic"


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, spark):
    d = data_dir(request.param)
    return read_table(spark, d, MATCH_SIDES), read_table(spark, d, APPEARANCES)


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_by_season_referee_figures_add_up(tables):
    m, _ = tables
    overall = {r["referee"]: (r["team_rows"], r["cards"]) for r in referees.referee_workload(m).collect()}
    seasons = referees.referee_workload_by_season(m).groupBy("referee").agg(
        F.sum("team_rows").alias("team_rows"), F.sum("cards").alias("cards")
    )
    assert {r["referee"]: (r["team_rows"], r["cards"]) for r in seasons.collect()} == overall
