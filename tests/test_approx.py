"""Approximate aggregates within their stated error of exact answers computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from tests.conftest import data_dir
from tests.sqlcheck import assert_same, duckdb_rows
from touchline import jobs
from touchline.plans import approx


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_distinct_players_within_error(spark, scale):
    tables = data_dir(scale)
    got = {(r["competition"], r["season"]): (r["rows"], r["players"]) for r in jobs.approx_distinct_players(spark, tables).collect()}
    _, exact = duckdb_rows(
        tables,
        "SELECT competition, season, count(*), count(DISTINCT player_id) FROM appearances GROUP BY 1, 2",
    )
    assert len(got) == len(exact)
    within_5 = 0
    for competition, season, rows, players in exact:
        got_rows, estimate = got[(competition, season)]
        assert got_rows == rows
        error = abs(estimate - players) / players
        assert error <= 0.10
        within_5 += error <= 0.05
    assert within_5 >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_creativity_quantiles_within_rank_error(spark, scale):
    tables = data_dir(scale)
    got = {r["team"]: r for r in jobs.approx_creativity_quantiles(spark, tables).collect()}
    _, rows = duckdb_rows(
        tables,
        "SELECT team, list(creativity ORDER BY creativity) FROM appearances "
        "WHERE minutes > 0 AND creativity IS NOT NULL GROUP BY team",
    )
    assert len(got) == len(rows)
    for team, values in rows:
        n = len(values)
        assert got[team]["rows"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[team][name]]
            assert ranks, (team, name)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_top_scorers_are_exact(spark, scale):
    tables = data_dir(scale)
    assert_same(jobs.approx_top_scorers(spark, tables), tables, approx.APPROX_TOP_SCORERS_SQL)
