"""Models checked against independent computations on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.sqlcheck import duckdb_rows
from touchline import jobs
from touchline.operators.glm import fit_glm
from touchline.plans.standings import _outcome_probabilities

MATCHES_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_sides)
SELECT h.competition, h.season, h.kickoff, h.team, a.team, h.goals_for, a.goals_for
FROM d h JOIN d a ON h.competition = a.competition AND h.kickoff = a.kickoff AND h.referee = a.referee
WHERE h.side = 'h' AND a.side = 'a' AND h.goals_for IS NOT NULL AND a.goals_for IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_elo_replays_match_by_match(spark, scale):
    tables = data_dir(scale)
    _, games = duckdb_rows(tables, MATCHES_SQL)
    ratings, played = {}, {}
    for comp, _, _, home, away, hg, ag in sorted(games, key=lambda g: (g[0], g[2], g[3], g[4])):
        rh, ra = ratings.get((comp, home), 1500.0), ratings.get((comp, away), 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = 1.0 if hg > ag else 0.5 if hg == ag else 0.0
        ratings[(comp, home)], ratings[(comp, away)] = rh + 20 * (s - e), ra - 20 * (s - e)
        for t in (home, away):
            played[(comp, t)] = played.get((comp, t), 0) + 1
    got = {(r["competition"], r["team"]): r for r in jobs.elo_ratings(spark, tables).collect()}
    assert set(got) == set(ratings)
    for key, rating in ratings.items():
        assert got[key]["matches"] == played[key]
        assert got[key]["rating"] == pytest.approx(rating, abs=1e-9)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_strength_ratings_solve_the_constrained_problem(spark, scale):
    tables = data_dir(scale)
    _, games = duckdb_rows(tables, MATCHES_SQL)
    got = {(r["competition"], r["season"], r["team"]): r["rating"] for r in jobs.team_strength_ratings(spark, tables).collect()}
    groups = {}
    for comp, season, _, home, away, hg, ag in games:
        groups.setdefault((comp, season), []).append((home, away, hg - ag))
    for (comp, season), rows in groups.items():
        teams = sorted({t for h, a, _ in rows for t in (h, a)})
        idx = {t: i for i, t in enumerate(teams)}
        a = np.zeros((len(rows), len(teams)))
        for r, (h, w, _) in enumerate(rows):
            a[r, idx[h]] += 1
            a[r, idx[w]] -= 1
        d = np.array([m for _, _, m in rows], dtype=float)
        # Connected groups of teams, each constrained to sum to zero (KKT system).
        parent = list(range(len(teams)))

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for h, w, _ in rows:
            parent[find(idx[h])] = find(idx[w])
        comps = sorted({find(i) for i in range(len(teams))})
        c = np.array([[1.0 if find(i) == g else 0.0 for i in range(len(teams))] for g in comps])
        kkt = np.block([[2 * a.T @ a, c.T], [c, np.zeros((len(comps), len(comps)))]])
        rhs = np.concatenate([2 * a.T @ d, np.zeros(len(comps))])
        r = np.linalg.solve(kkt, rhs)[: len(teams)]
        for t in teams:
            assert got[(comp, season, t)] == pytest.approx(r[idx[t]], abs=1e-7)


def _newton(x, y, family, iters=100):
    beta = np.zeros(x.shape[1])
    if family == "poisson":
        beta[0] = np.log(y.mean())
    for _ in range(iters):
        eta = x @ beta
        mu = 1 / (1 + np.exp(-eta)) if family == "logistic" else np.exp(eta)
        w = mu * (1 - mu) if family == "logistic" else mu
        beta = beta + np.linalg.solve((x * w[:, None]).T @ x, x.T @ (y - mu))
    return beta


def _pmf(rate, k):
    return math.exp(-rate) * rate**k / math.factorial(k)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_expected_points_equal_poisson_sums(spark, scale):
    tables = data_dir(scale)
    _, games = duckdb_rows(
        tables,
        """
        WITH d AS (SELECT DISTINCT * FROM match_sides)
        SELECT h.competition, h.season, h.team, a.team, h.goals_for, a.goals_for, h.xg_for, a.xg_for
        FROM d h JOIN d a ON h.competition = a.competition AND h.kickoff = a.kickoff AND h.referee = a.referee
        WHERE h.side = 'h' AND a.side = 'a' AND h.goals_for IS NOT NULL AND a.goals_for IS NOT NULL
          AND h.xg_for IS NOT NULL AND a.xg_for IS NOT NULL
        """,
    )
    want = {}
    for comp, season, home, away, hg, ag, hx, ax in games:
        grid = [[_pmf(hx, i) * _pmf(ax, j) for j in range(40)] for i in range(40)]
        win = sum(grid[i][j] for i in range(40) for j in range(i))
        loss = sum(grid[i][j] for i in range(40) for j in range(i + 1, 40))
        draw = sum(grid[i][i] for i in range(40))
        for team, pts, xp in (
            (home, 3 if hg > ag else 1 if hg == ag else 0, 3 * win + draw),
            (away, 3 if ag > hg else 1 if hg == ag else 0, 3 * loss + draw),
        ):
            m, p, x = want.get((comp, season, team), (0, 0, 0.0))
            want[(comp, season, team)] = (m + 1, p + pts, x + xp)
    got = {(r["competition"], r["season"], r["team"]): r for r in jobs.expected_points_table(spark, tables).collect()}
    assert set(got) == set(want)
    for key, (m, p, x) in want.items():
        assert got[key]["matches"] == m and got[key]["points"] == p
        assert got[key]["expected_points"] == pytest.approx(x, abs=1e-6 * m)


def test_outcome_probabilities_add_up_for_any_mean(spark):
    means = [(0.0, 0.0), (-1.0, 2.0), (1.3, 0.4), (120.0, 95.0), (2000.0, 1990.0)]
    odds = _outcome_probabilities(F.col("h"), F.col("a"))
    rows = spark.createDataFrame(means, "h double, a double").select("h", "a", odds.alias("o")).collect()
    for row in rows:
        assert row.o.home + row.o.away + row.o.draw == pytest.approx(1.0, abs=1e-9)
    assert rows[0].o.draw == 1.0
    assert rows[1].o.away == pytest.approx(1 - math.exp(-2.0))


def test_fit_that_does_not_converge_is_an_error(spark):
    rows = spark.createDataFrame([(0.0, 0), (1.0, 1), (2.0, 0), (3.0, 1)], "x double, y int")
    assert fit_glm(rows, ["x"], "y", "logistic").iterations > 2
    with pytest.raises(ArithmeticError):
        fit_glm(rows, ["x"], "y", "logistic", max_iter=2)
