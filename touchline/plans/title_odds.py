"""How likely each team was to win its season, judged by the chances of every match."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import distinct_match_pairs

#: Seasons played anew; odds are then within 0.02 of the truth but for one team in many millions.
REPLAYS = 20_000
#: Team results held at once.
HELD_RESULTS = 2_000_000
#: Equal parts of the range of random numbers; most parts belong to one number of goals.
PART_STARTS = np.arange(0, 2**32 + 1, 2**22, dtype=np.float64)
#: Above this mean, goals are drawn without a table.
TABLE_MEAN = 30.0


def goal_bounds(means: np.ndarray) -> np.ndarray:
    """Per mean, where the range of 32-bit numbers passes from each number of goals to the next."""
    terms = np.minimum(means, TABLE_MEAN)[:, None] / np.arange(1, 128)
    chances = np.cumprod(np.hstack([np.exp(-np.minimum(means, TABLE_MEAN))[:, None], terms]), axis=1)
    return np.minimum(np.cumsum(chances, axis=1), 1.0) * 2.0**32


def poisson_draws(random: np.random.Generator, mean: float, bounds: np.ndarray, count: int) -> np.ndarray:
    """``count`` independent Poisson numbers.

    Each takes one 32-bit random number, whose place among the ``bounds`` of its
    mean is the number of goals.  A table answers that for whole parts of the
    range; only numbers in a part that holds a boundary are searched for.
    """
    if mean > TABLE_MEAN:
        return random.poisson(mean, count)
    edges = np.searchsorted(bounds, PART_STARTS, side="right")
    goals = np.where(edges[:-1] == edges[1:], edges[:-1], -1).astype(np.int32)
    drawn = random.integers(0, 2**32, count, dtype=np.uint32)
    found = goals.take(drawn >> np.uint32(22))
    unclear = np.flatnonzero(found < 0)
    found[unclear] = np.minimum(np.searchsorted(bounds, drawn[unclear].astype(np.float64), side="right"), 127)
    return found


def title_shares(
    home: np.ndarray, away: np.ndarray, home_xg: np.ndarray, away_xg: np.ndarray, teams: int, seed: int, replays: int
) -> np.ndarray:
    """Each team's share of ``replays`` titles; teams are numbered in the order that breaks ties."""
    random = np.random.default_rng(seed)
    titles = np.zeros(teams, dtype=np.int64)
    step = max(1, HELD_RESULTS // teams)
    home_bounds, away_bounds = goal_bounds(home_xg), goal_bounds(away_xg)
    kind = np.int32 if max(home_xg.max(), away_xg.max()) <= TABLE_MEAN else np.int64
    for done in range(0, replays, step):
        count = min(step, replays - done)
        points, difference, goals = np.zeros((3, teams, count), dtype=kind)
        for host, guest, *chances in zip(home, away, home_xg, home_bounds, away_xg, away_bounds):
            scored, conceded = (poisson_draws(random, *side, count) for side in (chances[:2], chances[2:]))
            margin = scored - conceded
            sign = np.sign(margin)
            points[host] += 1 + sign + (sign > 0)
            points[guest] += 1 - sign + (sign < 0)
            difference[host] += margin
            difference[guest] -= margin
            goals[host] += scored
            goals[guest] += conceded
        leading = np.ones_like(points, dtype=bool)
        for figure in (points, difference, goals):
            leading &= figure == np.where(leading, figure, np.iinfo(kind).min).max(axis=0)
        titles += np.bincount(leading.argmax(axis=0), minlength=teams)
    return titles / replays


def _replay(replays: int):
    def season(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["kickoff", "home_team", "away_team", "home_xg", "away_xg"])
        teams, numbers = np.unique(np.concatenate([rows["home_team"], rows["away_team"]]).astype(object), return_inverse=True)
        home, away = numbers[: len(rows)], numbers[len(rows) :]
        competition, name = rows["competition"].iloc[0], rows["season"].iloc[0]
        seed = zlib.crc32(f"{competition}\n{name}".encode())
        odds = title_shares(home, away, rows["home_xg"].to_numpy(), rows["away_xg"].to_numpy(), len(teams), seed, replays)
        played = np.bincount(numbers, minlength=len(teams))
        return pd.DataFrame({"competition": competition, "season": name, "team": teams, "matches": played, "title_odds": odds})

    return season


def season_title_odds(matches: DataFrame, replays: int = REPLAYS) -> DataFrame:
    """Per competition and season, the chance of each team to come first.

    All matches are played anew many times.  Home and away goals are independent
    Poisson counts, whose means are the expected goals of both sides on the
    home row.  Teams rank by points, goal difference, goals and name, as in the
    league table.  Random numbers depend only on the competition and season, so
    the same matches give the same odds on every run.

    Matches are distinct home and away rows of equal competition, season,
    kickoff and referee whose home row has both expected-goals values.  A task
    holds the matches of one competition's season.
    """
    pairs = distinct_match_pairs(matches).where("h_season = a_season and h_xg_for >= 0 and h_xg_against >= 0")
    usable = pairs.where(~F.isnan("h_xg_for") & ~F.isnan("h_xg_against")).select(
        "competition",
        F.col("h_season").alias("season"),
        "kickoff",
        F.col("h_team").alias("home_team"),
        F.col("a_team").alias("away_team"),
        F.col("h_xg_for").alias("home_xg"),
        F.col("h_xg_against").alias("away_xg"),
    )
    schema = "competition string, season string, team string, matches long, title_odds double"
    return usable.groupBy("competition", "season").applyInPandas(_replay(replays), schema)
