"""Player impact, title odds, suspensions, histories and restatements."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.sqlcheck import duckdb_rows, normalise, spark_rows
from touchline import jobs
from touchline.operators.pairing import MATCH_COLUMNS
from touchline.plans import impact, restatements, suspensions, title_odds

START = dt.datetime(2024, 8, 1)
RULE = "competition string, season string, yellows int, until_gameweek int, ban_matches int"


def appearance(player, day, team="A", opponent="B", minutes=90, yellows=0, gameweek=1, late=1, goals=0, competition="C"):
    kickoff = START + dt.timedelta(days=day)
    return (
        player, f"P{player}", team, opponent, gameweek, kickoff, minutes, goals, 0, 1.0, yellows, 0,
        "2024/25", competition, kickoff + dt.timedelta(hours=late),
    )


def match_rows(spark, rows):
    """Team rows from ``(team, side, day, goals_for, goals_against, xg_for, xg_against)``."""
    full = []
    for team, side, day, scored, missed, xg, xga in rows:
        kickoff = START + dt.timedelta(days=day)
        known = {
            "team": team, "side": side, "kickoff": kickoff, "referee": "R", "goals_for": scored, "goals_against": missed,
            "xg_for": xg, "xg_against": xga, "competition": "C", "season": "2024/25", "loaded_at": kickoff,
        }
        full.append(tuple(known.get(c) for c in MATCH_COLUMNS))
    kinds = dict.fromkeys(MATCH_COLUMNS, "int") | dict.fromkeys(["team", "side", "referee", "competition", "season"], "string")
    kinds |= {"kickoff": "timestamp", "loaded_at": "timestamp", "xg_for": "double", "xg_against": "double"}
    return spark.createDataFrame(full, ", ".join(f"{c} {kinds[c]}" for c in MATCH_COLUMNS))


@pytest.mark.parametrize("job, sql", [
    (jobs.suspension_watch, suspensions.SUSPENSION_WATCH_SQL),
    (jobs.appearance_history, restatements.APPEARANCE_HISTORY_SQL),
    (jobs.season_restatements, restatements.SEASON_RESTATEMENTS_SQL),
])
def test_against_sql(spark, job, sql):
    columns, want = duckdb_rows(data_dir("sf0.01"), sql)
    found_columns, found = spark_rows(job(spark, data_dir("sf0.01")))
    assert found_columns == columns and len(want) > 0
    assert normalise(found) == normalise(want)


def test_title_odds_of_a_league_with_one_match(spark):
    """Two teams meet once; equal teams go by name."""
    sides = [("B", "h", 0, 1, 1, 1.5, 0.8), ("A", "a", 0, 1, 1, 0.8, 1.5)]
    matches = match_rows(spark, sides + sides[:1])

    def chance(mean, goals):
        return math.exp(-mean) * mean**goals / math.factorial(goals)

    home_wins = sum(chance(1.5, h) * chance(0.8, a) for h in range(30) for a in range(h))
    found = {r.team: r for r in title_odds.season_title_odds(matches).collect()}
    assert abs(found["B"].title_odds - home_wins) < 0.02 and found["B"].matches == 1
    assert abs(found["A"].title_odds + found["B"].title_odds - 1) < 1e-9
    assert title_odds.season_title_odds(matches.repartition(3)).exceptAll(title_odds.season_title_odds(matches)).isEmpty()
    assert title_odds.season_title_odds(matches.withColumn("xg_for", F.lit(None).cast("double"))).isEmpty()


def split_feeds(spark):
    """The deliveries and corrections at sf0.001, each dealt into two parts."""
    players, updates = (spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet") for t in ("appearances", "appearance_updates"))
    return [(players.where(F.crc32("player") % 2 == k), updates.where(F.minute("changed_at") % 2 == k)) for k in (0, 1)], players, updates


def test_history_does_not_depend_on_the_order_of_arrival(spark, scratch_dir):
    parts, players, updates = split_feeds(spark)
    restatements.record_versions(spark, f"{scratch_dir}/whole", players, updates)
    for name, order in (("forth", parts), ("back", parts[::-1])):
        for some_players, some_updates in order:
            restatements.record_versions(spark, f"{scratch_dir}/{name}", some_players, some_updates)
    whole = normalise(spark_rows(restatements.read_history(spark, f"{scratch_dir}/whole"))[1])
    assert whole and all(normalise(spark_rows(restatements.read_history(spark, f"{scratch_dir}/{n}"))[1]) == whole for n in ("forth", "back"))
    before = sorted(spark.read.parquet(f"{scratch_dir}/back").inputFiles())
    restatements.record_versions(spark, f"{scratch_dir}/back", players, updates)
    assert sorted(spark.read.parquet(f"{scratch_dir}/back").inputFiles()) == before
