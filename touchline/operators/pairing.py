"""Pairing the two team rows of a match.

``match_sides`` has one row per team per match and no match id.  Two ways of
finding a match's rows are used:

* :func:`pair_matches` is the rule the twelve core reports are defined by: a
  home row and an away row with equal kickoff and equal referee.  Competition
  is not compared and every combination of candidates is a pair.
* :func:`distinct_match_pairs` is the stricter rule used by standings and
  quality checks: exact repeats removed first, then equal competition,
  kickoff and non-null referee.

Both are inner equi-joins on keys that are close to unique per match, so the
shuffle spreads evenly however large the table grows; Spark drops null keys
before the exchange and adaptive execution splits any skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.dedupe import drop_match_copies

# Columns of a team-match row, in table order.
MATCH_COLUMNS = [
    "team", "side", "kickoff", "referee", "goals_for", "goals_against", "xg_for", "xg_against",
    "home_shots", "home_shots_on_target", "home_fouls", "away_fouls", "home_corners",
    "home_yellows", "away_yellows", "home_reds", "away_reds", "competition", "season", "loaded_at",
]


def pair_matches(matches: DataFrame, home: DataFrame | None = None, away: DataFrame | None = None) -> DataFrame:
    """Pair each home row with each away row of equal kickoff and referee.

    Returns every column of the home row plus ``opponent``, the away row's
    team.  A null kickoff or referee never pairs; ``n`` home rows and ``m`` away
    rows sharing both give ``n * m`` pairs, exactly as an inner join does.

    ``home`` and ``away`` let a caller pre-filter either side (for example to
    one team) so the filter is applied before the join's shuffle.
    """
    home = matches.where(F.col("side") == "h") if home is None else home
    away = matches.where(F.col("side") == "a") if away is None else away
    away_keys = away.select("kickoff", "referee", F.col("team").alias("opponent"))
    return home.join(away_keys, ["kickoff", "referee"], "inner").select(
        *[c for c in matches.columns], "opponent"
    )


def distinct_match_pairs(matches: DataFrame) -> DataFrame:
    """Home and away rows of one match, after removing exact repeats.

    A match is a distinct ``h`` row and a distinct ``a`` row with equal
    competition, kickoff and a non-null referee; several candidates give every
    combination.  Columns are prefixed ``h_`` and ``a_`` except the three keys.
    """
    distinct = drop_match_copies(matches)
    keys = ["competition", "kickoff", "referee"]
    home = distinct.where((F.col("side") == "h") & F.col("referee").isNotNull())
    away = distinct.where((F.col("side") == "a") & F.col("referee").isNotNull())
    home = home.select(*keys, *[F.col(c).alias("h_" + c) for c in matches.columns if c not in keys])
    away = away.select(*keys, *[F.col(c).alias("a_" + c) for c in matches.columns if c not in keys])
    return home.join(away, keys, "inner")
