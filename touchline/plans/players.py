"""Player reports: discipline, scoring form and home-match figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import half_up
from touchline.operators import pair_matches


def _card_sums(df: DataFrame, *groups: str) -> DataFrame:
    return df.groupBy(*groups).agg(
        F.sum("yellows").cast("long").alias("yellows"),
        F.sum("reds").cast("long").alias("reds"),
    )


def player_cards_against(players: DataFrame, opponent: str) -> DataFrame:
    """Per (player_id, player), yellows and reds received against ``opponent``.

    Only rows with a yellow card count, so a red card in a match without a
    yellow is not counted.  Sorted by yellows, most first.
    """
    booked = players.where((F.col("opponent") == opponent) & (F.col("yellows") > 0))
    return _card_sums(booked, "player_id", "player").orderBy(
        F.desc_nulls_last("yellows"), F.asc_nulls_last("player_id"), F.asc_nulls_last("player"),
        F.asc_nulls_last("reds"),
    )


PLAYER_CARDS_AGAINST_SQL = """
SELECT player_id, player, CAST(sum(yellows) AS BIGINT) AS yellows, CAST(sum(reds) AS BIGINT) AS reds
FROM appearances WHERE opponent = {opponent} AND yellows > 0
GROUP BY player_id, player
"""


def player_cards_against_all(players: DataFrame) -> DataFrame:
    """:func:`player_cards_against` for every opponent at once."""
    booked = players.where(F.col("opponent").isNotNull() & (F.col("yellows") > 0))
    return _card_sums(booked, "opponent", "player_id", "player")


PLAYER_CARDS_AGAINST_ALL_SQL = """
SELECT opponent, player_id, player, CAST(sum(yellows) AS BIGINT) AS yellows, CAST(sum(reds) AS BIGINT) AS reds
FROM appearances WHERE opponent IS NOT NULL AND yellows > 0
GROUP BY opponent, player_id, player
"""


def player_cards(players: DataFrame) -> DataFrame:
    """Per (player_id, player), yellows, reds and total cards over booked matches.

    ``cards`` sums ``yellows + reds`` per row, so a row with null reds adds
    nothing to it and ``cards`` can differ from ``yellows + reds``.
    """
    booked = players.where(F.col("yellows") > 0)
    per_row = F.col("yellows").cast("long") + F.col("reds").cast("long")
    return (
        booked.groupBy("player_id", "player")
        .agg(
            F.sum("yellows").cast("long").alias("yellows"),
            F.sum("reds").cast("long").alias("reds"),
            F.sum(per_row).alias("cards"),
        )
        .orderBy(F.desc_nulls_last("cards"), F.asc_nulls_last("player_id"), F.asc_nulls_last("player"))
    )


PLAYER_CARDS_SQL = """
SELECT player_id, player, CAST(sum(yellows) AS BIGINT) AS yellows, CAST(sum(reds) AS BIGINT) AS reds,
       CAST(sum(CAST(yellows AS BIGINT) + reds) AS BIGINT) AS cards
FROM appearances WHERE yellows > 0
GROUP BY player_id, player
"""


def _form(df: DataFrame, first: int, last: int, *groups: str) -> DataFrame:
    scorers = df.where(F.col("gameweek").between(first, last) & (F.col("goals") > 0))
    return scorers.groupBy(*groups).agg(
        F.sum("goals").cast("long").alias("goals"),
        half_up(F.avg("creativity"), 2).alias("creativity"),
    )


def scorer_form(players: DataFrame, first: int, last: int) -> DataFrame:
    """Goals and mean creativity of scorers between gameweeks ``first`` and ``last``.

    Rows of every season and competition count together.  Creativity is
    averaged only over matches in which the player scored and rounded half up
    to 2 places.  Players are grouped by id and name and the id is then
    dropped, so a name can occur more than once.
    """
    return (
        _form(players, first, last, "player_id", "player")
        .orderBy(F.desc_nulls_last("goals"), F.asc("player"), F.asc_nulls_last("creativity"))
        .select("player", "goals", "creativity")
    )


SCORER_FORM_SQL = """
SELECT player, CAST(sum(goals) AS BIGINT) AS goals,
       CAST(round(CAST(avg(creativity) AS DECIMAL(38,12)), 2) AS DOUBLE) AS creativity
FROM appearances WHERE gameweek BETWEEN {first} AND {last} AND goals > 0
GROUP BY player_id, player
"""


def scorer_form_by_season(players: DataFrame, first: int, last: int) -> DataFrame:
    """:func:`scorer_form` computed separately for each season, keeping the id."""
    return _form(players, first, last, "season", "player_id", "player")


SCORER_FORM_BY_SEASON_SQL = """
SELECT season, player_id, player, CAST(sum(goals) AS BIGINT) AS goals,
       CAST(round(CAST(avg(creativity) AS DECIMAL(38,12)), 2) AS DOUBLE) AS creativity
FROM appearances WHERE gameweek BETWEEN 1 AND 17 AND goals > 0
GROUP BY season, player_id, player
"""

HOME_MATCH_COLUMNS = ["home_shots", "home_shots_on_target", "home_fouls", "home_corners", "home_yellows"]


def _home_matches(pairs: DataFrame, played: DataFrame, keep_id: bool) -> DataFrame:
    match_side = pairs.select(
        "kickoff", "team", "opponent", *HOME_MATCH_COLUMNS
    )
    joined = played.join(match_side, ["kickoff", "team", "opponent"], "inner")
    first = ["player_id"] if keep_id else []
    return joined.select(
        *first, "player", "team", "opponent", *HOME_MATCH_COLUMNS, "assists", "creativity", "goals"
    )


def player_home_matches(matches: DataFrame, players: DataFrame, team: str, player: str) -> DataFrame:
    """Match figures beside one player's own, for that player's home matches with ``team``.

    Pairs with home team ``team`` join the player's rows (``minutes > 0``)
    on kickoff, team and opponent; away matches never appear.  Both join
    inputs are filtered before the join, so only the team's home pairs and
    the player's appearances are shuffled.
    """
    home = matches.where((F.col("side") == "h") & (F.col("team") == team))
    pairs = pair_matches(matches, home=home)
    played = players.where(
        (F.col("team") == team) & (F.col("player") == player) & (F.col("minutes") > 0)
    )
    return _home_matches(pairs, played, keep_id=False)


PLAYER_HOME_MATCHES_SQL = """
WITH pairs AS (
  SELECT h.*, a.team AS opponent
  FROM match_sides h JOIN match_sides a ON h.kickoff = a.kickoff AND h.referee = a.referee
  WHERE h.side = 'h' AND a.side = 'a')
SELECT p.player, p.team, p.opponent, m.home_shots, m.home_shots_on_target, m.home_fouls, m.home_corners,
       m.home_yellows, p.assists, p.creativity, p.goals
FROM pairs m JOIN appearances p ON m.kickoff = p.kickoff AND m.team = p.team AND m.opponent = p.opponent
WHERE m.team = {team} AND p.player = {player} AND p.minutes > 0
"""


def player_home_matches_all(matches: DataFrame, players: DataFrame) -> DataFrame:
    """:func:`player_home_matches` for every team and player at once, with the id."""
    played = players.where(F.col("minutes") > 0)
    return _home_matches(pair_matches(matches), played, keep_id=True)


PLAYER_HOME_MATCHES_ALL_SQL = """
WITH pairs AS (
  SELECT h.*, a.team AS opponent
  FROM match_sides h JOIN match_sides a ON h.kickoff = a.kickoff AND h.referee = a.referee
  WHERE h.side = 'h' AND a.side = 'a')
SELECT p.player_id, p.player, p.team, p.opponent, m.home_shots, m.home_shots_on_target, m.home_fouls,
       m.home_corners, m.home_yellows, p.assists, p.creativity, p.goals
FROM pairs m JOIN appearances p ON m.kickoff = p.kickoff AND m.team = p.team AND m.opponent = p.opponent
WHERE p.minutes > 0
"""


def regular_player(players: DataFrame, team: str) -> DataFrame:
    """The name that played most often for ``team`` (ties: smallest name).

    A one-row DataFrame used to choose the subject of single-player reports.
    """
    return (
        players.where((F.col("team") == team) & (F.col("minutes") > 0) & F.col("player").isNotNull())
        .groupBy("player")
        .count()
        .orderBy(F.desc("count"), F.asc("player"))
        .limit(1)
        .select("player")
    )


REGULAR_PLAYER_SQL = """
SELECT player FROM appearances WHERE team = {team} AND minutes > 0 AND player IS NOT NULL
GROUP BY player ORDER BY count(*) DESC, player ASC LIMIT 1
"""
