"""Referee reports: red cards to hosts, card totals and workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import row_cards
from touchline.operators import drop_match_copies, keep_group_maximum, keep_maximum

# Cards of one row as SQL; null when any of the four counts is null.
ROW_CARDS_SQL = "(CAST(home_reds AS BIGINT) + home_yellows + away_yellows + away_reds)"


def top_home_red_referees(matches: DataFrame) -> DataFrame:
    """Referees who showed the most red cards to home sides, ties kept.

    Red cards are summed per referee over home rows (a null referee is a
    group), and every group equal to the greatest non-null sum is kept.  The
    maximum is a one-row aggregate joined back by broadcast, so nothing is
    collected to the driver.
    """
    totals = (
        matches.where(F.col("side") == "h")
        .groupBy("referee")
        .agg(F.sum("home_reds").cast("long").alias("home_reds"))
    )
    return keep_maximum(totals, "home_reds")


TOP_HOME_RED_REFEREES_SQL = """
WITH t AS (SELECT referee, CAST(sum(home_reds) AS BIGINT) AS home_reds
           FROM match_sides WHERE side = 'h' GROUP BY referee)
SELECT referee, home_reds FROM t WHERE home_reds = (SELECT max(home_reds) FROM t)
"""


def top_home_red_referees_by_season(matches: DataFrame) -> DataFrame:
    """:func:`top_home_red_referees` within each competition and season."""
    totals = (
        matches.where(F.col("side") == "h")
        .groupBy("competition", "season", "referee")
        .agg(F.sum("home_reds").cast("long").alias("home_reds"))
    )
    return keep_group_maximum(totals, ["competition", "season"], "home_reds")


TOP_HOME_RED_REFEREES_BY_SEASON_SQL = """
WITH t AS (SELECT competition, season, referee, CAST(sum(home_reds) AS BIGINT) AS home_reds
           FROM match_sides WHERE side = 'h' GROUP BY competition, season, referee),
b AS (SELECT competition, season, max(home_reds) AS best FROM t GROUP BY competition, season)
SELECT t.competition, t.season, t.referee, t.home_reds
FROM t JOIN b ON t.competition IS NOT DISTINCT FROM b.competition
             AND t.season IS NOT DISTINCT FROM b.season AND t.home_reds = b.best
"""


def referee_cards(matches: DataFrame) -> DataFrame:
    """Per referee (null is a group), the sum of every row's cards.

    Both rows of a match count, so totals are twice the per-match figure when
    both rows are present.  Sorted by cards, most first.
    """
    return (
        matches.groupBy("referee")
        .agg(F.sum(row_cards()).alias("cards"))
        .orderBy(F.desc_nulls_last("cards"), F.asc_nulls_last("referee"))
    )


REFEREE_CARDS_SQL = f"""
SELECT referee, CAST(sum({ROW_CARDS_SQL}) AS BIGINT) AS cards FROM match_sides GROUP BY referee
"""


def referee_workload(matches: DataFrame) -> DataFrame:
    """Per named referee, the number of team-match rows and the sum of row cards.

    One aggregate gives both figures, so the table is scanned and shuffled
    once; the null referee is filtered at the scan.
    """
    return (
        matches.where(F.col("referee").isNotNull())
        .groupBy("referee")
        .agg(F.count(F.lit(1)).alias("team_rows"), F.sum(row_cards()).alias("cards"))
        .select("team_rows", "referee", "cards")
    )


REFEREE_WORKLOAD_SQL = f"""
WITH c AS (SELECT referee, CAST(sum({ROW_CARDS_SQL}) AS BIGINT) AS cards FROM match_sides GROUP BY referee),
n AS (SELECT referee, count(*) AS team_rows FROM match_sides GROUP BY referee)
SELECT n.team_rows, n.referee, c.cards FROM n JOIN c ON n.referee = c.referee
"""


def referee_workload_by_season(matches: DataFrame) -> DataFrame:
    """:func:`referee_workload` per competition and season."""
    return (
        matches.where(F.col("referee").isNotNull())
        .groupBy("competition", "season", "referee")
        .agg(F.count(F.lit(1)).alias("team_rows"), F.sum(row_cards()).alias("cards"))
    )


REFEREE_WORKLOAD_BY_SEASON_SQL = f"""
SELECT competition, season, referee, count(*) AS team_rows, CAST(sum({ROW_CARDS_SQL}) AS BIGINT) AS cards
FROM match_sides WHERE referee IS NOT NULL GROUP BY competition, season, referee
"""


def _home_rows_once(matches: DataFrame) -> DataFrame:
    return drop_match_copies(matches).where((F.col("side") == "h") & F.col("referee").isNotNull())


def referee_home_bias(matches: DataFrame) -> DataFrame:
    """Per referee, yellow cards per match shown to home and to away sides.

    Exact repeats count once and only home rows count, one per match.
    """
    rows = _home_rows_once(matches)
    return (
        rows.groupBy("referee")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.avg("home_yellows").alias("home_yellows_per_match"),
            F.avg("away_yellows").alias("away_yellows_per_match"),
        )
        .withColumn("difference", F.col("home_yellows_per_match") - F.col("away_yellows_per_match"))
    )


REFEREE_HOME_BIAS_SQL = """
SELECT referee, count(*) AS matches, avg(home_yellows) AS home_yellows_per_match,
       avg(away_yellows) AS away_yellows_per_match, avg(home_yellows) - avg(away_yellows) AS difference
FROM (SELECT DISTINCT * FROM match_sides) WHERE side = 'h' AND referee IS NOT NULL
GROUP BY referee
"""


def referee_cards_per_match(matches: DataFrame) -> DataFrame:
    """Per referee, cards counted once per match, and cards per carded match.

    The corrected form of :func:`referee_cards`: exact repeats count once and
    only home rows count, so each match contributes once.
    """
    rows = _home_rows_once(matches).withColumn("_cards", row_cards())
    return (
        rows.groupBy("referee")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count("_cards").alias("carded_matches"),
            F.sum("_cards").alias("cards"),
        )
        .withColumn("cards_per_match", F.try_divide(F.col("cards").cast("double"), F.col("carded_matches")))
    )


REFEREE_CARDS_PER_MATCH_SQL = f"""
SELECT referee, count(*) AS matches, count({ROW_CARDS_SQL}) AS carded_matches,
       CAST(sum({ROW_CARDS_SQL}) AS BIGINT) AS cards,
       sum({ROW_CARDS_SQL}) / nullif(count({ROW_CARDS_SQL}), 0) AS cards_per_match
FROM (SELECT DISTINCT * FROM match_sides) WHERE side = 'h' AND referee IS NOT NULL
GROUP BY referee
"""


def referee_strictness_trend(matches: DataFrame) -> DataFrame:
    """Per referee and season: matches, cards per match, and the change since the referee's previous season.

    Each match counts once (copies removed, home rows with a referee) and
    only matches whose four card counts are all known count towards the
    rate.  The previous season is the referee's latest earlier season
    present; seasons are ordered as written (``2019/20`` before
    ``2020/21``).  The window sees one row per referee-season.
    """
    rows = _home_rows_once(matches).withColumn("_cards", row_cards())
    seasons = rows.groupBy("referee", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count("_cards").alias("carded_matches"),
        F.sum("_cards").alias("cards"),
    ).withColumn("cards_per_match", F.try_divide(F.col("cards").cast("double"), F.col("carded_matches")))
    previous = F.lag("cards_per_match").over(Window.partitionBy("referee").orderBy("season"))
    return seasons.withColumn("change", F.col("cards_per_match") - previous).select(
        "referee", "season", "matches", "carded_matches", "cards", "cards_per_match", "change"
    )


REFEREE_STRICTNESS_TREND_SQL = f"""
WITH s AS (
  SELECT referee, season, count(*) AS matches, count({ROW_CARDS_SQL}) AS carded_matches,
         CAST(sum({ROW_CARDS_SQL}) AS BIGINT) AS cards,
         sum({ROW_CARDS_SQL}) / nullif(count({ROW_CARDS_SQL}), 0) AS cards_per_match
  FROM (SELECT DISTINCT * FROM match_sides) WHERE side = 'h' AND referee IS NOT NULL
  GROUP BY referee, season)
SELECT referee, season, matches, carded_matches, cards, cards_per_match,
       cards_per_match - lag(cards_per_match) OVER (PARTITION BY referee ORDER BY season) AS change
FROM s
"""


def referee_team_exposure(matches: DataFrame) -> DataFrame:
    """Per referee, season and team: matches refereed and cards shown to that team.

    Exact repeats count once and only rows with a referee count; each team
    row is one match of that team.  A team's cards in a match are its own
    side's yellows plus reds (home columns on an ``h`` row, away columns on
    an ``a`` row); a match with either count null is left out of
    ``cards`` and ``carded_matches``.  Shows which teams a referee handles
    often, and how harshly.
    """
    rows = drop_match_copies(matches).where(F.col("referee").isNotNull() & F.col("side").isin("h", "a"))
    home = F.col("side") == "h"
    own_cards = F.when(home, F.col("home_yellows").cast("long") + F.col("home_reds")).otherwise(
        F.col("away_yellows").cast("long") + F.col("away_reds")
    )
    totals = rows.withColumn("_cards", own_cards).groupBy("referee", "season", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count("_cards").alias("carded_matches"),
        F.sum("_cards").alias("cards"),
    )
    return totals.withColumn(
        "cards_per_match", F.try_divide(F.col("cards").cast("double"), F.col("carded_matches"))
    )


REFEREE_TEAM_EXPOSURE_SQL = """
WITH r AS (
  SELECT referee, season, team,
         CASE WHEN side = 'h' THEN CAST(home_yellows AS BIGINT) + home_reds
              ELSE CAST(away_yellows AS BIGINT) + away_reds END AS c
  FROM (SELECT DISTINCT * FROM match_sides) WHERE referee IS NOT NULL AND side IN ('h', 'a'))
SELECT referee, season, team, count(*) AS matches, count(c) AS carded_matches, CAST(sum(c) AS BIGINT) AS cards,
       sum(c) / nullif(count(c), 0) AS cards_per_match
FROM r GROUP BY referee, season, team
"""
