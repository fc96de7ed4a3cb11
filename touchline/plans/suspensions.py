"""Players whose yellow cards bring a suspension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.plans.quality import latest_appearances


def suspension_watch(players: DataFrame, rules: DataFrame) -> DataFrame:
    """The match at which each player reached each suspension threshold of a competition and season.

    A threshold counts the yellow cards of the gameweeks up to its
    ``until_gameweek``, or of the whole season where that is null; matches
    without a gameweek count only then.  Cards add up across a player's teams.
    ``yellows`` is the total over all matches that the threshold covers.

    Every row takes part in the search for the latest version, but only rows
    with a yellow card, about one in ten, take more than their key along.
    """
    thresholds = rules.distinct().select(
        "competition", "season", F.col("yellows").alias("threshold"), "until_gameweek", "ban_matches"
    )
    told = F.struct("competition", "season", "player", "team", "opponent", "gameweek", "yellows")
    versions = players.select("player_id", "kickoff", "loaded_at", F.when(F.col("yellows") > 0, told).alias("carded"))
    latest = latest_appearances(versions).where("carded is not null").select("player_id", "kickoff", "carded.*")
    covered = F.col("until_gameweek").isNull() | (F.col("gameweek") <= F.col("until_gameweek"))
    carded = latest.join(thresholds, ["competition", "season"]).where(covered)
    counted = Window.partitionBy("competition", "season", "player_id", "threshold").orderBy("kickoff")
    so_far = F.sum("yellows").over(counted.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("yellows").over(counted.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    totals = carded.withColumns({"so_far": so_far, "total": total})
    reached = totals.where((F.col("so_far") >= F.col("threshold")) & (F.col("so_far") - F.col("yellows") < F.col("threshold")))
    return reached.select(
        "competition", "season", "player_id", "threshold", F.col("kickoff").alias("reached_at"),
        "player", "team", "opponent", "gameweek", F.col("total").alias("yellows"), "ban_matches",
    )


SUSPENSION_WATCH_SQL = """
WITH l AS (SELECT DISTINCT * FROM appearances
           QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY player_id, kickoff)),
c AS (
  SELECT l.*, r.yellows AS threshold, r.ban_matches,
         sum(coalesce(l.yellows, 0)) OVER (w ORDER BY kickoff) AS so_far,
         sum(coalesce(l.yellows, 0)) OVER w AS total
  FROM l JOIN (SELECT DISTINCT * FROM suspension_rules) r
    ON l.competition = r.competition AND l.season = r.season
   AND (r.until_gameweek IS NULL OR l.gameweek <= r.until_gameweek)
  WINDOW w AS (PARTITION BY l.competition, l.season, l.player_id, r.yellows))
SELECT competition, season, player_id, threshold, kickoff AS reached_at, player, team, opponent, gameweek,
       CAST(total AS BIGINT) AS yellows, ban_matches
FROM c WHERE so_far >= threshold
QUALIFY row_number() OVER (PARTITION BY competition, season, player_id, threshold ORDER BY kickoff) = 1
"""
