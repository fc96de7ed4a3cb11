"""Approximate aggregates: distinct counts, quantiles and top scorers.

Each one is a mergeable sketch or a partial aggregate, so it is computed
map-side and never gathers a group's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts: a 5%
# error is 2.5 standard deviations and 10% is 5, with about 3 KB per group.
DISTINCT_RSD = 0.02
# Accuracy of percentile_approx: rank error at most n / accuracy, a tenth of
# a 1% rank tolerance, with a sketch far smaller than at finer accuracy.
QUANTILE_ACCURACY = 1_000


def approx_distinct_players(players: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per competition and season: the exact row count and an estimate of distinct players."""
    return players.groupBy("competition", "season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("player_id", rsd).alias("players"),
    )


def approx_creativity_quantiles(players: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per team: rows, and approximate median and 90th percentile of per-match creativity.

    Only rows with minutes played and a creativity value count.  Each value
    returned is one of the team's own values.
    """
    rows = players.where((F.col("minutes") > 0) & F.col("creativity").isNotNull())
    return rows.groupBy("team").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("creativity", 0.5, accuracy).alias("p50"),
        F.percentile_approx("creativity", 0.9, accuracy).alias("p90"),
    )


def approx_top_scorers(players: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` players with the most goals.

    Goals are summed exactly per player (a partial aggregate that shrinks
    the data to one row per player before the shuffle), and the top ``n``
    are taken by a distributed top-k, so the totals carry no error at all.
    """
    totals = players.where(F.col("goals").isNotNull()).groupBy("player_id").agg(
        F.sum("goals").cast("long").alias("goals")
    )
    return totals.where(F.col("goals") > 0).orderBy(F.desc("goals"), F.asc("player_id")).limit(n)


APPROX_TOP_SCORERS_SQL = """
SELECT player_id, CAST(sum(goals) AS BIGINT) AS goals FROM appearances WHERE goals IS NOT NULL
GROUP BY player_id HAVING sum(goals) > 0 ORDER BY goals DESC, player_id ASC LIMIT 100
"""
