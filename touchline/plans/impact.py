"""How much each player changes a match's goal difference, apart from team-mates and opponents.

Every match says how many goals the home side won by, and who played for how
long.  A ridge regression over all matches splits that difference among the
players.  It has one unknown per player, so its matrix would have a row and a
column for each of them; it is never built.  Conjugate gradients need only
products of the matrix with a vector.

Players meet the same players all season, so the line-ups of a competition's
season are kept together, as one compact row of arrays.  For each product Spark sends every season the values of its players, and adds up
what the seasons return for each player.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from touchline.operators import latest_per_key
from touchline.plans.quality import latest_appearances
from touchline.workspace import ensure_checkpoint_dir

RIDGE = 100.0
#: Greatest error left in any player's impact.
PRECISION = 1e-5
MAX_STEPS = 500


def _lineups(matches: DataFrame, players: DataFrame) -> DataFrame:
    """``(block, match, margin, player_id, time)``: the minutes that each player was on the pitch, negative for guests.

    ``block`` is the same for all matches of a competition's season.
    """
    keys = ["competition", "team", "kickoff"]
    home = latest_per_key(matches, keys, "loaded_at").where((F.col("side") == "h") & F.col("goals_for").isNotNull())
    home = home.where(F.col("goals_against").isNotNull())
    played = latest_appearances(players).where(F.col("minutes") > 0)
    sides = F.array(
        F.struct(F.col("team").alias("team"), F.col("minutes").alias("time")),
        F.struct(F.col("opponent").alias("team"), (-F.col("minutes")).alias("time")),
    )
    return (
        played.select("player_id", "competition", "kickoff", F.inline(sides))
        .join(home.select(*keys, "season", (F.col("goals_for") - F.col("goals_against")).alias("margin")), keys)
        .select(F.xxhash64("competition", "season").alias("block"), F.struct(*keys).alias("match"), "margin", "player_id", "time")
    )


def _blocks(lineups: DataFrame) -> DataFrame:
    """One row per block: its ``players``, and per line-up entry the places of player (``slot``) and match (``game``).

    Entries are sorted whole numbers, with long repeats, so a block takes few bytes on its way to the values.
    """
    block = Window.partitionBy("block")
    numbered = lineups.repartition("block").select(
        "block",
        "player_id",
        (F.dense_rank().over(block.orderBy("player_id")) - 1).alias("slot"),
        (F.dense_rank().over(block.orderBy("match")) - 1).alias("game"),
        "time",
        F.col("margin").cast("double").alias("margin"),
    )
    entries = F.sort_array(F.collect_list(F.struct("slot", "game", "time", "margin"))).alias("entries")
    rows = numbered.groupBy("block").agg(F.sort_array(F.collect_set("player_id")).alias("players"), entries)
    return rows.select("block", "players", *(F.col(f"entries.{c}").alias(c) for c in ("slot", "game", "time", "margin")))


@F.pandas_udf(ArrayType(DoubleType()))
def _products(slots: pd.Series, games: pd.Series, times: pd.Series, values: pd.Series) -> pd.Series:
    """Per player of a block: over the player's matches, the share played times the sum of all players' values by share played."""
    found = []
    for slot, game, time, value in zip(slots, games, times, values):
        weight = time / 90
        totals = np.bincount(game, weight * value[slot])
        found.append(np.bincount(slot, weight * totals[game], len(value)))
    return pd.Series(found)


def _combined(blocks: DataFrame, places: DataFrame, values: DataFrame) -> DataFrame:
    """``(player_id, combined)``: the products of all blocks for each player's ``value``, added up."""
    sent = places.join(values, "player_id").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("player_id", "value"))).alias("own")
    )
    products = _products("slot", "game", "time", F.col("own.value")).alias("product")
    returned = blocks.join(sent, "block").select("players", products)
    each = returned.select(F.inline(F.arrays_zip("players", "product")).alias("player_id", "product"))
    return each.groupBy("player_id").agg(F.sum("product").alias("combined"))


def player_impact(matches: DataFrame, players: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """Each player's effect on goal difference per ninety minutes.

    A match's predicted margin is the home edge, which is the same for all,
    plus the impacts of the home players less those of the guests, each times
    minutes / 90.  The impacts and the edge minimise the squared errors over
    all matches plus ``ridge`` times the squared impacts.

    Matches are the latest home rows with a score; players are matched to
    them by competition, kickoff and exact team name.  Returns ``player_id,
    matches, impact`` for every player with a match.
    """
    ensure_checkpoint_dir(matches.sparkSession)
    blocks = _blocks(_lineups(matches, players)).checkpoint()
    places = blocks.select("block", F.explode("players").alias("player_id")).repartition("player_id").checkpoint()
    entries = blocks.select("block", "players", F.inline(F.arrays_zip("slot", "game", "time", "margin")))
    weight = F.col("time") / 90
    margins = entries.groupBy("block", "game").agg(F.any_value("margin").alias("margin"))
    count, mean = margins.agg(F.count("*"), F.avg("margin")).first()
    # The best home edge for given impacts is the mean error, so all sums are taken about their means.
    sums = entries.groupBy("block", F.col("players")[F.col("slot")].alias("player_id")).agg(
        F.count_distinct("game").alias("matches"),
        F.sum(weight).alias("presence"),
        F.sum(weight * (F.col("margin") - F.lit(mean or 0.0))).alias("rest"),
    )
    start = sums.groupBy("player_id").agg(*(F.sum(c).alias(c) for c in ("matches", "presence", "rest")))
    state = start.withColumns({"impact": F.lit(0.0), "step": F.col("rest")}).checkpoint()
    present = state.agg(F.sum(F.col("presence") * F.col("step"))).first()[0] or 0.0

    for _ in range(MAX_STEPS):
        product = F.col("combined") + ridge * F.col("step") - F.lit(present / max(count, 1)) * F.col("presence")
        combined = _combined(blocks, places, state.select("player_id", F.col("step").alias("value")))
        state = state.join(combined, "player_id").withColumn("product", product).drop("combined").checkpoint()

        def dot(a: str, b: str) -> F.Column:
            return F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0))

        pairs = [("rest", "rest"), ("step", "product"), ("rest", "product"), ("product", "product")]
        pairs += [("presence", "rest"), ("presence", "product"), ("presence", "step")]
        rest, curve, cross, square, p_rest, p_product, p_step = state.agg(*(dot(*p) for p in pairs)).first()
        # No eigenvalue is below the ridge, so this bounds the error of every impact.
        if rest**0.5 <= ridge * PRECISION:
            return state.select("player_id", "matches", "impact")
        size = rest / curve
        turn = max(rest - 2 * size * cross + size**2 * square, 0.0) / rest
        present = p_rest - size * p_product + turn * p_step
        left = F.col("rest") - size * F.col("product")
        state = state.select(
            "player_id",
            "matches",
            "presence",
            left.alias("rest"),
            (F.col("impact") + size * F.col("step")).alias("impact"),
            (left + turn * F.col("step")).alias("step"),
        )
    raise RuntimeError(f"player impacts did not settle within {MAX_STEPS} steps")
