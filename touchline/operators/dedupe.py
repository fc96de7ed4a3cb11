"""Removing repeated deliveries.

The delivered tables promise which columns identify a copy: two
``match_sides`` rows equal in competition, kickoff, loaded_at and team are
copies, as are two ``appearances`` rows equal in kickoff, loaded_at and
player_id.  Dropping copies by those keys gives the same rows as comparing
every column, but Spark then shuffles only the keys and the columns a
report goes on to use, because unused columns are pruned through the
de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns that identify a copy in each delivered table.
MATCH_COPY_KEY = ["competition", "kickoff", "loaded_at", "team"]
APPEARANCE_COPY_KEY = ["kickoff", "loaded_at", "player_id"]
UPDATE_COPY_KEY = ["changed_at", "kickoff", "player_id"]


def exact_distinct(df: DataFrame, deal_by: Sequence[str]) -> DataFrame:
    """One row per distinct row, comparing every column with null equal to null.

    Rows are dealt to tasks by ``deal_by`` first, so copies are compared once
    and in parts of a few hundred thousand rows.  ``distinct`` would also look for
    copies before the shuffle, where there are few and a file's rows fill the memory.
    """
    same = Window.partitionBy(*df.columns).orderBy(*deal_by)
    numbered = df.repartition(*deal_by).withColumn("_copy", F.row_number().over(same))
    return numbered.where(F.col("_copy") == 1).drop("_copy")


def drop_copies(df: DataFrame, copy_key: Sequence[str]) -> DataFrame:
    """One row per value of ``copy_key``, for tables whose rows with equal keys are copies."""
    return df.dropDuplicates(list(copy_key))


def drop_match_copies(matches: DataFrame) -> DataFrame:
    """``match_sides`` without exact copies, recognised by the promised copy key.

    The other text columns join the key, where copies agree as well: Spark then
    hashes instead of sorting, and later filters on them reach the scan.
    """
    return drop_copies(matches, [*MATCH_COPY_KEY, *(c for c in ("side", "referee", "season") if c in matches.columns)])


def drop_appearance_copies(players: DataFrame) -> DataFrame:
    """``appearances`` without exact copies, recognised by the promised copy key."""
    return drop_copies(players, APPEARANCE_COPY_KEY)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_by`` value.

    A ``row_number() = 1`` filter, so columns the caller never uses are pruned
    from the scan.  Rows are dealt to tasks by key before they are sorted: few
    have a newer version, and sorting a whole file part to find them would take
    several times the memory.  Rows sharing the key and the order value must be
    copies for the result to be deterministic.
    """
    newest = Window.partitionBy(*keys).orderBy(F.desc(order_by))
    return df.repartition(*keys).withColumn("_newest", F.row_number().over(newest)).where(F.col("_newest") == 1).drop("_newest")
