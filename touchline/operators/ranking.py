"""Keeping the best rows: overall, per group, or the first ``n`` per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.column import Column


def keep_maximum(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the greatest non-null ``value``, ties kept.

    The maximum is a one-row aggregate, so broadcasting it has a fixed size.
    No rows come back when every value is null or the input is empty.
    """
    best = df.agg(F.max(value).alias("_best"))
    return df.join(F.broadcast(best), F.col(value) == F.col("_best"), "left_semi")


def keep_group_maximum(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the greatest non-null ``value`` of their group."""
    best = F.max(value).over(Window.partitionBy(*groups))
    return df.withColumn("_best", best).where(F.col(value) == F.col("_best")).drop("_best")


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group under a total order, numbered from 1.

    A ``row_number() <= n`` filter lets Spark insert a partial group limit
    before the shuffle, so each task forwards at most ``n`` rows per group and
    a hot group never reaches one task whole.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)
