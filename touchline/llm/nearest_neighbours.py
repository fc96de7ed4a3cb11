"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Vectors are scaled and given one more component, so that all have length one
and the largest inner product is the smallest distance.  Each hash table cuts
a few random projections into cells of fixed width; their cell numbers are the
bucket.  A query visits its own bucket and those reached by moving to adjacent
cells, in the order in which they are most likely to hold its neighbours: by
the squared distance to the cell walls that are crossed.  Candidates of all
tables are merged and ranked by the exact inner product.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.near_duplicates import whole_groups
from touchline.llm.storage import stored

NEIGHBOURS = 20
TABLES = 8
PROJECTIONS = 4
CELL_WIDTH = 1.6
PROBES = 12
#: Rows of one bucket compared in one step; larger buckets are cut into blocks.
BLOCK_ROWS = 4_000

_ENTRY = "id long, is_query boolean, table int, bucket long, vector array<double>"


def _tables(dimension: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(seed)
    return random.standard_normal((dimension + 1, TABLES * PROJECTIONS)), random.random(TABLES * PROJECTIONS)


def probe_order(places: np.ndarray, probes: int) -> np.ndarray:
    """For each row of places within cells (0 to 1), its ``probes`` best moves of -1, 0 or 1 per projection."""
    moves = np.array(list(itertools.product((0, -1, 1), repeat=places.shape[1])))
    walls = np.stack([np.zeros_like(places), (1 - places) ** 2, places**2], axis=-1)
    cost = sum(walls[:, k, moves[:, k]] for k in range(places.shape[1]))
    return moves[np.argsort(cost, axis=1, kind="stable")[:, :probes]]


def _hash_vectors(longest: dict[int, float], probes: int, seed: int):
    """Bucket entries of vectors; ``longest`` has the greatest length for each number of components."""

    def entries(rows: pd.DataFrame, size: int) -> Iterator[pd.DataFrame]:
        directions, shifts = _tables(size, seed)
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        ids, is_query = rows["id"].to_numpy(), rows["is_query"].to_numpy()
        scaled = vectors / longest[size]
        extra = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        queries = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for asks in (False, True):
            chosen = is_query == asks
            if not chosen.any():
                continue
            points = np.column_stack([queries, np.zeros(len(rows))] if asks else [scaled, extra])[chosen]
            cells = points @ directions / CELL_WIDTH + shifts
            corner = np.floor(cells).astype(np.int64)
            for table in range(TABLES):
                own = slice(table * PROJECTIONS, (table + 1) * PROJECTIONS)
                home = corner[:, None, own]
                visited = home + probe_order((cells - corner)[:, own], probes) if asks else home
                bucket = ((visited + 512) * 1024 ** np.arange(PROJECTIONS)).sum(axis=2)
                yield pd.DataFrame(
                    {
                        "id": np.repeat(ids[chosen], bucket.shape[1]),
                        "is_query": asks,
                        "table": size * TABLES + table,
                        "bucket": bucket.ravel(),
                        "vector": list(np.repeat(vectors[chosen], bucket.shape[1], axis=0)),
                    }
                )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                rows = batch.iloc[at : at + 2_000]
                for size, alike in rows.groupby(rows["vector"].map(len)):
                    yield from entries(alike, size)

    return run


def _nearest_in_block(neighbours: int):
    def rank(rows: pd.DataFrame) -> pd.DataFrame | None:
        asks = rows["is_query"].to_numpy()
        if asks.all() or not asks.any():
            return None
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy())
        queries, others = ids[asks], ids[~asks]
        products = vectors[asks] @ vectors[~asks].T
        products[queries[:, None] == others] = -np.inf
        if len(others) > neighbours:
            least = np.partition(products, -neighbours, axis=1)[:, -neighbours]
        else:
            least = np.full(len(queries), -np.finfo(float).max / 4)
        query, other = np.nonzero(products >= (least - 1e-9 * np.abs(least))[:, None])
        exact = np.einsum("ij,ij->i", vectors[asks][query], vectors[~asks][other])
        kept = queries[query] != others[other]
        return pd.DataFrame({"query_id": queries[query], "vec_id": others[other], "score": exact})[kept]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = ["table", "bucket", "row_block", "query_block"]
        for groups in whole_groups(batches, keys):
            for _, rows in groups.groupby(keys, sort=False):
                ranked = rank(rows)
                if ranked is not None:
                    yield ranked

    return run


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` in double precision, without null or zero vectors and those with null or non-finite components."""
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists(vector, lambda x: x != 0)
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.when(~bad & some, vector).alias("vector")).where(
        "id is not null and vector is not null"
    )


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    neighbours: int = NEIGHBOURS,
    probes: int = PROBES,
    seed: int = 5,
) -> DataFrame:
    """The nearest rows found for every row where ``is_query`` (over the column ``id``) holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    inner product.  Ties go to the smaller id, and a row is not its own
    neighbour.  Vectors that are null, zero or have null or non-finite components
    take no part.  Vectors with different numbers of components have no product,
    so each number is searched by itself.

    Every row is indexed, except copies of a vector that already has more
    copies with smaller ids than neighbours are asked for: those can never be
    returned.  A query whose buckets hold fewer than ``neighbours`` rows is
    compared with all rows, in blocks.
    """
    rows = usable_vectors(vectors, id_col, vector_col)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    # One row per number of components, so never more rows than the longest vector has components.
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.max(length).alias("longest"))
    longest = {row["size"]: row["longest"] for row in sizes.collect()}
    copies = Window.partitionBy("vector").orderBy("id")
    index = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= neighbours + 1).drop("copy")
    asked = rows.where(is_query)
    both = index.withColumn("is_query", F.lit(False)).union(asked.withColumn("is_query", F.lit(True)))
    hashed = both.select("id", "is_query", "vector").mapInPandas(_hash_vectors(longest, probes, seed), _ENTRY)
    entries = stored(hashed, "vector-buckets")
    found = stored(_compare(entries, neighbours), "neighbours")

    def in_one_bucket(some: DataFrame, asks: bool) -> DataFrame:
        bucket = (-F.size("vector")).alias("table"), F.lit(0).cast("long").alias("bucket")
        return some.select("id", F.lit(asks).alias("is_query"), *bucket, "vector")

    answers = found.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"))
    few = asked.join(answers, "id", "left").where(F.coalesce("n", F.lit(0)) < neighbours)
    if not few.isEmpty():
        everything = _compare(in_one_bucket(few, True).union(in_one_bucket(index, False)), neighbours)
        found = _best(found.drop("rank").union(everything.drop("rank")), neighbours)
    return found.select("query_id", "rank", "vec_id", "score")


def _best(candidates: DataFrame, neighbours: int) -> DataFrame:
    merged = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)


def _compare(entries: DataFrame, neighbours: int) -> DataFrame:
    """The best ``neighbours`` rows of each query among the rows that share a bucket with it."""
    blocks = (
        entries.groupBy("table", "bucket")
        .agg(F.count_if("is_query").alias("queries"), F.count_if(~F.col("is_query")).alias("rows"))
        .where("queries > 0 and rows > 0")
        .select(
            "table",
            "bucket",
            F.ceil(F.col("rows") / BLOCK_ROWS).alias("row_blocks"),
            F.ceil(F.col("queries") / BLOCK_ROWS).alias("query_blocks"),
        )
    )
    row_own, query_own = F.pmod(F.xxhash64("id"), "row_blocks"), F.pmod(F.xxhash64("id"), "query_blocks")
    every_row, every_query = (F.sequence(F.lit(0).cast("long"), F.col(c) - 1) for c in ("row_blocks", "query_blocks"))
    placed = (
        entries.join(blocks, ["table", "bucket"])
        .withColumn("row_block", F.explode(F.when(F.col("is_query"), every_row).otherwise(F.array(row_own))))
        .withColumn("query_block", F.explode(F.when(F.col("is_query"), F.array(query_own)).otherwise(every_query)))
        .select("table", "bucket", "row_block", "query_block", "is_query", "id", "vector")
    )
    keys = ["table", "bucket", "row_block", "query_block"]
    ranked = placed.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        _nearest_in_block(neighbours), "query_id long, vec_id long, score double"
    )
    return _best(ranked, neighbours)
