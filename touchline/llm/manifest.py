"""A Merkle manifest of a dataset: one hash that stands for all rows, and proofs for single rows.

Each row's digest is a leaf.  The leaves of a group (say, a language) form a
binary hash tree, and the roots of all groups form another one, whose root
stands for the dataset.  A row's proof lists the digests it is hashed with on
the way up, so anyone who knows the root can check that row alone.

Only every few levels of a tree are stored.  The nodes between two stored
levels belong to small aligned subtrees.  A proof rebuilds those from the
stored nodes below them, takes the neighbours it needs and drops the rest.
Every subtree is one row of a Spark table, so neither building nor proving
brings a whole tree into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.numbering import numbered
from touchline.llm.storage import stored

#: Levels from one stored level to the next; a subtree has up to 2 ** LEVELS nodes at its foot.
LEVELS = 6
_STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, joined; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def row_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its value, or ``-`` if null.

    Lengths keep neighbouring fields apart, so different rows never hash the same text.
    """
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold_proof(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to along the steps of its proof."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digests(steps: Column) -> Column:
    """The digests that a proof holds, from the leaf to the root."""
    return F.flatten(F.transform(steps, lambda s: F.array_compact(F.array(s["before"], s["after"]))))


def _parents(nodes: Column) -> Column:
    """The digests of every two consecutive nodes; the last one may be alone."""
    seconds = F.sequence(F.lit(1), F.size(nodes), F.lit(2))
    return F.transform(seconds, lambda i: digest(F.get(nodes, i - 1), F.get(nodes, i)))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """One row per aligned subtree: its nodes in order and ``grown``, the rebuilt levels above them.

    ``height`` is how many levels the subtree rises: all of them, or fewer
    where it is its group's only one and a single node is left earlier.  A
    node without a neighbour is hashed alone.
    """
    size = 1 << LEVELS
    rows = (
        nodes.withColumn("subtree", F.shiftright("position", LEVELS))
        .groupBy("tree", "subtree")
        .agg(F.array_sort(F.collect_list(F.struct("position", "node", "carried"))).alias("nodes"), F.first("total").alias("total"))
        .withColumn("height", F.when(F.col("total") > size, LEVELS).otherwise(F.ceil(F.log2("total"))).cast("int"))
        .withColumn("level_0", F.col("nodes.node"))
    )
    for k in range(LEVELS):
        rows = rows.withColumn(f"level_{k + 1}", F.when(F.col("height") > k, _parents(F.col(f"level_{k}"))))
    grown = F.array(*(f"level_{k}" for k in range(LEVELS + 1)))
    return rows.select("tree", "subtree", "nodes", "total", "height", grown.alias("grown"))


@dataclass
class Forest:
    """The stored levels of all trees, the leaves first, and every tree's ``(tree, root)``."""

    levels: list[DataFrame]
    roots: DataFrame


def grow(leaves: DataFrame) -> Forest:
    """Build the trees over ``leaves``, whose rows are ``tree, position, total, node, carried``."""
    levels = [leaves]
    most = leaves.agg(F.max("total")).first()[0] or 0
    while True:
        tops = _subtrees(levels[-1]).select(
            "tree",
            F.col("subtree").alias("position"),
            F.ceil(F.col("total") / (1 << LEVELS)).alias("total"),
            F.get(F.get("grown", F.col("height")), F.lit(0)).alias("node"),
            F.lit(None).cast("string").alias("carried"),
        )
        levels.append(stored(tops, "manifest-level"))
        most = -(-most // (1 << LEVELS))
        if most <= 1:
            return Forest(levels[:-1], levels[-1].select("tree", F.col("node").alias("root")))


def prove(forest: Forest, above: DataFrame) -> DataFrame:
    """``(tree, position, node, carried, steps, *others)`` for every leaf.

    ``above`` has a row per tree with the ``steps`` that lead on from its root,
    and any other columns that its leaves are to receive.
    """
    others = [c for c in above.columns if c not in ("tree", "steps")]
    paths = above.withColumn("position", F.lit(0).cast("long"))
    for nodes in reversed(forest.levels):
        onward = paths.select("tree", F.col("position").alias("subtree"), F.col("steps").alias("onward"), *others)

        def inner(i: Column) -> Column:
            def step(k: Column) -> Column:
                place = F.floor(i / F.pow(F.lit(2), k)).cast("int")
                level = F.get("grown", k)
                return F.struct(
                    F.when(place % 2 == 1, F.get(level, place - 1)).alias("before"),
                    F.when(place % 2 == 0, F.get(level, place + 1)).alias("after"),
                )

            rising = F.slice(F.array(*(F.lit(k) for k in range(LEVELS))), F.lit(1), F.col("height"))
            return F.concat(F.transform(rising, step).cast(_STEPS), F.col("onward"))

        def proved_node(node: Column, i: Column) -> Column:
            return F.struct(*(node[f].alias(f) for f in ("position", "node", "carried")), inner(i).alias("steps"))

        proved = F.transform("nodes", proved_node)
        paths = _subtrees(nodes).join(onward, ["tree", "subtree"]).select("tree", *others, F.inline(proved))
    return paths


def merkle_manifest(rows: DataFrame, fields: Sequence[str], group_col: str, id_col: str, carried: Column | None = None) -> DataFrame:
    """Every row's leaf and proof.

    Returns ``id``, ``leaf``, ``steps`` (from the leaf to the root), ``subroot``
    (the root of its group), ``root`` (of the dataset) and ``carried``, a text
    computed from the row that its caller wants beside the proof.

    Leaves of a group stand in ascending order of ``id_col``, groups in
    ascending order of their bytes; nulls come first in both, and the rows with
    a null group form a group.  Rows that repeat an id are leaves of their own,
    in the order of their digests.  An empty table has no root and no rows.
    Columns other than ``fields`` do not matter.
    """
    leaves = rows.select(
        # A prefix tells an empty group from a null one and keeps their order.
        F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"),
        row_digest(*(F.col(f) for f in fields)).alias("node"),
        (F.lit(None) if carried is None else carried).cast("string").alias("text"),
    )
    leaves = numbered(leaves, "tree", ["id", "node", "text"], "manifest-leaves")
    carrying = F.struct("id", "text").alias("carried")
    groups = grow(leaves.select("tree", "position", "total", "node", carrying))
    subroots = groups.roots.select(F.lit("all").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("node"))
    subroots = numbered(subroots, "tree", ["name"], "manifest-subroots").withColumnRenamed("name", "carried")
    whole = grow(subroots)
    top = whole.roots.select("tree", F.array().cast(_STEPS).alias("steps"), "root")
    above = prove(whole, top).select(F.col("carried").alias("tree"), "steps", F.col("node").alias("subroot"), "root")
    return prove(groups, above).select(
        F.col("carried.id").alias("id"), F.col("node").alias("leaf"), "steps", "subroot", "root", F.col("carried.text").alias("carried")
    )
