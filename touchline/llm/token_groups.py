"""Similar documents by an exact Jaccard join over groups of documents.

A document is the set of its distinct five-word shingles.  Documents that are
found similar at once are put into one group, and the group's tokens are kept
together: a column of the token-group matrix.  No member can share more
tokens with a document than the whole group does.  So a document first counts
its tokens in every group that it meets, and only a group with enough of them
is opened and its members compared one by one.

The join is exact.  Two bounds keep it away from most of the table:

- a document whose tokens occur hardly anywhere else is similar to none.  That
  is first tried on a part of its tokens, then on all of them;
- two similar documents share one of their first tokens, in any fixed order.
  The rarest come first, so few others have them.  Documents that share one are
  sent to a common place and meet there, never as pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import text_hashing as th
from touchline.llm.components import connected_components
from touchline.llm.near_duplicates import shingle_sets, whole_groups
from touchline.llm.selection import chosen
from touchline.llm.storage import discard, stored

SIMILARITY_PERCENT = 80
#: Of the tokens that two similar documents must share, the part looked for in the first bound.
FIRST_PART = 10
#: Orders in which a document's first token decides whom it may be grouped with.
GROUPINGS = 2
#: Tokens of the documents in one block of a meeting place, and documents compared with a leader in one task.
GROUP_TOKENS = 500_000
GROUP_VISITS = 5_000


def _least_shared(sizes: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The tokens that a document of this size shares with a similar one, at least."""
    return -(-sizes * percent // 100)


def _first_part(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(1, sizes // FIRST_PART)


def _keys(sets: th.RowSets) -> np.ndarray:
    return th.reduce_rows(np.add, th.mix(sets.values + np.uint64(1)), sets.bounds, 0).astype(np.int64)


def _outlines(percent: int) -> Callable:
    def outline(ids: pa.Array, sets: th.RowSets) -> dict:
        sizes = sets.sizes.astype(np.int64)
        shared = _least_shared(sizes, percent)
        tried = sizes - shared + _first_part(sizes)
        return {"doc": ids, "key": _keys(sets), "n_shingles": sizes, "tried": tried, "needed": _first_part(shared)}

    return outline


def _tried_tokens(percent: int) -> Callable:
    def tokens(_: pa.Array, sets: th.RowSets) -> dict:
        sizes = sets.sizes
        place = np.arange(len(sets.values)) - np.repeat(sets.bounds[:-1], sizes)
        tried = place < np.repeat(sizes - _least_shared(sizes, percent) + _first_part(sizes), sizes)
        return {"key": np.repeat(_keys(sets), sizes)[tried], "token": sets.values[tried].astype(np.int64)}

    return tokens


def _whole_sets(_: pa.Array, sets: th.RowSets) -> dict:
    offsets = pa.array(sets.bounds.astype(np.int32))
    firsts = [th.reduce_rows(np.minimum, sets.values * m, sets.bounds, 0) for m in th.odd_constants(31, GROUPINGS)]
    columns = np.stack(firsts, axis=1).astype(np.int64).ravel()
    every = pa.array(np.arange(0, len(columns) + 1, GROUPINGS, dtype=np.int32))
    tokens = pa.ListArray.from_arrays(offsets, pa.array(sets.values.astype(np.int64)))
    return {"key": _keys(sets), "tokens": tokens, "firsts": pa.ListArray.from_arrays(every, pa.array(columns))}


def _from_sets(texts: DataFrame, make: Callable, schema: str) -> DataFrame:
    """The columns that ``make`` computes from the shingle sets of ``texts`` (``doc, text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in th.text_slices(batch.column(1)):
                yield pa.RecordBatch.from_pydict(make(batch.column(0).slice(part.first_row, part.rows), shingle_sets(part)))

    return texts.mapInArrow(run, schema)


def _alone(tokens: DataFrame) -> DataFrame:
    """``(key, alone)``: how many of a set's tokens no other set has, however many documents share the set."""
    holders = tokens.groupBy("token").agg(F.min("key").alias("key"), F.max("key").alias("last"))
    return holders.where("key = last").groupBy("key").agg(F.count("*").alias("alone"))


class TokenGroups:
    """Groups of documents and the matrix of which group holds which token.

    ``components`` names each document's group, in ascending order.
    """

    def __init__(self, keys: np.ndarray, components: np.ndarray, token_sets: list[np.ndarray]):
        self.keys = keys
        self.sizes = np.array([len(tokens) for tokens in token_sets])
        self.ends = np.cumsum(self.sizes)
        self.components, first_members, members = np.unique(components, return_index=True, return_counts=True)
        self.members = [slice(first, first + count) for first, count in zip(first_members, members)]
        self.smallest = np.minimum.reduceat(self.sizes, first_members)
        self.tokens, self.places = np.unique(np.concatenate(token_sets), return_inverse=True)
        groups = len(self.components)
        cells = np.unique(self.places * groups + np.repeat(np.repeat(np.arange(groups), members), self.sizes))
        self.holders = cells % groups
        self.bounds = np.searchsorted(cells, np.arange(len(self.tokens) + 1) * groups)
        self.marked = np.zeros(len(self.tokens), dtype=np.int64)

    def _held(self, tokens: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return place[self.tokens[place] == tokens]

    def promising(self, tokens: np.ndarray, percent: int) -> np.ndarray:
        """The groups that hold enough of a document's tokens for a member to be similar to it."""
        held = self._held(tokens)
        lengths = self.bounds[held + 1] - self.bounds[held]
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        shared = np.bincount(self.holders[np.repeat(self.bounds[held], lengths) + steps], minlength=len(self.components))
        return np.flatnonzero((100 + percent) * shared >= percent * (self.smallest + len(tokens)))

    def similar_member(self, group: int, tokens: np.ndarray, percent: int) -> int | None:
        """The key of a member of one group that is similar to a document."""
        members = self.members[group]
        sizes, ends = self.sizes[members], self.ends[members]
        first = ends[0] - sizes[0]
        held = self._held(tokens)
        self.marked[held] = 1
        shared = np.add.reduceat(self.marked[self.places[first : ends[-1]]], ends - sizes - first)
        self.marked[held] = 0
        similar = np.flatnonzero(100 * shared >= percent * (sizes + len(tokens) - shared))
        return self.keys[members][similar[0]] if len(similar) else None


def links_across_groups(waiting: pd.DataFrame, coming: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that connect the groups of ``coming`` documents with those of ``waiting`` ones.

    Both are ``key, component, tokens``, by ascending component.  Groups that
    are connected already are not compared again.
    """
    groups = TokenGroups(waiting["key"].to_numpy(), waiting["component"].to_numpy(), list(waiting["tokens"]))
    names = np.union1d(groups.components, coming["component"])
    label, place = np.arange(len(names)), np.searchsorted(names, groups.components)
    links = []
    for key, own, tokens in zip(coming["key"], np.searchsorted(names, coming["component"]), coming["tokens"]):
        for group in groups.promising(tokens, percent):
            if label[place[group]] == label[own]:
                continue
            found = groups.similar_member(group, tokens, percent)
            if found is not None:
                links.append((key, found))
                label[label == label[place[group]]] = label[own]
    return links


def _meet(percent: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = ["place", "block", "other"]
        for whole in whole_groups(batches, table):
            for (_, block, other), rows in whole.groupby(table, sort=False):
                waiting, coming = rows[rows["own"] == block], rows[rows["own"] == other]
                if len(waiting) and len(coming):
                    yield pd.DataFrame(links_across_groups(waiting, coming, percent), columns=["a", "b"], dtype="int64")

    return run


def _follow(percent: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, leader = None, None
        for batch in batches:
            links = []
            for place, key, tokens in zip(zip(batch["leader"], batch["share"]), batch["key"], batch["tokens"]):
                if place != at:
                    at, leader = place, tokens
                    continue
                shared = len(np.intersect1d(leader, tokens, assume_unique=True))
                if 100 * shared >= percent * (len(leader) + len(tokens) - shared):
                    links.append((key, place[0]))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _grouped(sets: DataFrame, percent: int) -> DataFrame:
    """Links of documents to the first one with the same first token, in several orders of tokens.

    A leader with very many followers is copied to several tasks, each of which
    takes a share of them.
    """
    firsts = sets.select("key", F.posexplode("firsts").alias("order", "first"))
    leaders = firsts.groupBy("order", "first").agg(F.min("key").alias("leader"))
    led = firsts.join(leaders, ["order", "first"]).where("key <> leader").select("key", "leader").distinct()
    shares = led.groupBy("leader").agg(F.ceil(F.count("*") / GROUP_VISITS).cast("int").alias("shares"))
    one, every = F.pmod(F.xxhash64("key"), "shares").cast("int"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    followers = led.join(shares, "leader").select("key", "leader", one.alias("share"), F.lit(True).alias("follows"))
    first = shares.select(F.col("leader").alias("key"), "leader", every.alias("share"), F.lit(False).alias("follows"))
    return (
        followers.union(first)
        .join(sets.select("key", "tokens"), "key")
        .repartition("leader", "share")
        .sortWithinPartitions("leader", "share", "follows")
        .mapInPandas(_follow(percent), "a long, b long")
    )


def _first_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """``key, size, token, early``: the first tokens of every set, the rarest coming first.

    The first token that two similar sets have in common is among these in both,
    and it is an early one in the smaller set.
    """
    tokens = sets.select("key", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    holders = tokens.groupBy("token").agg(F.count("*").alias("holders"))
    rarest = Window.partitionBy("key").orderBy("holders", "token")
    missing = F.col("size") * (100 - percent)
    return (
        tokens.join(holders, "token")
        .withColumn("before", F.row_number().over(rarest) - 1)
        .where(F.col("before") <= F.floor(missing / 100))
        .select("key", "size", "token", (F.col("before") <= F.floor(missing / (100 + percent))).alias("early"))
    )


def _meetings(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """``key, component, size, place``: where documents meet all those of other groups that may be similar.

    All holders of a first token meet at the place named after the smallest of
    their groups, so a document has a row for each place and not for each
    document or group that it meets.
    """
    first = _first_tokens(sets, percent).join(components.withColumnRenamed("node", "key"), "key", "left")
    first = stored(first.withColumn("component", F.coalesce("component", "key")), "first-tokens")
    spread = F.min("component").alias("place"), F.max("component").alias("last"), F.max("early").alias("early")
    places = first.groupBy("token").agg(*spread).where("early and place < last").select("token", "place")
    meetings = stored(first.join(places, "token").select("key", "component", "size", "place").distinct(), "meetings")
    discard(first)
    return meetings


def _across_groups(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links between documents of different groups.

    A place with very many tokens is cut into blocks, and every two blocks meet
    in a task of their own.
    """
    meetings = _meetings(sets, components, percent)
    blocks = meetings.groupBy("place").agg(F.ceil(F.sum("size") / GROUP_TOKENS).cast("int").alias("blocks"))
    table = ["place", "block", "other"]
    return (
        meetings.join(blocks, "place")
        .withColumn("own", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"block": F.least("own", "with"), "other": F.greatest("own", "with")})
        .select("key", "component", *table, "own")
        .join(sets.select("key", "tokens"), "key")
        .repartition(*table)
        .sortWithinPartitions(*table, "component")
        .mapInPandas(_meet(percent), "a long, b long")
    )


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document with the component it belongs to by links of similarity.

    Two documents are linked when their shingle sets share at least ``percent``
    per cent of their union.  Returns ``doc_id``, ``n_shingles`` (size of the
    set) and ``component_id`` (the smallest id reachable over links, itself
    included).

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Texts of one to four words have their whole word sequence as one shingle.
    Null and blank texts have none and are linked with nothing.  Rows without
    an id take no part and have a null component.  Documents with equal sets
    are compared once.  Rows that repeat an id each get the component of their
    own text.  Other columns are ignored.

    Sets are told apart by 64-bit hashes and tokens by 48-bit ones.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    outlines = _from_sets(texts, _outlines(percent), "doc long, key long, n_shingles long, tried long, needed long")
    outlines = stored(outlines, "outlines")
    distinct = outlines.where("doc is not null and n_shingles > 0").groupBy("key", "tried", "needed").agg(F.min("doc").alias("doc"))

    alone = _alone(_from_sets(texts.where("doc is not null"), _tried_tokens(percent), "key long, token long"))
    promising = distinct.join(alone, "key", "left").where("tried - coalesce(alone, 0) >= needed")
    promising = stored(promising.select("key", "doc"), "promising")

    some_sets = _from_sets(chosen(texts, "doc", promising.select("doc")), _whole_sets, "key long, tokens array<long>, firsts array<long>")
    some_sets = stored(some_sets.join(promising.select("key"), "key", "left_semi").dropDuplicates(["key"]), "token-sets")
    alone = _alone(some_sets.select("key", F.explode("tokens").alias("token")))
    enough = F.lit(100) * (F.size("tokens") - F.coalesce("alone", F.lit(0))) >= percent * F.size("tokens")
    sets = stored(some_sets.join(alone, "key", "left").where(enough).drop("alone"), "token-sets")
    discard(some_sets)

    near = stored(_grouped(sets, percent), "group-links")
    across = _across_groups(sets, connected_components(near), percent)
    linked = connected_components(near.union(across))
    linked = linked.union(linked.select("component", "component")).distinct().withColumnRenamed("node", "key")

    first_docs = distinct.select("key", F.col("doc").alias("first_doc"))
    smallest = linked.join(first_docs, "key").groupBy("component").agg(F.min("first_doc").alias("component_id"))
    of_class = first_docs.join(linked.join(smallest, "component"), "key", "left")
    known = F.col("doc").isNotNull() & (F.col("n_shingles") > 0)
    result = outlines.join(of_class, "key", "left").select(
        F.col("doc").alias("doc_id"),
        "n_shingles",
        F.when(known, F.coalesce("component_id", "first_doc")).otherwise(F.col("doc")).alias("component_id"),
    )
    result = stored(result, "similar-documents")
    for table in (outlines, promising, sets):
        discard(table)
    return result
