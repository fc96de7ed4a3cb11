"""Best-fit-decreasing packing of token pieces into sequences of fixed capacity.

Best-fit decreasing looks only at lengths, and there are no more different
lengths than the capacity.  The plan is therefore made on the histogram of
lengths: runs of equal pieces go into runs of equally filled bins, the tightest
open bins first, which a segment tree over remaining capacities finds in
logarithmic time.  The plan's size depends on the capacity, not on the number
of documents, and Spark then places every piece by its rank among the pieces
of its length.  The result is one packing of the whole corpus, without any
bins left half empty between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.storage import stored
from touchline.llm.tokens import text_encoder

CAPACITY = 1024
END_ID = 2

_PIECE = "doc_id long, piece int, start long, length long, tokens binary"
_PLAN = "length long, first_rank long, end_rank long, first_bin long, per_bin long, used long"


@dataclass
class Bins:
    """Consecutive bins that are filled alike."""

    first: int
    count: int
    used: int


class OpenBins:
    """Open bins by remaining capacity, in a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.runs: list[list[Bins]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.filled[node] += change
            node //= 2

    def put(self, room: int, bins: Bins) -> None:
        self.runs[room].append(bins)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, Bins] | None:
        """Remove and return bins with the least room that still holds ``length``."""
        node = self.leaves + length
        if not self.filled[node]:
            while node > 1 and (node % 2 or not self.filled[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.runs[room].pop()


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``histogram[length]`` pieces of each length, longest first, each in the tightest open bin.

    A row ``(length, first_rank, end_rank, first_bin, per_bin, used)`` puts the
    pieces of those ranks into consecutive bins from ``first_bin``, ``per_bin``
    to a bin, after the ``used`` tokens that the bins already hold.
    """
    plan, bins, opened = [], OpenBins(capacity), 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            found = bins.take_tightest(length)
            if not found:
                per_bin = capacity // length
                found = capacity, Bins(opened, -(-left // per_bin), 0)
                opened += found[1].count
            room, run = found
            per_bin = room // length
            full = min(run.count, left // per_bin)
            if full:
                plan.append((length, rank, rank + full * per_bin, run.first, per_bin, run.used))
                rank, left = rank + full * per_bin, left - full * per_bin
                bins.put(room - per_bin * length, Bins(run.first, full, run.used + per_bin * length))
            rest = Bins(run.first + full, run.count - full, run.used)
            if left and rest.count:
                plan.append((length, rank, rank + left, rest.first, left, rest.used))
                bins.put(room - left * length, Bins(rest.first, 1, rest.used + left * length))
                rest, left = Bins(rest.first + 1, rest.count - 1, rest.used), 0
            if rest.count:
                bins.put(room, rest)
    return plan


def pack_best_fit(items: DataFrame, length_col: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``items`` with the ``sequence_id`` and ``offset`` that best-fit decreasing gives each row.

    Offsets run from 0 without gaps in every sequence.  Rows whose length is
    null, below 1 or above the capacity get a null place.  Input columns named
    ``sequence_id`` or ``offset`` are replaced.
    """
    kept = [c for c in items.columns if c not in ("sequence_id", "offset")]
    rows = items.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("item"),
        F.when(F.col(length_col).between(1, capacity), F.col(length_col).cast("long")).alias("length"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows, "pieces")

    in_part = rows.where("length is not null").groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = in_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rank_before"))
    histogram = {r["length"]: r["n"] for r in in_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = items.sparkSession.createDataFrame(plan_best_fit(histogram, capacity), _PLAN)

    in_order = Window.partitionBy("length", "part").orderBy("row")
    ranked = (
        rows.where("length is not null")
        .withColumn("rank", F.row_number().over(in_order).cast("long") - 1)
        .join(firsts, ["length", "part"])
        .withColumn("rank", F.col("rank") + F.col("rank_before"))
    )
    step = F.col("rank") - F.col("first_rank")
    placed = ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "plan_length")),
        F.expr("length = plan_length and rank >= first_rank and rank < end_rank"),
    ).select(
        "item",
        (F.col("first_bin") + F.floor(step / F.col("per_bin"))).alias("sequence_id"),
        (F.col("used") + F.pmod(step, "per_bin") * F.col("length")).alias("offset"),
    )
    unplaced = rows.where("length is null").select("item", F.lit(None).cast("long"), F.lit(None).cast("long"))
    return placed.union(unplaced).select("item.*", "sequence_id", "offset")


def _cut(vocabulary: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids, sizes = encoder.encode([t or "" for t in rows.column(1).to_pylist()])
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, np.uint32(end_id))
                sizes = sizes + 1
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = sizes - (pieces - 1) * capacity
                start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[doc], capacity)
                bounds = np.concatenate([[0], np.cumsum(length)]) * 4
                buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0).take(pa.array(doc)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start.astype(np.int64)),
                        pa.array(length.astype(np.int64)),
                        pa.BinaryArray.from_buffers(pa.binary(), len(doc), buffers),
                    ],
                    names=["doc_id", "piece", "start", "length", "tokens"],
                )

    return run


def token_pieces(
    docs: DataFrame,
    vocabulary: str,
    end_id: int = END_ID,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document as pieces of at most ``capacity`` token ids, ready to be packed.

    A document is its whole text's ids and then ``end_id``; a null or empty
    text has only that.  Longer documents are cut so that every piece but the
    first is full.  ``tokens`` holds the ids as little-endian unsigned 32-bit
    integers.  Rows without an id or with a repeated one are documents of
    their own.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_cut(vocabulary, end_id, capacity), _PIECE)
