"""Removal of passages that repeat across documents, found on a Burrows-Wheeler transform.

A byte is removed when a string of ``length`` bytes covers it that also starts
in a document with a smaller id.  Every such string is caught wherever it
stands, in three steps:

1. *Meeting.*  A string's key is the least hash among its 20-byte substrings.
   Equal strings have equal keys, and neighbouring strings mostly share one, so
   a document needs a key every few words.  Only keys found in two or more
   documents matter; the text around them is cut out and sent to the key's
   smallest document.
2. *Matching.*  The texts that meet are indexed together.  Starting from the
   empty string, each round extends string intervals of the transform
   backwards by one byte, which yields common-prefix lengths in increasing
   order, and stops at ``length``.  Suffixes not told apart by then start with
   the same ``length`` bytes.
3. *Removal.*  The matches are joined back to their documents.

Equal texts are collapsed before they meet, so copies of a document or of a
long passage cost little however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import text_hashing as th
from touchline.llm.numbering import repeated_ids
from touchline.llm.storage import discard, stored

LENGTH = 50
KEY_BYTES = 20
#: Bytes indexed together; also the size from which one meeting place is split by key.
INDEX_BYTES = 1_000_000

_SEPARATOR = 0xFF  # never occurs in UTF-8
_SPAN = np.int64(1 << 31)
_RUN = "doc long, variant long, key long, span long"
_LOST = "n_removed long, n_spans long, kept_text binary"


def key_runs(text: th.TextSlice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share a key: ``(row, key, first start, number of starts)``."""
    size, offsets = len(text.data), text.offsets
    if size < length:
        return (np.zeros(0, np.int64),) * 4
    least = th.substring_hashes(text.data, KEY_BYTES)
    width, window = 1, length - KEY_BYTES + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: width - window], least[window - width :])
    opens = np.ones(len(least), dtype=bool)
    np.not_equal(least[1:], least[:-1], out=opens[1:])
    opens[offsets[offsets < len(least)]] = True
    first = np.flatnonzero(opens)
    row = np.searchsorted(offsets, first, side="right") - 1
    counts = np.minimum(np.append(first[1:], len(least)), offsets[row + 1] - length + 1) - first
    some = counts > 0
    first, row = first[some], row[some]
    return row, least[first].view(np.int64), first - offsets[row], counts[some]


def _find_keys(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, variants = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for part in th.text_slices(batch.column(2)):
                row, key, start, count = key_runs(part, length)
                row = part.first_row + row
                columns = [docs[row], variants[row], key, start * _SPAN + count]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc", "variant", "key", "span"])

    return run


def _cut_regions(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, starts, texts = [], [], [], []
            for row, (text, runs) in enumerate(zip(batch.column(2), batch.column(3))):
                place, span = (runs.values.field(k).to_numpy() for k in (0, 1))
                span, order = np.unique(span, return_index=True)  # equal rows bring equal runs
                place, first, count = place[order], span // _SPAN, span % _SPAN
                joined = (place[1:] == place[:-1]) & (first[1:] == first[:-1] + count[:-1])
                opening = np.flatnonzero(np.concatenate([[True], ~joined]))
                closing = np.append(opening[1:], len(span)) - 1
                data = text.as_buffer()
                for a, b in zip(opening, closing):
                    rows.append(row)
                    places.append(int(place[a]))
                    starts.append(int(first[a]))
                    texts.append(data.slice(int(first[a]), int(first[b] + count[b] - 1 + length - first[a])).to_pybytes())
            owners = [batch.column(k).take(pa.array(rows, pa.int64())) for k in (0, 1)]
            columns = [*owners, pa.array(places, pa.int64()), pa.array(starts, pa.int64()), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "variant", "place", "start", "region"])

    return run


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` sorted by at least the next ``depth`` bytes, by doubling the compared prefix.

    Up to two million bytes, a sort key and its position share one integer,
    which sorts several times faster than positions by key.
    """
    size, known = len(data), 5
    place_bits = size.bit_length()
    padded = np.concatenate([data, np.zeros(known, np.uint8)])
    key = np.zeros(size, dtype=np.int64)
    for k in range(known):
        key = (key << 8) | padded[k : k + size]
    rank = np.zeros(size + 2 * depth, dtype=np.int64)
    while True:
        if place_bits <= 21:
            ordered = np.sort((key << place_bits) | np.arange(size))
            order = ordered & ((1 << place_bits) - 1)
            ordered >>= place_bits
        else:
            order = np.argsort(key)
            ordered = key[order]
        if known >= depth:
            return order
        rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        key = (rank[:size] << place_bits) | rank[known : known + size]
        known *= 2


def split_by_prefix(transform: np.ndarray, length: int) -> np.ndarray:
    """Where the sorted suffixes of a Burrows-Wheeler transform differ within ``length`` bytes.

    ``True`` at ``k`` says that suffix ``k`` and the one before it have a common
    prefix shorter than ``length``.  Round ``n`` takes the intervals bounded by
    a common prefix of ``n - 1`` bytes, extends each backwards by every byte
    that precedes it, and so finds all common prefixes of ``n`` bytes.
    """
    size = len(transform)
    by_byte = np.argsort(transform, kind="stable")
    extended = np.empty(size, dtype=np.int32)
    extended[by_byte] = np.arange(size, dtype=np.int32)
    next_same = np.full(size, size, dtype=np.int32)
    same = transform[by_byte[1:]] == transform[by_byte[:-1]]
    next_same[by_byte[:-1][same]] = by_byte[1:][same]
    split = np.zeros(size + 1, dtype=bool)
    split[0] = split[size] = True
    fresh = np.zeros(size + 1, dtype=bool)
    lows, highs = np.array([0], np.int32), np.array([size], np.int32)
    for _ in range(length):
        widths = highs - lows
        total = int(widths.sum())
        if not total:
            break
        high = np.repeat(highs, widths)
        member = np.arange(total, dtype=np.int32) + np.repeat(lows - (np.cumsum(widths, dtype=np.int32) - widths), widths)
        found = extended[member[next_same[member] >= high]] + 1
        found = found[~split[found]]
        if not len(found):
            break
        split[found] = True
        bounds = np.flatnonzero(split).astype(np.int32)
        fresh[found] = True
        new = np.flatnonzero(fresh[bounds])
        fresh[found] = False
        lows, highs = bounds[new - 1], bounds[new]
    return split[:size]


def repeated_starts(regions: list[bytes], docs: np.ndarray, length: int) -> list[np.ndarray]:
    """For each region, the starts of strings that also start in a region of a smaller document."""
    sizes = np.array([len(r) for r in regions]) + 1
    ends = np.cumsum(sizes)
    data = np.frombuffer(bytes([_SEPARATOR]).join(regions) + bytes([_SEPARATOR]), dtype=np.uint8)
    order = suffix_order(data, length + 1)
    split = split_by_prefix(data[order - 1], length)
    region = np.repeat(np.arange(len(regions)), sizes)[order]
    whole = order + length < ends[region]
    owner = np.where(whole, docs[region], np.iinfo(np.int64).max)
    first = np.flatnonzero(split)
    least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(order))))
    found = np.sort(order[whole & (least < owner)])
    cuts = np.searchsorted(found, ends)
    return [found[a:b] - (end - size) for a, b, end, size in zip(np.append(0, cuts[:-1]), cuts, ends, sizes)]


def _as_spans(starts: np.ndarray) -> list[int]:
    """Runs of consecutive starts, each packed with its length into one number."""
    if not len(starts):
        return []
    first = np.flatnonzero(np.concatenate([[True], np.diff(starts) > 1]))
    return (starts[first] * _SPAN + np.diff(np.append(first, len(starts)))).tolist()


def _match(length: int, index_bytes: int):
    def index(groups: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(groups)
        found = repeated_starts(rows["region"].tolist(), rows["first_doc"].to_numpy(), length)
        return pd.DataFrame(
            {"place": rows["place"], "mark": rows["mark"], "first_doc": rows["first_doc"], "spans": [_as_spans(f) for f in found]}
        )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None
        for batch in batches:
            for place, rows in batch.groupby("place", sort=False):
                if size >= index_bytes and place != last:
                    yield index(held)
                    held, size = [], 0
                held.append(rows)
                size, last = size + int(rows["region"].str.len().sum()), place
        if held:
            yield index(held)

    return run


def _remove(length: int):
    """A function of text and spans that takes the spans out; null where there are none."""

    def remove(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, lists):
            if not found.is_valid:
                out.append(None)
                continue
            spans = np.sort(found.values.flatten().to_numpy())
            first, reach = spans // _SPAN, spans // _SPAN + spans % _SPAN + length - 1
            reach = np.maximum.accumulate(reach)
            opening = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1]]))
            begins, ends = first[opening], reach[np.append(opening[1:], len(first)) - 1]
            data = memoryview(text.as_buffer())
            kept = [bytes(data[a:b]) for a, b in zip(np.append(0, ends), np.append(begins, len(data)))]
            out.append({"n_removed": int((ends - begins).sum()), "n_spans": len(begins), "kept_text": b"".join(kept)})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_text", pa.binary())]))

    return F.arrow_udf(remove, _LOST)


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """``docs`` with a struct ``lost``: ``n_removed``, ``n_spans`` and ``kept_text`` (binary).

    Texts are taken as UTF-8 bytes and judged as they came in, not on what is
    left of smaller documents.  ``n_spans`` counts the maximal removed runs.
    What is kept may start or end inside a multi-byte character.

    Every row is returned once.  ``lost`` is null where nothing is removed, as
    for null, empty and short texts and rows without an id.  Rows that repeat an
    id are never compared with each other; each loses what smaller documents
    hold of its own text.  An input column named ``lost`` is replaced.
    """
    text = F.col("row").getField(text_col).cast("string")
    rows = (
        docs.select(
            F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "lost")).alias("row"),
            F.col(id_col).cast("long").alias("doc"),
        )
        .join(repeated_ids(docs.select(F.col(id_col).cast("long").alias("doc")), "doc"), F.col("doc") == F.col("repeated"), "left")
        .select("row", "doc", F.when(F.col("repeated").isNull(), 0).otherwise(F.xxhash64(text)).alias("variant"))
    )
    texts = rows.select("doc", "variant", text.alias("text")).where((F.octet_length("text") >= length) & F.col("doc").isNotNull())

    keys = texts.mapInArrow(_find_keys(length), _RUN)
    same_key = Window.partitionBy("key")
    shared = keys.withColumns({"leader": F.min("doc").over(same_key), "last": F.max("doc").over(same_key)})
    runs = stored(shared.where("leader < last").drop("last"), "shared-keys")

    size = F.sum(F.expr(f"span % {_SPAN} + {length}"))
    crowded = runs.groupBy("leader").agg(size.alias("size")).where(F.col("size") > index_bytes).select("leader", F.lit(True).alias("crowded"))
    placed = runs.join(crowded, "leader", "left").select("doc", "variant", F.when(F.col("crowded"), F.col("key")).otherwise(F.col("leader")).alias("place"), "span")
    per_doc = placed.groupBy("doc", "variant").agg(F.collect_list(F.struct("place", "span")).alias("runs"))
    regions = stored(
        texts.join(per_doc, ["doc", "variant"])
        .select("doc", "variant", F.col("text").cast("binary"), "runs")
        .mapInArrow(_cut_regions(length), "doc long, variant long, place long, start long, region binary")
        .withColumn("mark", F.xxhash64("region")),
        "regions",
    )

    discard(runs)

    distinct = regions.groupBy("place", "mark").agg(F.min("doc").alias("first_doc"), F.any_value("region").alias("region"))
    matches = (
        distinct.repartition("place")
        .sortWithinPartitions("place")
        .mapInPandas(_match(length, index_bytes), "place long, mark long, first_doc long, spans array<long>")
    )
    everywhere = F.array((F.octet_length("region") - length + 1).cast("long"))
    spans = stored(
        regions.select("doc", "variant", "place", "start", "mark", everywhere.alias("everywhere"))
        .join(matches, ["place", "mark"])
        .withColumn("spans", F.when(F.col("doc") > F.col("first_doc"), F.col("everywhere")).otherwise(F.col("spans")))
        .where(F.size("spans") > 0)
        .groupBy("doc", "variant")
        .agg(F.collect_list(F.transform("spans", lambda s: s + F.col("start") * F.lit(int(_SPAN)))).alias("spans")),
        "repeats",
    )
    discard(regions)

    cut_text = F.when(F.col("spans").isNotNull(), text.cast("binary"))
    return rows.join(spans, ["doc", "variant"], "left").select("row.*", _remove(length)(cut_text, "spans").alias("lost"))
