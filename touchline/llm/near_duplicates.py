"""Near-duplicate documents: MinHash with tensored banding, verified on full shingle sets.

A document is the set of its distinct five-word shingles, after A-Z are
lower-cased.  Two small collections of MinHash bands are computed, and every
pair of one band from each forms the key of one hash table.  ``t`` bands per
collection so serve ``t * t`` tables, for about the square root of the MinHash
values that separate tables would need.

Documents that share a table entry are candidates.  They are compared on
their full sets, and only real links count.  Scale:

- documents with equal sets are collapsed first, so copies cost one row each;
- a table entry sends its documents to the group of its smallest document,
  never as pairs;
- a large group is cut into blocks, and each pair of blocks is its own task;
- within a group, documents already linked to each other are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import text_hashing as th
from touchline.llm.components import connected_components
from touchline.llm.selection import chosen
from touchline.llm.storage import discard, stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
BANDS = 8
BAND_HASHES = 2
BLOCK_DOCUMENTS = 2_000

_SKETCH = "doc long, n_shingles long, set_a long, set_b long, left_bands array<long>, right_bands array<long>"


def shingle_sets(text: th.TextSlice) -> th.RowSets:
    """The distinct five-word shingles of every row of a slice."""
    hashes, rows = th.window_hashes(th.find_words(text, fold_case=True), SHINGLE_WORDS)
    return th.row_sets(hashes, rows, text.rows)


def _bands(sets: th.RowSets, seed: int, bands: int) -> np.ndarray:
    """One hash per row and band, each made of ``BAND_HASHES`` minima."""
    out = np.zeros((len(sets.bounds) - 1, bands), dtype=np.uint64)
    for k, multiplier in enumerate(th.odd_constants(seed, bands * BAND_HASHES)):
        order = ((sets.values * multiplier) >> np.uint64(32)).astype(np.uint32)
        least = th.reduce_rows(np.minimum, order, sets.bounds, 0).astype(np.uint64)
        band = k // BAND_HASHES
        out[:, band] = th.mix(out[:, band] + least + np.uint64(k + 1))
    return out


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int64).ravel()))


def _sketches(bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in th.text_slices(batch.column(1)):
                sets = shingle_sets(part)
                marks = [
                    th.reduce_rows(np.add, th.mix(sets.values + np.uint64(salt)), sets.bounds, 0).astype(np.int64)
                    for salt in (1, 2)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first_row, part.rows),
                        pa.array(sets.sizes.astype(np.int64)),
                        *map(pa.array, marks),
                        _lists(_bands(sets, 11, bands)),
                        _lists(_bands(sets, 23, bands)),
                    ],
                    names=["doc", "n_shingles", "set_a", "set_b", "left_bands", "right_bands"],
                )

    return run


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in th.text_slices(batch.column(1)):
            sets = shingle_sets(part)
            offsets = (sets.bounds * 8).astype(np.int64)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(sets.values))]
            column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.rows, buffers)
            ids = batch.column(0).slice(part.first_row, part.rows)
            yield pa.RecordBatch.from_arrays([ids, column.cast(pa.binary())], names=["doc", "shingles"])


def link_group(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Labels of documents connected by links of at least ``percent`` per cent similarity.

    Walks each component from one document outwards and counts shared shingles
    only against documents not reached yet.  A label is the position of the
    component's first document.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, term = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(term, kind="stable")
    posting_owner = owner[order]
    posting_ends = np.cumsum(np.bincount(term))
    posting_sizes = np.diff(np.concatenate([[0], posting_ends]))
    firsts = np.cumsum(sizes) - sizes
    label = np.full(len(sets), -1)
    left = len(sets)
    for seed in range(len(sets)):
        if label[seed] >= 0:
            continue
        label[seed], reached = seed, [seed]
        left -= 1
        while reached and left:
            x = reached.pop()
            terms = term[firsts[x] : firsts[x] + sizes[x]]
            terms = terms[posting_sizes[terms] > 1]
            lengths = posting_sizes[terms]
            total = int(lengths.sum())
            if not total:
                continue
            steps = np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            shared = np.bincount(posting_owner[np.repeat(posting_ends[terms] - lengths, lengths) + steps], minlength=len(sets))
            linked = (shared > 0) & (label < 0) & (100 * shared >= percent * (sizes + sizes[x] - shared))
            found = np.flatnonzero(linked)
            label[found] = seed
            left -= len(found)
            reached.extend(found.tolist())
    return label


def _link_groups(percent: int):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc").drop_duplicates("doc")
        docs = rows["doc"].to_numpy()
        label = link_group([np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]], percent)
        joined = label != np.arange(len(docs))
        return pd.DataFrame({"a": docs[joined], "b": docs[label[joined]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in whole_groups(batches, ["leader", "block", "other"]):
            for _, rows in groups.groupby(["leader", "block", "other"], sort=False):
                if len(rows) > 1:
                    yield link(rows)

    return run


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup key-sorted batches so that no group is spread over two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(batch) - int(np.argmin(last[::-1])) if not last.all() else 0
        if held and not (held[-1][keys].iloc[-1] == batch[keys].iloc[0]).all():
            yield pd.concat(held)
            held = []
        if cut:
            yield pd.concat([*held, batch.iloc[:cut]])
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = SIMILARITY_PERCENT,
    bands: int = BANDS,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """One row per document with its near-duplicate component.

    Returns ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (whether it
    is that smallest document).  Two documents are linked when their sets share
    at least ``percent`` per cent of their union.

    Texts with one to four words have their whole word sequence as one shingle.
    Null and empty texts have none, are linked with nothing and are kept.  A row
    without an id is kept too, with a null component.  Rows that repeat an id
    count as one document and each get its result.  Other columns are ignored.

    With the default bands, a link at exactly 85 per cent goes unseen by every
    table with a chance below 1 in 10,000, and closer links with less.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketches(bands), _SKETCH), "sketches")
    filled = sketches.where("doc is not null and n_shingles > 0")

    classes = filled.groupBy("n_shingles", "set_a", "set_b").agg(
        F.min("doc").alias("first_doc"),
        F.any_value("left_bands").alias("left_bands"),
        F.any_value("right_bands").alias("right_bands"),
    )
    entries = (
        classes.select("first_doc", F.posexplode("left_bands").alias("i", "left"), "right_bands")
        .select("first_doc", "i", "left", F.posexplode("right_bands").alias("j", "right"))
        .select(F.col("first_doc").alias("doc"), F.xxhash64("i", "j", "left", "right").alias("entry"))
    )
    same_entry = Window.partitionBy("entry")
    met = entries.withColumns({"leader": F.min("doc").over(same_entry), "last": F.max("doc").over(same_entry)})
    members = stored(met.where("leader < last").select("doc", "leader").distinct(), "candidates")

    blocks = members.groupBy("leader").agg(F.ceil(F.count("*") / block_documents).cast("int").alias("blocks"))
    placed = (
        members.join(blocks, "leader")
        .withColumn("own", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc", "leader", F.least("own", "with").alias("block"), F.greatest("own", "with").alias("other"))
    )
    sets = chosen(texts, "doc", members).mapInArrow(_set_rows, "doc long, shingles binary")
    links = (
        placed.join(sets, "doc")
        .repartition("leader", "block", "other")
        .sortWithinPartitions("leader", "block", "other")
        .mapInPandas(_link_groups(percent), "a long, b long")
    )
    components = connected_components(links)

    first = classes.select("n_shingles", "set_a", "set_b", "first_doc")
    verdicts = stored(
        sketches.select("doc", "n_shingles", "set_a", "set_b")
        .join(first, ["n_shingles", "set_a", "set_b"], "left")
        .join(components.withColumnRenamed("node", "first_doc"), "first_doc", "left")
        .withColumn("component_id", F.when(F.col("doc").isNotNull(), F.coalesce("component", "first_doc", "doc")))
        .select(
            F.col("doc").alias("doc_id"),
            "n_shingles",
            "component_id",
            F.coalesce(F.col("doc") == F.col("component_id"), F.lit(True)).alias("kept"),
        ),
        "verdicts",
    )
    discard(sketches)
    discard(members)
    return verdicts
