"""Token files: ids ranked by frequency, in byte-aligned variable-length code.

A file holds blocks of consecutive documents in ascending id order.  A block
lists its distinct token ids, most frequent first, and stores each token as its
rank in that list, in one to four bytes.  The byte counts are kept apart, two
bits each, four to a control byte, so a reader finds all lengths with one
table lookup per control byte and decodes a block without a loop over tokens.

Blocks are rows written by Spark's Parquet writer.  Its commit protocol keeps
files whole when an executor is lost, on any storage Spark can write.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tokens import text_encoder

BLOCK_TOKENS = 1_000_000
#: Ids below this are counted in an array, others by sorting.
COUNTED_IDS = 1 << 22
END_ID = 0

_BLOCK = (
    "file int, block int, tokens_before long, n_block_tokens long, "
    "doc_ids array<long>, n_tokens array<int>, ranked_ids array<int>, control binary, data binary"
)
_DOCUMENT = "doc_id long, start long, n_tokens long, tokens binary"

#: Byte counts of the four tokens that a control byte describes.
_COUNTS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) % 4 + 1


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """``(ranked_ids, control, data)`` of an array of ids."""
    if len(ids) and int(ids.max()) < COUNTED_IDS:
        uses, places = np.bincount(ids), ids
        distinct = np.flatnonzero(uses).astype(ids.dtype)
        order = np.argsort(-uses[distinct], kind="stable")
        rank_of = np.empty(len(uses), dtype=np.uint32)
        rank_of[distinct[order]] = np.arange(len(order))
    else:
        distinct, places, uses = np.unique(ids, return_inverse=True, return_counts=True)
        order = np.argsort(-uses, kind="stable")
        rank_of = np.empty(len(order), dtype=np.uint32)
        rank_of[order] = np.arange(len(order))
    ranks = rank_of[places]
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    slots = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    slots[: len(ids)] = extra
    control = (slots.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return distinct[order], control.tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ids(ranked_ids: np.ndarray, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids that :func:`encode_ids` was given; ``count`` is their number."""
    lengths = _COUNTS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data, dtype=np.uint8)
    ranks = raw[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= raw[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranked_ids[ranks]


def _encode_blocks(vocabulary: str, end_id: int, block_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        file, block, before = TaskContext.get().partitionId(), 0, 0
        docs: list = []
        parts: list[np.ndarray] = []
        counts: list[int] = []

        def flush() -> pa.RecordBatch:
            nonlocal block, before
            ids = np.concatenate(parts)
            ranked, control, data = encode_ids(ids)
            row = {
                "file": file, "block": block, "tokens_before": before, "n_block_tokens": len(ids),
                "doc_ids": list(docs), "n_tokens": list(counts), "ranked_ids": ranked, "control": control, "data": data,
            }
            block, before = block + 1, before + len(ids)
            for held in (docs, parts, counts):
                held.clear()
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

        held = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids, sizes = encoder.encode([t or "" for t in rows.column(1).to_pylist()])
                ends = np.cumsum(sizes)
                for doc, start, end in zip(rows.column(0).to_pylist(), ends - sizes, ends):
                    docs.append(doc)
                    parts += [ids[start:end], np.array([end_id], dtype=np.uint32)]
                    counts.append(int(end - start) + 1)
                    held += counts[-1]
                    if held >= block_tokens:
                        yield flush()
                        held = 0
        if docs:
            yield flush()

    return run


_BLOCK_SCHEMA = pa.schema(
    [
        ("file", pa.int32()), ("block", pa.int32()), ("tokens_before", pa.int64()), ("n_block_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())), ("ranked_ids", pa.list_(pa.int32())),
        ("control", pa.binary()), ("data", pa.binary()),
    ]
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode every whole text and write the ids to ``folder`` in ascending document order.

    Each document ends with ``end_id``; a null or empty text has only that.
    Rows without an id come first.  Rows that repeat an id are all written,
    ordered by text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    (
        texts.orderBy("doc", "text")
        .mapInArrow(_encode_blocks(vocabulary, end_id, block_tokens), _BLOCK)
        .write.parquet(folder)
    )


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            counts = row["n_tokens"].values.to_numpy().astype(np.int64)
            ids = decode_ids(row["ranked_ids"].values.to_numpy(), row["control"].as_py(), row["data"].as_py(), int(counts.sum()))
            ends = np.concatenate([[0], np.cumsum(counts)])
            buffers = [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
            yield pa.RecordBatch.from_arrays(
                [
                    row["doc_ids"].values,
                    pa.array(ends[:-1] + row["tokens_before"].as_py() + row["file_start"].as_py()),
                    pa.array(counts),
                    pa.BinaryArray.from_buffers(pa.binary(), len(counts), buffers),
                ],
                names=["doc_id", "start", "n_tokens", "tokens"],
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``tokens`` (its ids as little-endian unsigned 32-bit
    integers).
    """
    blocks = spark.read.schema(_BLOCK).parquet(folder)
    sizes = blocks.groupBy("file").agg(F.sum("n_block_tokens").alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("file_start"))
    # Encoded blocks are joined, so that decoded tokens need no shuffle.
    return blocks.join(starts, "file").mapInArrow(_decode_blocks, _DOCUMENT)
