"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote, so a stopped run loses at most
the stage it was in.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import mixing, near_duplicates, packing, quality_rules, repeated_passages
from touchline.llm.numbering import repeated_ids
from touchline.llm.selection import marked
from touchline.llm.storage import stored
from touchline.llm.tokens import vocabulary_path
from touchline.tables import read_table

#: Training text goes as a near copy from this similarity on, lower than the operator's default.
NEAR_PERCENT = 80
#: With so many bands, a link at exactly 80 per cent goes unseen with a chance of 1 in 100,000.
NEAR_BANDS = 12
#: From here on, keys are hashes that tell apart rows without an id of their own.
HASHED_KEYS = 1 << 62


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules of their language and source.

    A verdict finds its row by all that it depends on, so missing and repeated ids do no harm.
    """
    keys = ("doc_id", "text_hash", "lang", "source")
    judged = quality_rules.quality_rules(
        docs.select("doc_id", "lang", "source", "text", F.xxhash64("text").alias("text_hash")), keep_text=False
    )
    poor = judged.where("not quality.kept").select(*(F.col(c).alias(f"poor_{c}") for c in keys)).distinct()
    own = {c: docs[c] for c in ("doc_id", "lang", "source")} | {"text_hash": F.xxhash64(docs["text"])}
    return docs.join(poor, reduce(and_, (own[c].eqNullSafe(poor[f"poor_{c}"]) for c in keys)), "left_anti")


def _row_keys(docs: DataFrame) -> DataFrame:
    """The documents as ``row``, with their text and a ``key``: the id, or a hash above all usual ids if it is missing or repeated."""
    hashed = F.xxhash64("doc_id", "text").bitwiseAND(HASHED_KEYS - 1) + HASHED_KEYS
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    return (
        docs.select(others.alias("row"), "doc_id", "text")
        .join(repeated_ids(docs, "doc_id"), F.col("doc_id") == F.col("repeated"), "left")
        .select("row", "text", F.when(F.col("doc_id").isNull() | F.col("repeated").isNotNull(), hashed).otherwise(F.col("doc_id")).alias("key"))
    )


def _unpacked(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The ``columns`` of documents from their ``row`` and text, some of them changed."""
    return rows.select(*((changed.get(c) if c in changed else F.col("text") if c == "text" else F.col("row")[c]).alias(c) for c in columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows without an id, or that share one, are compared like any others, and go
    before rows whose id is their own.  Those equal in both id and text are one
    document.
    """
    rows = _row_keys(docs)
    judged = near_duplicates.near_duplicates(rows, id_col="key", percent=NEAR_PERCENT, bands=NEAR_BANDS)
    copies = judged.where("not kept").select(F.col("doc_id").alias("key")).distinct()
    rows = marked(rows, "key", copies)
    doubtful = F.col("wanted") | (F.col("key") >= HASHED_KEYS)
    kept = rows.where(doubtful).join(copies, "key", "left_anti").dropDuplicates(["key"])
    return _unpacked(rows.where(~doubtful).unionByName(kept), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that documents with smaller ids also hold.

    A character of which only a part is cut goes as a whole.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    rows = repeated_passages.repeated_passages(docs.select(others.alias("row"), "doc_id", "text"))
    left = F.replace(F.make_valid_utf8(F.col("lost.kept_text").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("lost").isNull(), F.col("text")).otherwise(left)
    size = F.when(F.col("lost").isNull(), F.col("row.n_chars")).otherwise(F.char_length(left).cast(docs.schema["n_chars"].dataType))
    return _unpacked(rows, docs.columns, text=text, n_chars=size)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more than their share of the text, shuffled."""
    return mixing.mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document in pieces, each with its sequence and its offset there."""
    return packing.pack_best_fit(packing.token_pieces(docs, vocabulary_path()))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents table through all stages and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
