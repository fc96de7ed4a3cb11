"""The corpus operators with production parameters, each over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    mixing,
    near_duplicates,
    nearest_neighbours,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_files,
    token_groups,
    toxicity,
)
from touchline.llm.tokens import vocabulary_path
from touchline.tables import read_table
from touchline.workspace import fresh_folder

DOCUMENTS = "documents"
LABELS = "labels"
EMBEDDINGS = "embeddings"


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more than their share of the text."""
    return mixing.mix_sources(read_table(spark, tables_dir, DOCUMENTS))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces of at most 1024 tokens, placed in as few sequences as best fit finds."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, DOCUMENTS), vocabulary_path())
    return packing.pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum, read back from newly written token files."""
    folder = fresh_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, DOCUMENTS), folder, vocabulary_path())
    documents = token_files.read_token_files(spark, folder)
    return documents.select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality figures and verdict of every document."""
    judged = quality_rules.quality_rules(read_table(spark, tables_dir, DOCUMENTS), keep_text=False)
    return judged.select("doc_id", "quality.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, DOCUMENTS))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component it belongs to by links of 80 per cent similarity."""
    return token_groups.similar_documents(read_table(spark, tables_dir, DOCUMENTS))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to passages of 50 bytes or more that smaller documents also hold."""
    docs = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return repeated_passages.repeated_passages(docs).select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.coalesce("lost.n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("lost.n_spans", F.lit(0)).alias("n_spans"),
        F.sha2(F.coalesce("lost.kept_text", text), 256).alias("kept_sha256"),
    )


def _scored(docs: DataFrame, model, held_out: Column) -> DataFrame:
    scores = quality_classifier.score_texts(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, by a model that never saw the held-out third of the labels."""
    docs, labels = read_table(spark, tables_dir, DOCUMENTS), read_table(spark, tables_dir, LABELS)
    held_out = _fold(3) == 1
    return _scored(docs, quality_classifier.fit_quality(docs, labels.where(~held_out)), held_out)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, by a model that never saw the held-out fifth of the labels."""
    docs, labels = read_table(spark, tables_dir, DOCUMENTS), read_table(spark, tables_dir, LABELS)
    held_out = _fold(5) == 0
    return _scored(docs, toxicity.fit_toxicity(docs, labels.where(~held_out)), held_out)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    return nearest_neighbours.nearest_neighbours(read_table(spark, tables_dir, EMBEDDINGS), F.col("id") % 20 == 0)
