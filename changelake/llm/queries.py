"""Corpus jobs over stored tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.exact_duplicates import duplicate_report
from changelake.llm.languages import label_languages, learn_languages
from changelake.llm.mixing import mix_sources
from changelake.llm.nearest import nearest_neighbours
from changelake.llm.pieces import Pieces, encode_documents
from changelake.llm.quality import learn_quality, score_quality
from changelake.llm.sharding import balanced_shards
from changelake.llm.token_counts import count_tokens, rank_scores
from changelake.llm.whitening import whiten
from changelake.sources.tables import read_table


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays for every document with the same text."""
    return duplicate_report(read_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """A shard and slot for every document; shard counts differ by one at most."""
    return balanced_shards(read_table(spark, base_dir, "documents")).withColumns(
        {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the weighted mix takes of every document."""
    mix = mix_sources(read_table(spark, base_dir, "documents"))
    return mix.select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, against all others."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the 16 main directions of all, one row for each direction."""
    white = whiten(read_table(spark, base_dir, "embeddings"))
    axes = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "axis")
    return white.select("vec_id", "rows", "deviation", "identity_error", axes).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.col("rows").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        "axis.whitened",
        "axis.explained",
        "identity_error",
    )


def _held_out(id_col: str) -> Column:
    """A quarter of the ids, which no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from three quarters of the labelled ones."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    model = learn_quality(docs, labels.where(~_held_out("doc_id")))
    held_out = F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out")
    return score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    held_out = _held_out("doc_id")
    model = learn_languages(docs.where(~held_out))
    return label_languages(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans"
    )


def piece_model(folder: str | None = None) -> bytes:
    """The merge-type SentencePiece model in `folder` (by default the one TOKENIZER_DIR names)."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as pieces, a tenth of the merges skipped, and whether they decode to the text."""
    return encode_documents(read_table(spark, base_dir, "documents"), piece_model())


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tokens every document has in its most probable segmentation."""
    return count_tokens(read_table(spark, base_dir, "documents"), rank_scores(Pieces(piece_model())))
