"""From raw documents to training pieces: language, copies, near copies, source weights, encoding.

Every stage takes the documents that the one before it kept. Stages but the last return
the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.exact_duplicates import drop_duplicates
from changelake.llm.languages import UNKNOWN, label_languages, learn_languages
from changelake.llm.mixing import mix_sources, take_mix
from changelake.llm.near_duplicates import near_duplicates
from changelake.llm.pieces import encode_documents
from changelake.llm.queries import piece_model
from changelake.llm.tables import stored
from changelake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is found: null texts and texts without a letter.

    With no labelled document to learn from, nothing can be told apart and all stay.
    """
    model = learn_languages(docs)
    if model is None:
        return docs
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return label_languages(rows, model, id_col="row").where(F.col("lang") != UNKNOWN).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; documents without an id stay.

    An id may occur again with another text, so rows are told apart by both.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    groups = near_duplicates(docs.select(key.alias("key"), "text"), id_col="key").select("key", "component_id")
    members = stored(groups.join(docs.select(key.alias("key"), "doc_id"), "key"), "near-copies")
    firsts = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key")
    copies = members.select("key").join(firsts, "key", "left_anti")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"))
    return rows.join(copies, "key", "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights.

    A null source is a source of its own. Null texts have no words and are taken in whole passes only; repeated
    rows are rows of their own.
    """
    return take_mix(docs, mix_sources(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every document, checked by decoding them; null and empty texts have none, repeated rows stay."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
