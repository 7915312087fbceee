"""The corpus pipeline's stages on made-up documents with null, empty, repeated and clashing values."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_copies, encode_pieces, keep_known_languages, mix_to_weights, run

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, row string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(12)
    word = lambda ends: rng.choice("bcdfglm") + rng.choice("aeiou") + rng.choice("nprst") + rng.choice(ends)
    kinds = {"aa": ["ung", "heit"], "bb": ["eaux", "oir"]}  # made-up languages by their endings
    rows = []
    for i in range(80):
        lang = "ab"[i % 2] * 2
        text = " ".join(word(kinds[lang]) for _ in range(40))
        rows.append((i, text, lang, ["web", "book", None][i % 3]))
    rows += [(100, rows[0][1], "aa", "web"), (101, rows[0][1], "aa", "book"), rows[5], (None, rows[7][1], "bb", None)]
    rows += [(200, None, "aa", "web"), (201, "", None, "web"), (202, "12 - 34", "bb", "book")]
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", "y", "z") for r in rows], SCHEMA)


def test_documents_without_a_language_go(spark, docs):
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    wanted = docs.where("text is not null and text rlike '[a-z]'")
    assert Counter(kept.collect()) == Counter(wanted.collect())


def test_one_document_of_each_text_stays(spark, docs):
    kept = drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r["text"] or "": r["doc_id"] for r in kept.collect()}
    wanted = {r["text"]: r["id"] for r in docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.max("doc_id").alias("id")).collect()}
    assert found == wanted and kept.count() == len(wanted)


def test_the_mix_repeats_whole_documents_only(spark, docs):
    mixed = mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    given, taken = Counter(docs.collect()), Counter(mixed.collect())
    assert taken and all(n <= 2 * given[row] for row, n in taken.items())


def test_every_row_is_encoded_losslessly(spark, docs):
    coded = encode_pieces(spark, docs, "").collect()
    assert Counter(r["doc_id"] for r in coded) == Counter(r["doc_id"] for r in docs.collect())
    assert all(r["lossless"] and bool(r["pieces"]) == (r["doc_id"] not in (200, 201)) for r in coded)


def test_stages_follow_each_other_and_bear_empty_tables(spark, docs, scratch):
    docs.coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    step = docs
    for _, stage in STAGES:
        step = stage(spark, step, "").persist()
    found = run(spark, scratch)
    assert found.columns == step.columns and found.count() == step.count() > 0
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
