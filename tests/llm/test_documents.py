"""Operators on documents against brute force, round trips and held-out accuracy."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changelake.llm.exact_duplicates import drop_duplicates, duplicate_report
from changelake.llm.languages import forward_backward, label_languages, learn_languages
from changelake.llm.mixing import fit_budget, mix_sources, source_targets, take_mix
from changelake.llm.pieces import Pieces, decode, encode, encode_documents
from changelake.llm.sharding import balanced_shards
from changelake.llm.tables import join_groups
from changelake.llm.token_counts import Unigram, count_tokens, rank_scores
from changelake.llm.words import words_of
from corpus_pipeline import drop_near_copies

SCHEMA = "doc_id bigint, text string, lang string, source string, id string, shard string, row string"


def _words(rng, n):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts by id: near and exact copies, shared passages, short, blank and null ones."""
    rng = random.Random(4)
    base = [_words(rng, 200) for _ in range(12)]
    out = dict(enumerate(base))
    for i in range(30):
        words = base[i % 4].split()
        for _ in range(i // 4):
            words[rng.randrange(200)] = "changed"
        out[100 + i] = " ".join(words)
    passage = _words(rng, 60)
    out |= {200 + i: f"{_words(rng, 80)} {passage} {_words(rng, 80)}" for i in range(5)}
    return out | {300: base[5], 301: None, 302: "", 303: " \n ", 304: "One two", 305: "one TWO", 306: "x" * 3000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves, plus a row without an id."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "a", "b", "c") for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None)], SCHEMA)


def _near_components(texts, width, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) for i, t in texts.items()}
    sets = {i: {tuple(w[j : j + width]) for j in range(max(1, len(w) - width + 1))} if w else set() for i, w in words.items()}
    root = {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_near_copies_are_dropped_by_row(spark, texts):
    near = texts[0] + " end"
    rows = [(1, texts[0]), (2, near), (2, texts[1]), (3, texts[2]), (None, near), (4, None)]  # id 2 has two texts
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id bigint, text string, _copy int, key int")
    kept = drop_near_copies(spark, table, "")
    assert kept.columns == table.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(r for r in rows if r != (2, near))


def test_exact_duplicates_equal_brute_force(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    wanted = {i: (max(g), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    found = duplicate_report(docs).where("doc_id is not null").collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in found} == wanted
    kept = drop_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == len(groups) + 1


def test_small_groups_are_joined_the_same_way_at_every_size(spark, capsys):
    rows = spark.range(3000).select((F.col("id") % 1500).alias("key"))
    groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    joined = join_groups(rows, groups, "key", "rows", 3000)
    joined.explain()
    assert "SortMergeJoin" in capsys.readouterr().out and joined.count() == 3000


def test_shards_are_even_and_keep_copies_together(spark, docs):
    copies = spark.range(600).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), (F.col("id") / 3).cast("int")).alias("text"))
    for table, shards in ((copies, 7), (docs, 40)):
        rows = balanced_shards(table, shards=shards).collect()
        sizes = Counter(r["shard"] for r in rows)
        assert len(rows) == table.count() and max(sizes.values()) - min(sizes[s] for s in range(shards)) <= 1
        assert all({r["slot"] for r in rows if r["shard"] == s} == set(range(sizes[s])) for s in sizes)
    cut = balanced_shards(copies, shards=7).groupBy("text_crc32").agg(F.count_distinct("shard").alias("n")).where("n > 1").count()
    assert cut < 40  # of 200 groups; dealt at random, nearly all would be cut


def test_small_groups_stay_whole_beside_a_hot_one(spark):
    """Made up: a third of all rows share one text and fill many shards; the other texts occur four times."""
    table = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "hot").otherwise(F.floor(F.col("id") / 4).cast("string")).alias("text")
    )
    rows = balanced_shards(table, shards=12).collect()
    sizes, homes = Counter(r["shard"] for r in rows), defaultdict(set)
    assert set(sizes.values()) == {500} and len({(r["shard"], r["slot"]) for r in rows}) == 6000
    for r in rows:
        homes[r["text_crc32"]].add(r["shard"])
    assert sum(len(h) > 1 for h in homes.values()) < 20  # of 1001 texts
    report = duplicate_report(table).groupBy("keep_id", "group_size").count().collect()
    wanted = {(1999, 2000, 2000)} | {(i + 3, 4, 4) for i in range(2000, 6000, 4)}
    assert {(r["keep_id"], r["group_size"], r["count"]) for r in report} == wanted


def test_mix_meets_its_targets(docs):
    mix = mix_sources(docs)
    rows = mix.collect()
    taken, targets = Counter(), {}
    for r in rows:
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
        targets[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 200 for s, t in targets.items())
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs).collect()))
    assert take_mix(docs, mix).count() == sum(r["copies"] for r in rows)


def test_repeated_rows_share_their_copies(spark):
    long = "word " * 1000
    rows = [(i, long, f"s{i}", 1) for i in range(3)] + [(7, "one two three", "t", i) for i in range(449)]
    table = spark.createDataFrame(rows, "doc_id int, text string, source string, copies int")
    mix = mix_sources(table)
    taken = take_mix(table, mix)
    assert taken.columns == table.columns and taken.count() == mix.agg(F.sum("copies")).first()[0]
    often = {r["n"] for r in taken.where("doc_id = 7").groupBy("copies").agg(F.count("*").alias("n")).collect()}
    assert often <= {1, 2}


def test_budgets_next_to_what_documents_can_make():
    rng = random.Random(2)
    for _ in range(60):
        counts = Counter(rng.choice([3, 7, 20, 45]) for _ in range(rng.randrange(1, 9)))
        lengths = np.array(sorted(counts))
        rows = np.array([counts[n] for n in lengths])
        budget = rng.randrange(int(lengths @ rows) + 1)
        sums = {0}
        for n in counts.elements():
            sums |= {s + n for s in sums}
        chosen = fit_budget(lengths, rows, budget)
        assert (chosen <= rows).all() and abs(chosen @ lengths - budget) == min(abs(s - budget) for s in sums)


def test_budgets_are_met_to_the_word():
    lengths, counts = np.array([3, 5, 50, 700]), np.array([40, 30, 20, 900])
    for budget in (0, 8, 1234, 400_001):
        chosen = fit_budget(lengths, counts, budget, knapsack_words=2000)
        assert chosen @ lengths == budget and (chosen <= counts).all() and (chosen >= 0).all()
    assert source_targets([10, 100, 100], [5, 2, 1], 150, 2) == [20, pytest.approx(130 * 2 / 3), pytest.approx(130 / 3)]


def test_languages_on_held_out_and_mixed_texts(spark):
    rng = random.Random(1)
    word = lambda ends: "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(2)) + rng.choice(ends)
    kinds = {"aa": ["ung", "heit", "lich"], "bb": ["eaux", "tion", "oir"]}  # made-up languages by their endings
    text = lambda k, n: " ".join(word(kinds[k]) for _ in range(n))
    rows = [(i, text(k, 30), k) for i in range(60) for k in kinds]
    model = learn_languages(spark.createDataFrame(rows, "n int, text string, lang string"))
    asked = [(1, text("aa", 40)), (2, text("bb", 40)), (3, None), (4, "12 — !"), (5, text("aa", 30) + " " + text("bb", 20)), (6, "")]
    table = spark.createDataFrame(asked, "doc_id int, text string")
    found = {r["doc_id"]: r for r in label_languages(table, model).collect()}
    assert [found[i]["lang"] for i in range(1, 7)] == ["aa", "bb", "und", "und", "aa", "und"]
    runs = [(s["lang"], s["words"]) for s in found[5]["spans"]]
    assert [k for k, _ in runs] == ["aa", "bb"] and abs(runs[0][1] - 30) <= 1
    assert {r["lang"] for r in label_languages(table, None).collect()} == {"und"}


def test_languages_are_told_by_the_middle_of_long_words(spark):
    rng = random.Random(2)
    some = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    # Made-up languages without spaces, alike at both ends of a sentence.
    text = lambda k: some("的是了在", 8) + some({"aa": "山水火木", "bb": "東西南北"}[k], 20) + some("的是了在", 4)
    rows = [(i, text(k), k) for i in range(100) for k in ("aa", "bb")]
    model = learn_languages(spark.createDataFrame(rows, "n int, text string, lang string"))
    asked = spark.createDataFrame([(k, text(k)) for _ in range(20) for k in ("aa", "bb")], "doc_id string, text string")
    assert all(r["lang"] == r["doc_id"] for r in label_languages(asked, model).collect())


def test_every_label_is_learned(spark):
    rng = random.Random(3)
    text = lambda k, n: " ".join(f"{k}{rng.choice('aeiou')}{rng.choice('lmnrst')}" for _ in range(n))  # made-up languages
    kinds = [f"{a}{b}" for a in "bcdfghjkpq" for b in "vwxyzkt"]
    rows = [(text(k, 20), k) for k in kinds for _ in range(5)]
    rows += [("7 " * 9000 + text("long", 3000), "long") for _ in range(3)]  # only long texts
    rows += [(text("copy", 20), "copy")] * 2000  # one text many times
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert set(model.labels) == {*kinds, "long", "copy"}
    asked = spark.createDataFrame([(k, text(k, 20)) for k in model.labels], "doc_id string, text string")
    assert all(r["lang"] == r["doc_id"] for r in label_languages(asked, model).collect())


def test_label_chances_equal_enumeration():
    random = np.random.default_rng(5)
    for size, n in ((2, 7), (17, 3)):  # few labels advance in parts, many in one
        scores, switches = random.normal(size=(n, size)), random.normal(size=(size, size))
        wanted, pairs, total = np.zeros((n, size)), np.zeros((size, size)), 0.0
        for path in np.ndindex(*[size] * n):
            inner = [t for t in range(1, n) if t != 2]  # a sequence begins at 0 and 2
            chance = np.exp(sum(scores[t, y] for t, y in enumerate(path)) + sum(switches[path[t - 1], path[t]] for t in inner))
            total += chance
            wanted[range(n), path] += chance
            for t in inner:
                pairs[path[t - 1], path[t]] += chance
        found = forward_backward(scores, switches, np.array([0, 2]))
        assert np.allclose(found[0], wanted / total) and np.allclose(found[1], pairs / total)


@pytest.fixture(scope="module")
def model():
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def test_pieces_decode_losslessly_and_equal_the_library_without_dropout(spark, docs, texts, model):
    from sentencepiece import SentencePieceProcessor

    odd = {400: "  two  spaces ", 401: "日本語 é\r\n\t▁", 402: "hellothere" * 40, 403: "a  b"}
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id bigint, text string"))
    plain = encode_documents(table, model, dropout=0).where("doc_id is not null").collect()
    known = SentencePieceProcessor(model_proto=model)
    every = texts | odd
    assert all(r["pieces"] == known.encode(every[r["doc_id"]] or "") for r in plain if r["doc_id"] != 401)
    varied = [sorted(map(str, encode_documents(table, model, dropout=0.2, seed=s).collect())) for s in (1, 1, 2)]
    assert varied[0] == varied[1] != varied[2]
    assert encode_documents(table, model, dropout=0.2).where("not lossless").count() == 0


def test_text_without_spaces_and_words_that_fool_weak_hashes(model):
    from tokenizers import Tokenizer, models

    rng, swap, word = random.Random(6), str.maketrans("ab", "ba"), "a"
    while len(word) < 1024:
        word += word.translate(swap)
    base = "".join(rng.choice("etaoinshrdlu") for _ in range(3000))
    texts = [f"{word} {word.translate(swap)} {word}", base, base[:1500] + "zz", base[:1500], "山水" * 200]
    pieces, found = Pieces(model), []
    for _, ids, offsets in encode(pieces, pa.array(texts), dropout=0.1):
        found += decode(pieces, ids, offsets).to_pylist()
    assert found == texts
    words = next(words_of(pa.array(texts[:1])))
    assert words.hashes[0] == words.hashes[2] != words.hashes[1]
    words.hashes[:] = 0  # even words with one hash are told apart
    first, which = words.distinct()
    assert [words.text(first[i]) for i in which] == texts[0].split()
    scores = rank_scores(pieces)
    known = Tokenizer(models.Unigram([("<unk>", 0.0), *scores.items()], unk_id=0))
    letters = np.array([ord(c) for t in texts[1:4] for c in t])
    counts = Unigram(scores).counts(letters, np.array([len(t) for t in texts[1:4]]))
    assert counts.tolist() == [len(known.encode(t).ids) for t in texts[1:4]]


def test_merges_are_skipped_for_every_occurrence(model):
    pieces = Pieces(model)
    _, ids, _ = next(encode(pieces, pa.array([" ".join(["a"] * 20_000)]), dropout=0.1))
    assert abs(len(ids) / 20_000 - 1.1) < 0.01  # one merge each
    _, ids, offsets = next(encode(pieces, pa.array([f"{'x' * i} international" for i in range(2000)]), dropout=0.1))
    ends = [tuple(ids[b - 3 : b]) for b in offsets[1:]]
    assert len(set(ends)) > 10


def test_token_counts_equal_the_library(docs, texts, model):
    from tokenizers import Tokenizer, models

    scores = rank_scores(Pieces(model))
    vocabulary = [("<unk>", 0.0), *[(f"<0x{b:02X}>", -1e9) for b in range(256)], *scores.items()]
    known = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    wanted = {i: len(known.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for i, t in texts.items()}
    assert {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, scores).where("doc_id is not null").collect()} == wanted
