"""Language of every word and document by a linear-chain conditional random field.

A word's features are its first and last bytes (affixes), all three-byte groups
inside it and the word itself (the lexicon), without punctuation around it, A-Z as
a-z. Learned weights score each language for each word; learned transitions tie
neighbouring words together. Forward-backward gives every word's probabilities,
so a text that switches languages is labelled word by word.

The model is fitted on a bounded sample: about PER_LANGUAGE different texts of each
label, or all if there are fewer. Of long texts it takes an excerpt from a random
place. Their words are cut into short runs and shuffled, so that the transitions
learn switches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.llm.tables import unit_hash
from changelake.llm.words import Words, mix, ragged, words_of

PER_LANGUAGE, LONGEST = 300, 8_000
# Characters in the whole sample; with many labels, excerpts get shorter.
SAMPLE = 40_000_000
UNKNOWN = "und"
_BITS = 17
_AFFIX = 4
_FEW = 16
_IS_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


@dataclass
class Features:
    """Feature numbers of words: a fixed number of columns (0: none), and all three-byte groups word after word."""

    columns: np.ndarray
    groups: np.ndarray
    counts: np.ndarray

    def take(self, chosen: np.ndarray) -> Features:
        """The features of the chosen words."""
        starts, counts = np.cumsum(self.counts) - self.counts, self.counts[chosen]
        return Features(self.columns[chosen], self.groups[ragged(starts[chosen], counts)], counts)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The summed weights of every word's features."""
        out = weights[self.columns].sum(axis=1)
        if len(self.groups):
            has = self.counts > 0
            out[has] += np.add.reduceat(weights[self.groups], (np.cumsum(self.counts) - self.counts)[has], axis=0)
        return out.astype(np.float64)


def _features(words: Words) -> tuple[Features, np.ndarray]:
    """The features of every word, and whether it has letters."""
    letters = np.flatnonzero(_IS_LETTER[words.data])
    first, after = np.searchsorted(letters, words.starts), np.searchsorted(letters, words.ends)
    lettered = after > first
    found = np.zeros((len(words.starts), 2 * _AFFIX + 1), dtype=np.int32)
    start, end = letters[first[lettered]], letters[after[lettered] - 1] + 1
    rows = np.flatnonzero(lettered)

    def number(kind: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 1 + (mix(words.span(a, b), seed=kind) >> np.uint64(64 - _BITS)).astype(np.int32)

    for n in range(1, _AFFIX + 1):
        has = end - start >= n
        found[rows[has], n - 1] = number(n, start[has], start[has] + n)
        found[rows[has], _AFFIX + n - 1] = number(10 + n, end[has] - n, end[has])
    found[rows, 2 * _AFFIX] = number(21, start, end)
    counts = np.zeros(len(found), dtype=np.int64)
    counts[rows] = np.maximum(0, end - start - 2)
    places = ragged(start, counts[rows])
    return Features(found, number(20, places, places + 3), counts), lettered


def _messages(weight: np.ndarray, switches: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """What the words before each word say about its label; nothing where `fresh`, as a sequence begins there.

    The chain is cut into about sqrt(n) parts that advance side by side. What a part
    makes of each label it may begin with is a matrix, so with many labels one part is cheaper.
    """
    n, size = weight.shape
    long = int(np.ceil(np.sqrt(n))) if size <= _FEW else n
    parts = -(-n // long)
    padded = np.concatenate([weight, np.ones((parts * long - n, size))]).reshape(parts, long, size)
    fresh = np.append(fresh, np.zeros(parts * long - n, dtype=bool)).reshape(parts, long)
    begin = np.full((parts, size), 1 / size)
    if parts > 1:
        product = np.tile(np.eye(size), (parts, 1, 1))
        for t in range(long):
            ahead = np.where(fresh[:, t, None, None], product.sum(axis=2, keepdims=True), product @ switches)
            product = ahead * padded[:, t, None]
            product /= product.sum(axis=(1, 2), keepdims=True)
        for i in range(1, parts):
            begin[i] = begin[i - 1] @ product[i - 1]
            begin[i] /= begin[i].sum()
    out = np.empty_like(padded)
    for t in range(long):
        ahead = np.where(fresh[:, t, None], 1.0, begin @ switches)
        out[:, t] = ahead / ahead.sum(axis=1, keepdims=True)
        begin = out[:, t] * padded[:, t]
        begin /= begin.sum(axis=1, keepdims=True)
    return out.reshape(-1, size)[:n]


def forward_backward(scores: np.ndarray, switches: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the expected count of every label pair.

    `scores` are log scores (words x labels), `switches` log scores from label to
    label, `starts` the words at which a new sequence begins.
    """
    size = scores.shape[1]
    if not len(scores):
        return scores, np.zeros((size, size))
    weight, change = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(switches)
    fresh = np.zeros(len(scores), dtype=bool)
    fresh[starts] = fresh[0] = True
    ahead = _messages(weight, change, fresh) * weight
    back = _messages(weight[::-1], change.T, np.append(fresh[1:], True)[::-1])[::-1]
    chance = ahead * back
    chance /= chance.sum(axis=1, keepdims=True)
    inside = np.flatnonzero(~fresh)
    before, after = ahead[inside - 1], (weight * back)[inside]
    before = before / ((before @ change) * after).sum(axis=1, keepdims=True)
    return chance, change * (before.T @ after)


@dataclass
class LanguageModel:
    """Learned labels, feature weights (features x labels) and transition scores."""

    labels: list[str]
    weights: np.ndarray
    switches: np.ndarray

    def word_chances(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of every word's labels, and which words have letters."""
        found, lettered = _features(words)
        starts = np.unique(words.bounds[:-1][np.diff(words.bounds) > 0])
        return forward_backward(found.scores(self.weights), self.switches, starts)[0], lettered


def fit(texts: list[str], langs: list[str], rounds: int = 6, seed: int = 0) -> LanguageModel:
    """Fit a model on labelled texts, every word taking its text's label."""
    labels = sorted(set(langs))
    label_of = np.array([labels.index(x) for x in langs], dtype=np.int64)
    features, gold = [], []
    for words in words_of(pa.array(texts, pa.string()), lower=True):
        found, lettered = _features(words)
        rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds)) + words.first_row
        features.append(found.take(np.flatnonzero(lettered)))
        gold.append(label_of[rows[lettered]])
    x = Features(*[np.concatenate([getattr(f, part) for f in features]) for part in ("columns", "groups", "counts")])
    y = np.concatenate(gold)
    weights = np.zeros((2 + (1 << _BITS), len(labels)), dtype=np.float32)
    switches = np.zeros((len(labels), len(labels)))
    steps, switch_steps = np.full_like(weights, 1e-3), np.full_like(switches, 1e-3)
    random = np.random.default_rng(seed)
    for _ in range(rounds):
        cuts = np.cumsum(random.integers(4, 40, size=len(y) // 4 + 1))
        runs = np.split(np.arange(len(y)), cuts[cuts < len(y)])
        order = np.concatenate([runs[i] for i in random.permutation(len(runs))])
        for batch in np.array_split(order, -(-len(order) // 4096)):
            found, truth = x.take(batch), y[batch]
            chance, pairs = forward_backward(found.scores(weights), switches, np.array([0]))
            error = (np.eye(len(labels))[truth] - chance).astype(np.float32)
            used, where = np.unique(np.concatenate([found.columns.reshape(-1), found.groups]), return_inverse=True)
            spread = np.concatenate([np.repeat(error, found.columns.shape[1], axis=0), np.repeat(error, found.counts, axis=0)])
            slope = np.stack([np.bincount(where, spread[:, j], len(used)) for j in range(len(labels))], axis=1)
            steps[used] += slope**2
            weights[used] += 0.3 * slope / np.sqrt(steps[used])
            weights[0] = 0
            seen = np.zeros_like(switches)
            np.add.at(seen, (truth[:-1], truth[1:]), 1)
            switch_steps += (seen - pairs) ** 2
            switches += 0.3 * (seen - pairs) / np.sqrt(switch_steps)
    return LanguageModel(labels, weights, switches)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", seed: int = 0) -> LanguageModel | None:
    """Fit a model on a bounded sample of `labelled`; None if no row has a text and a label."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    drawn = unit_hash(F.lit(seed), "text")
    counts = rows.select("lang", drawn.alias("drawn")).distinct().groupBy("lang").count().collect()
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], PER_LANGUAGE / r["count"])])
    longest = max(1, min(LONGEST, SAMPLE // (PER_LANGUAGE * len(counts))))
    # Excerpts begin with a letter, the first one after a random place or else the first of the text.
    room = F.greatest(F.lit(0), F.char_length("text") - longest)
    place = (1 + F.floor(unit_hash(F.lit(seed + 1), "text") * (room + 1))).cast("int")
    begin = rf"(?s)\p{{L}}.{{0,{longest - 1}}}"
    later = F.regexp_extract(F.substring("text", place, F.char_length("text")), begin, 0)
    excerpt = F.when(room == 0, F.col("text")).when(later != "", later).otherwise(F.regexp_extract("text", begin, 0))
    sample = rows.where(drawn < share[F.col("lang")]).select(excerpt.alias("text"), "lang").distinct()
    found = sample.toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    return fit(found["text"].to_pylist(), found["lang"].to_pylist())


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))


def _spans(best: np.ndarray, words: Words, labels: list[str]) -> pa.Array:
    """Runs of words with one label, for each row."""
    change = np.ones(len(best), dtype=bool)
    change[1:] = best[1:] != best[:-1]
    change[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    starts = np.flatnonzero(change)
    row = np.searchsorted(words.bounds, starts, side="right") - 1
    lengths = np.diff(np.append(starts, len(best)))
    names = pa.array(labels, pa.string()).take(pa.array(best[starts]))
    runs = pa.StructArray.from_arrays(
        [pa.array((starts - words.bounds[row]).astype(np.int32)), pa.array(lengths.astype(np.int32)), names],
        fields=list(_SPANS.value_type),
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, words.bounds).astype(np.int32)), runs)


def _label(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        for words in words_of(texts, lower=True):
            rows = len(words.bounds) - 1
            chance, lettered = model.word_chances(words)
            sums = np.vstack([np.zeros(len(model.labels)), np.cumsum(chance * lettered[:, None], axis=0)])
            total = np.maximum(0, sums[words.bounds[1:]] - sums[words.bounds[:-1]])
            words_in = total.sum(axis=1)
            score = np.divide(total.max(axis=1), words_in, out=np.zeros(rows), where=words_in > 0)
            langs = [model.labels[i] for i in total.argmax(axis=1)]
            # Bytes above 127 may also be signs: look closely at texts without any of a-z.
            plain = np.append(0, np.cumsum(np.isin(words.data, np.arange(97, 123)) | np.isin(words.data, np.arange(65, 91))))
            for i in range(rows):
                a, b = words.bounds[i], words.bounds[i + 1]
                if a == b or plain[words.ends[b - 1]] == plain[words.starts[a]]:
                    if not any(c.isalpha() for c in texts[words.first_row + i].as_py() or ""):
                        langs[i], score[i] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(words.first_row, rows),
                    pa.array(langs, pa.string()),
                    pa.array(np.minimum(score, 1.0)),
                    _spans(chance.argmax(axis=1), words, model.labels),
                ],
                names=["id", "lang", "score", "spans"],
            )


def label_languages(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every document and of the runs of words inside it.

    Returns one row per row of `docs`: `id_col`, lang, score (the share of its
    words, by probability) and spans (start word, number of words, lang). Texts that
    are null or have no letter get `und` and a score of 0, as does everything
    without a model. Only the text is looked at; the id is passed through and may be
    of any type, also a struct of whole rows.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    spans = "array<struct<start:int,words:int,lang:string>>"
    if model is None:
        known = source.select("id", F.lit(UNKNOWN), F.lit(0.0), F.array().cast(spans))
        return known.toDF(id_col, "lang", "score", "spans")
    schema = T.StructType([source.schema["id"], *T.StructType.fromDDL(f"lang string, score double, spans {spans}").fields])
    return source.mapInArrow(lambda batches: _label(batches, model), schema).withColumnRenamed("id", id_col)
