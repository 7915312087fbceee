"""Text quality by compression: a text is good if the dictionary of good texts packs it better.

Two zstandard dictionaries are built, one from excerpts of texts labelled good and one
from bad ones. Texts are packed piece by piece with both; the difference of the two
sizes, as a share of the text's length, becomes a probability by logistic regression on
labelled texts that no dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.llm.tables import unit_hash

# Labelled texts of each class for its dictionary, and of each class for the calibration.
SAMPLE_TEXTS = 8_000
EXCERPT_CHARS = 400
DICTIONARY_BYTES = 110_000
# Texts are packed in pieces of this many bytes: beyond it a text's own words replace the dictionary.
PIECE_BYTES = 1_000
LEVEL = 3


@dataclass
class QualityModel:
    """Two dictionaries and the line from their size difference to log-odds of a good text."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def differences(self, texts: pa.Array) -> np.ndarray:
        """For each text, how many bytes the good dictionary saves over the bad one, a byte of text."""
        packers = [_packer(self.bad), _packer(self.good)]
        out = np.zeros(len(texts))
        for i, text in enumerate(texts.cast(pa.large_binary())):
            data = memoryview(text.as_buffer()) if text.is_valid else b""
            pieces = [data[start : start + PIECE_BYTES] for start in range(0, len(data), PIECE_BYTES)]
            bad, good = (sum(len(packer.compress(piece)) for piece in pieces) for packer in packers)
            out[i] = (bad - good) / max(1, len(data))
        return out

    def scores(self, differences: np.ndarray) -> np.ndarray:
        """The probability of a good text."""
        return 1 / (1 + np.exp(-np.clip(self.slope * differences + self.offset, -500, 500)))


def _packer(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data)


def build_dictionary(texts: list[str]) -> bytes:
    """A dictionary of what `texts` share; the texts themselves, joined, if they are too few to tell."""
    samples = [text.encode() for text in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:DICTIONARY_BYTES]


def fit_line(x: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic regression of `good` on `x`, by Newton steps with a weak prior."""
    scale = float(x.std()) or 1.0
    columns = np.stack([x / scale, np.ones(len(x))], axis=1)
    line, prior = np.zeros(2), np.diag([1e-2, 1e-2])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(columns @ line, -30, 30)))
        curve = (columns * (chance * (1 - chance))[:, None]).T @ columns + prior
        step = np.linalg.solve(curve, columns.T @ (good - chance) - prior @ line)
        line += np.clip(step, -2, 2)
    return float(line[0] / scale), float(line[1])


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", seed: int = 0
) -> QualityModel | None:
    """Learn from texts whose id has the label 1 (good) or 0 (bad) in `labels`.

    At most about SAMPLE_TEXTS texts of each class make its dictionary, and as many others
    calibrate the scores; below that, every labelled text is used. Null labels, ids
    and texts teach nothing. None if either class has no text.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where("good in (0, 1)").distinct()
    sizes = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("good") == 1, 2 * SAMPLE_TEXTS / sizes[1]).otherwise(2 * SAMPLE_TEXTS / sizes[0])
    # Distinct pairs drawn at these shares: 2 * SAMPLE_TEXTS of each class, give or take a few hundred.
    drawn = F.broadcast(known.where(unit_hash(F.lit(seed), "id") < share))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    builds = unit_hash(F.lit(seed + 1), "id") < 0.5
    sample = texts.join(drawn, "id").select("text", "good", builds.alias("builds"))
    room = F.greatest(F.lit(0), F.char_length("text") - EXCERPT_CHARS)
    place = (1 + F.floor(unit_hash(F.lit(seed + 2), "text") * (room + 1))).cast("int")
    excerpts = sample.where("builds").select("good", F.substring("text", place, F.lit(EXCERPT_CHARS)).alias("text")).distinct()
    found = sorted((r["good"], r["text"]) for r in excerpts.collect())
    model = QualityModel(*[build_dictionary([text for good, text in found if good == label]) for label in (1, 0)])
    if not (model.good and model.bad):
        return None

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["good"], pa.array(model.differences(batch["text"]))], ["good", "x"])

    measured = sample.where("not builds").select("good", "text").mapInArrow(differ, "good int, x double").toPandas()
    # The drawn classes are of one size; the offset goes back to how common they really are.
    kept = {label: min(1.0, 2 * SAMPLE_TEXTS / size) for label, size in sizes.items()}
    model.slope, model.offset = fit_line(measured["x"].to_numpy(), measured["good"].to_numpy())
    model.offset += float(np.log(kept[0] / kept[1]))
    return model


def score_quality(
    docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7
) -> DataFrame:
    """How likely every text is good.

    Returns one row per row of `docs`: `id_col`, score (0 to 1) and predicted (1 from
    `threshold` on). Whole texts count. Null and empty texts get the score of a text that
    both dictionaries pack alike; without a model every score is 0.5. The id is passed
    through and may be of any type; other columns are not looked at.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(model.differences(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores)], ["id", "score"])

    schema = T.StructType([source.schema["id"], T.StructField("score", T.DoubleType())])
    scored = source.mapInArrow(score, schema) if model else source.select("id", F.lit(0.5).alias("score"))
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
