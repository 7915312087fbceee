"""Token counts under a unigram vocabulary, by dynamic programming on a trie.

The distinct chunks of a slice of text are inserted in a trie, one character of
all chunks at a time. A node is a prefix; its forward score is the best total
score of pieces that spell it, taken over every piece that ends there. Chunks with a
common prefix share its nodes, so its scores are computed once. The node where a
chunk ends holds the chunk's token count. Long chunks, as in text without spaces, are
walked depth first instead: in sorted order, each goes on where it leaves the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.pieces import SPACE, Pieces, chunks_of
from changelake.llm.words import Words, mix, ragged

_UNKNOWN_COST = 10.0  # a character without a piece scores this much below the worst piece
_WIDE = 128  # longer chunks are walked depth first
_STEP = np.uint64(0x9E3779B97F4A7C15)


def rank_scores(pieces: Pieces) -> dict[str, float]:
    """Log probabilities for a vocabulary that has only ranks: by Zipf's law, -log(rank)."""
    named = [name for name in pieces.names if name]
    return {name: -float(np.log(rank)) for rank, name in enumerate(named, start=2)}


@dataclass
class Unigram:
    """Pieces and their log probabilities. Characters without a piece count one token per byte."""

    scores: dict[str, float]

    @cached_property
    def tails(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of all ends of all pieces, with the piece's score (minus infinity for mere ends)."""
        found: dict[int, float] = {}
        for name, score in self.scores.items():
            value = 0
            for letter in reversed(name):
                value = (value * int(_STEP) + ord(letter) + 1) % 2**64
                found.setdefault(value, -np.inf)
            found[value] = score
        hashes = np.array(sorted(found), dtype=np.uint64)
        return hashes, np.array([found[int(h)] for h in hashes] + [-np.inf])

    @cached_property
    def endings(self) -> dict[str, float]:
        """The same for text."""
        found = {name[k:]: -np.inf for name in self.scores for k in range(1, len(name))}
        return found | self.scores

    @cached_property
    def unknown(self) -> float:
        return min(self.scores.values(), default=0.0) - _UNKNOWN_COST

    def counts(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of the best segmentation of each chunk, given as code points."""
        out, wide = np.zeros(len(lengths), dtype=np.int64), lengths > _WIDE
        inner = np.repeat(wide, lengths)
        out[~wide] = self._side_by_side(letters[~inner], lengths[~wide])
        if wide.any():
            out[wide] = self._depth_first(letters[inner], lengths[wide])
        return out

    def _depth_first(self, letters: np.ndarray, lengths: np.ndarray) -> list[int]:
        endings, unknown = self.endings, self.unknown
        chunks = np.split(letters, np.cumsum(lengths)[:-1])
        texts = [chunk.astype("<u4").tobytes().decode("utf-32-le") for chunk in chunks]
        out, last = [0] * len(texts), letters[:0]
        best, tokens = [0.0], [0]  # by length of the prefix
        for i in sorted(range(len(texts)), key=texts.__getitem__):
            text, both = texts[i], min(len(last), len(chunks[i]))
            apart = np.flatnonzero(last[:both] != chunks[i][:both])
            shared = int(apart[0]) if len(apart) else both
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                score, count = best[-1] + unknown, tokens[-1] + len(text[end - 1].encode())
                for start in range(end - 1, -1, -1):
                    piece = endings.get(text[start:end])
                    if piece is None:
                        break
                    if best[start] + piece > score:
                        score, count = best[start] + piece, tokens[start] + 1
                best.append(score)
                tokens.append(count)
            out[i], last = tokens[-1], chunks[i]
        return out

    def _side_by_side(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes, scores = self.tails
        starts = np.cumsum(lengths) - lengths
        # The trie, level by level; node 0 is the root.
        best, tokens = np.zeros(1 + int(lengths.sum())), np.zeros(1 + int(lengths.sum()), dtype=np.int64)
        parents, signs = np.zeros(len(best), np.int64), np.zeros(len(best), np.uint64)
        at, nodes, depth = np.zeros(len(lengths), dtype=np.int64), 1, 0
        alive = np.flatnonzero(lengths > 0)
        while len(alive):
            grown = at[alive] << 21 | letters[starts[alive] + depth]
            new, which = np.unique(grown, return_inverse=True)
            fresh = np.arange(nodes, nodes + len(new))
            parents[fresh], signs[fresh] = new >> 21, (new & 0x1FFFFF).astype(np.uint64)
            # Without a piece of its own, the last character is written in bytes.
            point = signs[fresh].astype(np.int64)
            score = best[parents[fresh]] + self.unknown
            count = tokens[parents[fresh]] + 1 + (point > 0x7F) + (point > 0x7FF) + (point > 0xFFFF)
            # Walk back from the new nodes for as long as some piece ends like this.
            open_, back, value = np.arange(len(new)), fresh, np.zeros(len(new), dtype=np.uint64)
            while len(open_):
                value = value * _STEP + signs[back] + np.uint64(1)
                back = parents[back]
                place = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
                total = best[back] + np.where(hashes[place] == value, scores[place], -np.inf)
                better = total > score[open_]
                score[open_[better]] = total[better]
                count[open_[better]] = tokens[back[better]] + 1
                go = (hashes[place] == value) & (back > 0)
                open_, back, value = open_[go], back[go], value[go]
            best[fresh], tokens[fresh] = score, count
            at[alive] = nodes + which
            nodes, depth = nodes + len(new), depth + 1
            alive = alive[lengths[alive] > depth]
        return tokens[at]


def _letters(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the chosen chunks, spaces as pieces write them, and how many each has."""
    lengths = words.ends[chosen] - words.starts[chosen]
    data = words.data[ragged(words.starts[chosen], lengths)]
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[np.concatenate([[0], np.cumsum(lengths)])]
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    return np.where(points == 0x20, ord(SPACE), points), np.diff(before)


def _count_rows(batches: Iterator[pa.RecordBatch], unigram: Unigram) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        for words in chunks_of(texts):
            first, which = words.distinct()
            tokens = np.concatenate([[0], np.cumsum(unigram.counts(*_letters(words, first))[which])])[words.bounds]
            rows = len(words.bounds) - 1
            yield pa.RecordBatch.from_arrays(
                [ids.slice(words.first_row, rows), pa.array(np.diff(words.bounds)), pa.array(np.diff(tokens))],
                names=["id", "n_chunks", "n_tokens"],
            )


def count_tokens(docs: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text in its most probable segmentation.

    `scores` gives the log probability of every piece. Returns one row per row of `docs`:
    `id_col`, n_chunks (space-led words) and n_tokens. Null and empty texts have none.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    work = partial(_count_rows, unigram=Unigram(scores))
    schema = f"id {source.schema['id'].dataType.simpleString()}, n_chunks bigint, n_tokens bigint"
    return source.mapInArrow(lambda batches: work(batches), schema).withColumnRenamed("id", id_col)
