"""SentencePiece encoding with seeded merge-dropout, lossless decoding, and unigram token counts.

A text is cut before every run of spaces; no piece reaches over such a cut, so
equal chunks are segmented once per slice of text. Chunks of a slice are merged
side by side: in every step each takes the best candidate off its agenda of
adjacent pairs. With dropout, a hash of the seed, the text, the place in it, the step
and the merge decides for every occurrence whether the candidate is skipped instead,
so a segmentation can be repeated exactly. Occurrences of a chunk share the work for
as long as they skip the same merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from changelake.llm.words import SEED_STEP, Words, mix, ragged, words_of

SPACE = "▁"  # how pieces write a space
_SLICE_BYTES = 1 << 20
_WIDE = 128  # longer chunks are merged one by one
_PIECE_BITS = 20
_PIECE = (1 << _PIECE_BITS) - 1
_PLACE_BITS = 40
_PLACE = (1 << _PLACE_BITS) - 1
_NONE = np.iinfo(np.int64).max


def chunk_spans(part: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut before every run of spaces and at every row's start; nothing is left out."""
    begins = part == 0x20
    begins[1:] &= part[:-1] != 0x20
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(part)) if len(starts) else starts


def chunks_of(texts: pa.Array) -> Iterator[Words]:
    """The chunks of every text, each text led by one more space, as the vocabulary expects; empty texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    led = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(none, texts, space))
    return words_of(led, cut=chunk_spans, slice_bytes=_SLICE_BYTES)


@dataclass
class Pieces:
    """The pieces of a merge-type vocabulary."""

    model: bytes

    @cached_property
    def names(self) -> list[str]:
        known = SentencePieceProcessor(model_proto=self.model)
        return [
            "" if known.is_control(i) or known.is_unknown(i) or known.is_byte(i) else known.id_to_piece(i)
            for i in range(known.get_piece_size())
        ]

    @cached_property
    def bytes_from(self) -> np.ndarray:
        """The piece of every single byte."""
        known = SentencePieceProcessor(model_proto=self.model)
        return np.array([known.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int64)

    @cached_property
    def letters(self) -> np.ndarray:
        """The piece of every character, -1 if it has none and is written in bytes."""
        out = np.full(0x110000, -1, dtype=np.int32)
        for i, name in enumerate(self.names):
            if len(name) == 1:
                out[ord(name)] = i
        out[ord(" ")], out[ord(SPACE)] = out[ord(SPACE)], -1
        return out

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted pairs (left piece * 2**32 + right piece) and the merge each allows, rank * 2**20 + piece made."""
        known = SentencePieceProcessor(model_proto=self.model)
        rank = np.unique([-known.get_score(i) for i in range(len(self.names))], return_inverse=True)[1].tolist()
        number = {name: i for i, name in enumerate(self.names) if name}
        found = sorted(
            (number[name[:k]] << 32 | number[name[k:]], rank[i] << _PIECE_BITS | i)
            for name, i in number.items()
            for k in range(1, len(name))
            if name[:k] in number and name[k:] in number
        )
        return np.array([p for p, _ in found] + [_NONE]), np.array([i for _, i in found] + [_NONE])

    @cached_property
    def merge_of(self) -> dict[int, tuple[int, int, int]]:
        """The same for look-ups one by one: rank * 2**40, piece made, and the merge's part in the draws of dropout."""
        pairs, makes = (x[:-1] for x in self.merges)
        parts = (makes >> _PIECE_BITS << _PLACE_BITS, makes & _PIECE, mix(makes.astype(np.uint64)))
        return dict(zip(pairs.tolist(), zip(*(x.tolist() for x in parts))))

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces' bytes in one array, with each piece's start and length."""
        single = {int(p): bytes([b]) for b, p in enumerate(self.bytes_from)}
        texts = [single.get(i, name.replace(SPACE, " ").encode()) for i, name in enumerate(self.names)]
        lengths = np.array([len(t) for t in texts])
        return np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of two neighbours, _NONE if they have none."""
        pairs, makes = self.merges
        wanted = left << 32 | right
        at = np.searchsorted(pairs, wanted)
        return np.where(pairs[at] == wanted, makes[at], _NONE)

    def symbols(self, words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Single-character pieces of the chosen chunks, and how many each chunk has."""
        lengths = words.ends[chosen] - words.starts[chosen]
        data = words.data[ragged(words.starts[chosen], lengths)]
        leads = (data & 0xC0) != 0x80
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        known = self.letters[points][np.cumsum(leads) - 1]
        keep = leads | (known < 0)
        counts = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], np.cumsum(lengths)])]
        return np.where(known < 0, self.bytes_from[data], known)[keep].astype(np.int64), np.diff(counts)


def _skips(keys: np.ndarray, step: int, made: np.ndarray, dropout: float) -> np.ndarray:
    return mix(keys, seed=step + 1) + mix(made.astype(np.uint64)) < np.uint64(dropout * 2**64)


def _draws(key: np.ndarray, size: int) -> Iterator[int]:
    """What `_skips` draws in every step for one key, `size` steps at a time."""
    for start in count(1, size):
        yield from mix(key + np.arange(start, start + size, dtype=np.uint64) * SEED_STEP).tolist()


def _merge_side_by_side(
    pieces: Pieces, table: np.ndarray, row: np.ndarray, keys: np.ndarray, dropout: float
) -> tuple[np.ndarray, np.ndarray]:
    """Merge every row of `table` (filled up with -1) until its agenda is empty.

    `row` and `keys` are the row and the key of every occurrence. A row is split when only
    some of its occurrences skip a merge. Returns the merged rows and every occurrence's row in them.
    """
    done, ended = [table[:0]], 0
    ends, who = np.zeros(len(row), dtype=np.int64), np.arange(len(row))
    agenda = np.full(table.shape, _NONE)
    if table.shape[1] > 1:
        full = table[:, 1:] >= 0
        agenda[:, :-1][full] = pieces.merged(table[:, :-1][full], table[:, 1:][full])
    columns, step = np.arange(table.shape[1])[None], 0
    while len(table):
        at = (agenda >> _PIECE_BITS).argmin(axis=1)  # of equal ranks, the leftmost
        made = agenda[np.arange(len(table)), at]
        open_ = made != _NONE
        if not open_.all():
            going = open_[row]
            ends[who[~going]] = ended + (np.cumsum(~open_) - 1)[row[~going]]
            done.append(table[~open_])
            ended += len(done[-1])
            who, keys, row = who[going], keys[going], (np.cumsum(open_) - 1)[row[going]]
            table, agenda, at, made = (x[open_] for x in (table, agenda, at, made))
            if not len(table):
                break
        skipped = np.zeros(len(table), dtype=bool)
        if dropout:
            skips = _skips(keys, step, made[row], dropout)
            skipped[row[skips]] = True
            taking = np.zeros(len(table), dtype=bool)
            taking[row[~skips]] = True
            split = np.flatnonzero(skipped & taking)
            moved_to = np.arange(len(table))
            moved_to[split] = len(table) + np.arange(len(split))
            row = np.where(skips, moved_to[row], row)
            table, agenda, at, made = (np.concatenate([x, x[split]]) for x in (table, agenda, at, made))
            skipped = np.append(skipped & ~taking, np.ones(len(split), dtype=bool))
        agenda[np.flatnonzero(skipped), at[skipped]] = _NONE
        taken, spot = np.flatnonzero(~skipped), at[~skipped]
        later = np.minimum(columns + (columns > spot[:, None]), table.shape[1] - 1)
        for x, end in ((table, -1), (agenda, _NONE)):
            moved = np.take_along_axis(x[taken], later, axis=1)
            moved[:, -1] = end
            x[taken] = moved
        table[taken, spot] = made[taken] & _PIECE
        for left in (spot - 1, spot):
            right = np.minimum(left + 1, table.shape[1] - 1)
            there = left >= 0
            a, b = table[taken, np.maximum(left, 0)], table[taken, right]
            new = np.where((b >= 0) & (right > left), pieces.merged(a, np.maximum(b, 0)), _NONE)
            agenda[taken[there], left[there]] = new[there]
        step += 1
    return np.concatenate(done), ends


def _merge_alone(pieces: Pieces, symbols: np.ndarray, key: np.ndarray, dropout: float) -> np.ndarray:
    """The same merges for one long chunk, with a heap as its agenda."""
    known, limit = pieces.merge_of, int(dropout * 2**64)
    here, after = [*symbols.tolist(), -1], list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    # Merges by rank, then place. No two merges at a place have one rank, as what they make grows.
    ranks = pieces.merged(symbols[:-1], symbols[1:])
    able = np.flatnonzero(ranks != _NONE)
    agenda = ((ranks[able] >> _PIECE_BITS << _PLACE_BITS) | able).tolist()
    heapify(agenda)
    draws = _draws(key, len(symbols))
    while agenda:
        first = heappop(agenda)
        left = first & _PLACE
        right = after[left]
        merge = known.get(here[left] << 32 | here[right]) if here[left] >= 0 and here[right] >= 0 else None
        if merge is None or merge[0] != first - left:
            continue  # one of the two has been merged since
        if limit and (next(draws) + merge[2]) % 2**64 < limit:
            continue
        made = merge[1]
        here[left], here[right] = made, -1
        after[left] = right = after[right]
        if right < len(symbols):
            before[right] = left
            if merge := known.get(made << 32 | here[right]):
                heappush(agenda, merge[0] | left)
        if (left := before[left]) >= 0 and (merge := known.get(here[left] << 32 | made)):
            heappush(agenda, merge[0] | left)
    return np.array([x for x in here if x >= 0], dtype=np.int64)


def segment(
    pieces: Pieces, symbols: np.ndarray, counts: np.ndarray, which: np.ndarray, keys: np.ndarray, dropout: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the chunks given by `symbols` and `counts`, for occurrences with the chunks `which` and keys of their own.

    Returns pieces, and where in them those of every occurrence start and how many they are.
    """
    firsts = np.cumsum(counts) - counts
    parts, size = [symbols[:0]], 0
    starts, lengths = np.zeros((2, len(which)), dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    # Occurrences in the order of their chunks.
    sorted_, uses = np.argsort(rank[which], kind="stable"), np.bincount(rank[which], minlength=len(order))
    until = np.concatenate([[0], np.cumsum(uses)])
    narrow = int(np.searchsorted(counts[order], _WIDE, side="right"))
    for at in range(0, narrow, 8192):
        some = order[at : min(at + 8192, narrow)]
        width = max(1, int(counts[some[-1]]))
        table = np.full((len(some), width), -1, dtype=np.int64)
        inner = np.arange(width)[None] < counts[some][:, None]
        table[inner] = symbols[ragged(firsts[some], counts[some])]
        those = sorted_[until[at] : until[at + len(some)]]
        done, row = _merge_side_by_side(pieces, table, rank[which[those]] - at, keys[those], dropout)
        held = (done >= 0).sum(axis=1)
        starts[those], lengths[those] = size + (np.cumsum(held) - held)[row], held[row]
        parts.append(done[done >= 0])
        size += len(parts[-1])
    for at in range(narrow, len(order)):
        chunk = symbols[firsts[order[at]] : firsts[order[at]] + counts[order[at]]]
        those = sorted_[until[at] : until[at + 1]]
        for some in those[:, None] if dropout else [those]:
            parts.append(_merge_alone(pieces, chunk, keys[some[:1]], dropout))
            starts[some], lengths[some] = size, len(parts[-1])
            size += len(parts[-1])
    return np.concatenate(parts), starts, lengths


def decode(pieces: Pieces, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts of lists of pieces: list i is ids[offsets[i]] to ids[offsets[i + 1]]."""
    data, starts, lengths = pieces.spelled
    spelled = data[ragged(starts[ids], lengths[ids])]
    ends = np.concatenate([[0], np.cumsum(lengths[ids])])[offsets]
    keep = np.ones(len(spelled), dtype=bool)
    keep[ends[:-1][np.diff(ends) > 0]] = False  # the space that leads every text
    ends = np.concatenate([[0], np.cumsum(keep)])[ends]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(spelled[keep]))


def encode(
    pieces: Pieces, texts: pa.Array, dropout: float = 0.0, seed: int = 0
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Encode texts slice by slice: first row, pieces of its rows, and the rows' offsets in them."""
    for words in chunks_of(texts):
        # An occurrence's key depends on its text and place, not on the rows around it.
        text = np.diff(np.concatenate([[np.uint64(0)], np.cumsum(words.hashes)])[words.bounds])
        filled = np.diff(words.bounds)
        place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], filled)
        keys = mix(np.repeat(text, filled) + place.astype(np.uint64), seed=seed)
        first, which = words.distinct()
        found, starts, lengths = segment(pieces, *pieces.symbols(words, first), which, keys, dropout)
        yield words.first_row, found[ragged(starts, lengths)], np.concatenate([[0], np.cumsum(lengths)])[words.bounds]


def _encode_rows(batches: Iterator[pa.RecordBatch], pieces: Pieces, **how) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        for first, found, offsets in encode(pieces, texts, **how):
            rows = len(offsets) - 1
            given = texts.slice(first, rows).cast(pa.large_string()).fill_null("")
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(first, rows),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(found.astype(np.int32))),
                    pc.equal(decode(pieces, found, offsets), given),
                ],
                names=["id", "pieces", "lossless"],
            )


def encode_documents(
    docs: DataFrame,
    model: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """The pieces of every whole text, with merges skipped at a rate of `dropout`.

    `model` is the content of a merge-type SentencePiece model with byte pieces.
    Returns one row per row of `docs`: `id_col`, pieces and lossless (the pieces were
    decoded and give the text). Null and empty texts have no pieces. The same text
    and seed always give the same pieces; without dropout they are the library's own.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    work = partial(_encode_rows, pieces=Pieces(model), dropout=dropout, seed=seed)
    schema = f"id {source.schema['id'].dataType.simpleString()}, pieces array<int>, lossless boolean"
    return source.mapInArrow(lambda batches: work(batches), schema).withColumnRenamed("id", id_col)
