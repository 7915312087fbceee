"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of characters other than space and the ASCII controls TAB to CR.
All of these are single bytes in UTF-8, so words can be cut on bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The characters that separate words.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Spans are hashed as polynomials modulo a prime, at two points.
_PRIME = 2**31 - 1
_POINTS = (0x2545F491, 0x5851F42D)
SLICE_BYTES = 256 << 10
SEED_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective 64-bit mixer (the splitmix64 finaliser) of x + seed."""
    x = x + np.uint64(int(seed) * int(SEED_STEP) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fold(x: np.ndarray) -> np.ndarray:
    """A smaller number with the same remainder by the prime; below 2**32 if x is below 2**62."""
    return (x & np.uint64(_PRIME)) + (x >> np.uint64(31))


def _remainder(x: np.ndarray) -> np.ndarray:
    x = _fold(_fold(_fold(x)))
    return np.where(x == _PRIME, np.uint64(0), x)


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(256, dtype=np.uint64), seed=1) % np.uint64(_PRIME)
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, dtype=np.uint64)
    while len(out) <= n:
        out = np.concatenate([out, _remainder(out * np.uint64(pow(base, len(out), _PRIME)))])
    return out[: n + 1].astype(np.uint32)


class _Powers:
    """Powers of the two points and of their inverses, grown as longer slices arrive."""

    up: list[np.ndarray] = [np.zeros(0, dtype=np.uint32)]
    down: list[np.ndarray] = []

    @classmethod
    def upto(cls, n: int) -> list[np.ndarray]:
        if len(cls.up[0]) <= n:
            cls.up = [_powers(x, n) for x in _POINTS]
            cls.down = [_powers(pow(x, -1, _PRIME), n) for x in _POINTS]
        return cls.up


@dataclass
class Words:
    """The words of some consecutive rows: rows[i] has words bounds[i] to bounds[i + 1]."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    sums: list[np.ndarray]

    def span(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte spans starts[i] to ends[i]; equal bytes, equal hashes."""
        high, low = (
            _remainder(_fold(sums[ends] + np.uint64(_PRIME) - sums[starts]) * down[starts])
            for sums, down in zip(self.sums, _Powers.down)
        )
        return mix(high << np.uint64(32) | low)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """One word of each kind, and for every word which of them it equals, byte by byte."""
        _, first, which = np.unique(self.hashes, return_index=True, return_inverse=True)
        lengths = self.ends - self.starts
        differs = lengths != lengths[first[which]]
        again = np.flatnonzero(~differs & (first[which] != np.arange(len(which))))
        places = ragged(self.starts[again], lengths[again])
        shift = np.repeat(self.starts[first[which[again]]] - self.starts[again], lengths[again])
        unlike = np.flatnonzero(self.data[places] != self.data[places + shift])
        differs[again[np.searchsorted(np.cumsum(lengths[again]), unlike, side="right")]] = True
        own = np.flatnonzero(differs)  # words that only share a hash
        which[own] = len(first) + np.arange(len(own))
        return np.concatenate([first, own]), which

    def text(self, i: int) -> str:
        """Word i as written."""
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def _text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; null rows have no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def words_of(
    texts: pa.Array, lower: bool = False, cut: Callable | None = None, slice_bytes: int = SLICE_BYTES
) -> Iterator[Words]:
    """Hash every word of every row of `texts`, in slices of whole rows of about `slice_bytes`.

    `lower` treats A-Z as a-z. Null texts have no words. Equal words have equal
    hashes in every slice and process. `cut` finds starts and ends of other units than words.
    """
    data, offsets = _text_buffers(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1)
        part = data[offsets[row] : offsets[end]]
        yield _hash_slice(part, offsets[row : end + 1] - offsets[row], row, lower, cut or word_spans)
        row = end


def word_spans(part: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of rows start and end; a word also ends with its row."""
    space = _IS_SPACE[part]
    inside = ~space
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= space[:-1]
    finishes[:-1] &= space[1:]
    filled = np.diff(offsets) > 0
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first] = inside[first]
    finishes[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(finishes) + 1


def _hash_slice(part: np.ndarray, offsets: np.ndarray, first_row: int, lower: bool, cut: Callable) -> Words:
    starts, ends = cut(part, offsets)
    up = _Powers.upto(len(part))
    codes, sums = _CODES[lower][part], [np.zeros(len(part) + 1, dtype=np.uint32) for _ in up]
    for total, powers in zip(sums, up):
        total[1:] = _remainder(np.cumsum(_fold(codes * powers[: len(part)])))
    words = Words(first_row, np.searchsorted(starts, offsets), starts[:0], starts, ends, part, sums)
    words.hashes = words.span(starts, ends)
    return words


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers starts[i] to starts[i] + lengths[i] - 1 for every i, in one array."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
