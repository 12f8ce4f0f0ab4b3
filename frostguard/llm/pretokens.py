"""Cut whole batches of text into byte-level BPE pretokens with array operations.

The split is the one byte-level BPE tokenizers use: contractions, then runs
of letters, digits or other signs with one leading space, then white space.
Characters are classed through a table and the cuts found by comparing
neighbours, so a batch costs a few passes over its characters however many
texts it holds.
"""

from __future__ import annotations

import functools
import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash

LETTER, DIGIT, OTHER, SPACE, WHITE, END = range(6)

_WHITE = (*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    for cp in range(0x110000):
        kind = unicodedata.category(chr(cp))[0]
        if kind == "L":
            table[cp] = LETTER
        elif kind == "N":
            table[cp] = DIGIT
    table[list(_WHITE)] = WHITE
    table[32] = SPACE
    return table


#: Signs from which a word is hashed on its own.
LONG = 64
#: Characters worked on at once, so that the arrays stay in the processor's cache.
SLICE = 1 << 17


@functools.cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a random odd number modulo 2^64 and of its inverse, for hashing runs of code points."""
    base = int(np.random.default_rng(20250601).integers(2**62, 2**63)) * 2 + 1
    up = np.full(1 << bits, base, np.uint64)
    down = np.full(1 << bits, pow(base, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _starts(codes: np.ndarray, cls: np.ndarray) -> np.ndarray:
    """Where pretokens begin.  Texts are separated by END, which is its own pretoken."""
    prev = np.empty_like(cls)
    prev[0], prev[1:] = END, cls[:-1]
    after = np.empty_like(cls)
    after[-1], after[:-1] = END, cls[1:]
    white = (cls == SPACE) | (cls == WHITE)
    prev_white = (prev == SPACE) | (prev == WHITE)
    next_solid = after < SPACE
    # A run of white space is one pretoken, but its last sign splits off before a solid sign.
    start = white & (~prev_white | next_solid)
    # A solid run begins where the class changes, unless the space before it belongs to it.
    start |= ~white & (cls != prev) & (prev != SPACE)
    start |= cls == END
    quote = np.flatnonzero((codes == 39) & start)
    if quote.size:
        padded = np.concatenate([codes[-1:] * 0, codes, codes[-1:] * 0, codes[-1:] * 0])
        a, b = padded[quote + 2], padded[quote + 3]
        one = np.isin(a, [ord(c) for c in "stmd"])
        two = ((a == ord("r")) & (b == ord("e"))) | ((a == ord("v")) & (b == ord("e"))) | ((a == ord("l")) & (b == ord("l")))
        for hit, width in ((quote[one], 2), (quote[two], 3)):
            start[hit + 1] = False
            ends = hit + width
            start[ends[ends < len(start)]] = True
            if width == 3:
                start[hit + 2] = False
    return start


@dataclass
class Pretokens:
    """Pretokens of a batch: the distinct ones, and for each text the run of their numbers."""

    words: list[str]
    numbers: np.ndarray
    bounds: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.numbers[self.bounds[i]:self.bounds[i + 1]]


def _cut(joined: str, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, size and hash of each pretoken of some joined texts, each closed by a separator at ``ends``."""
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    cls = _classes()[codes]
    cls[ends] = END
    at = np.flatnonzero(_starts(codes, cls))
    sizes = np.diff(np.append(at, len(codes)))
    up, down = _powers(max(18, int(len(codes)).bit_length()))
    key = np.add.reduceat((codes + np.uint32(1)) * up[:len(codes)], at) * down[at]
    key += sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    # Long words can be built to share the sum above; they are told apart by a hash of their own signs.
    for i in np.flatnonzero(sizes > LONG).tolist():
        key[i] = xxhash.xxh3_64_intdigest(codes[at[i]:at[i] + sizes[i]])
    solid = cls[at] != END
    return at[solid], sizes[solid], key[solid]


def split_batch(texts: list[str]) -> Pretokens:
    """Split every text; ``bounds[i]:bounds[i + 1]`` are the pretokens of text i."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    parts, bounds, lo, shift, n = [], [np.zeros(1, np.int64)], 0, 0, 0
    reach = np.cumsum(lengths + 1)
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(reach, shift + SLICE, "right")))
        ends = reach[lo:hi] - 1 - shift
        at, sizes, key = _cut("\0".join(texts[lo:hi]) + "\0", ends)
        bounds.append(n + np.searchsorted(at, ends))
        parts.append((at + shift, sizes, key))
        n, lo, shift = n + len(at), hi, int(reach[hi - 1])
    if not n:
        return Pretokens([], np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64))
    at, sizes, key = (np.concatenate(x) for x in zip(*parts, strict=True))
    number, distinct = pd.factorize(key)
    first = np.empty(len(distinct), np.int64)
    first[number[::-1]] = np.arange(n)[::-1]
    home = np.searchsorted(reach, at[first], "right")
    begin = at[first] - reach[home] + lengths[home] + 1
    words = [texts[i][a:b] for i, a, b in zip(home.tolist(), begin.tolist(), (begin + sizes[first]).tolist(), strict=True)]
    return Pretokens(words, number, np.concatenate(bounds))
