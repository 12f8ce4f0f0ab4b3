"""Pack tokenized documents into fixed-length training sequences of even cost.

A sequence's cost is estimated as linear in its tokens plus quadratic in the
length of each piece, as attention within documents is.  Pieces are taken in
descending length and each goes to the cheapest sequence that still has room
for it; a piece that fits nowhere whole is cut.  Each task packs the rows it
reads, group by group, and hands the tokens that don't fill a sequence on to
its next group, so nothing is shuffled and padding doesn't add up.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostguard.llm.bpe_transducer import BpeTransducer
from frostguard.llm.pretokens import split_batch
from frostguard.llm.text_batches import PART_CHARS, PART_TEXTS, SLICE_CHARS, SLICE_TEXTS, slices, text_slices

#: Cost of a token, and of a pair of tokens of one piece, in the same unit.
LINEAR, QUADRATIC = 1.0, 1 / 512
MAX_WORDS = 150_000

SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class DocumentEncoder:
    """Token ids of whole documents, encoding each distinct pretoken of a batch once."""

    def __init__(self, tokenizer_json: str):
        machine = BpeTransducer(tokenizer_json)
        ranked = sorted(machine.made, key=lambda token: machine.made[token][0])
        if ranked != sorted(ranked) or len(machine.whole) != len(machine.ids):
            raise ValueError("the vocabulary's ids must follow the order of its merges")
        # The split is done already; a pretoken is encoded as it stands.
        self._encode = tiktoken.Encoding(
            "pretokens", pat_str=r"(?s).+", mergeable_ranks=machine.ids, special_tokens={}
        ).encode_ordinary
        self._specials = machine.specials
        names = sorted(machine.specials, key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self._words: dict[str, list[int]] = {}

    def _word(self, word: str) -> list[int]:
        ids = self._words.get(word)
        if ids is None:
            ids = self._encode(word)
            if len(self._words) >= MAX_WORDS:
                self._words.clear()
            if len(word) < 64:
                self._words[word] = ids
        return ids

    def encode(self, texts: list[str], end: int) -> list[np.ndarray]:
        """The ids of every text, closed by ``end``; a special token's string becomes that token."""
        pieces, counts = [], []
        for text in texts:
            parts = self._special.split(text) if self._special and self._special.search(text) else [text]
            pieces += parts
            counts.append(len(parts))
        cut = split_batch(["" if p in self._specials else p for p in pieces])
        words = [self._word(w) for w in cut.words]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.fromiter((i for w in words for i in w), np.uint32, int(sizes.sum()))
        begins = np.cumsum(sizes) - sizes
        own = sizes[cut.numbers]
        reach = np.concatenate([[0], np.cumsum(own)])
        take = np.repeat(begins[cut.numbers] - reach[:-1], own) + np.arange(reach[-1])
        ids, bounds = flat[take], reach[cut.bounds]
        out, k = [], 0
        for n in counts:
            parts = [
                np.array([self._specials[pieces[j]]], np.uint32) if pieces[j] in self._specials
                else ids[bounds[j]:bounds[j + 1]]
                for j in range(k, k + n)
            ]
            out.append(np.concatenate([*parts, np.array([end], np.uint32)]))
            k += n
        return out


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> DocumentEncoder:
    return DocumentEncoder(tokenizer_json)


@dataclass
class Piece:
    """A run of one document's ids, and where it was put."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int
    sequence: int = -1
    offset: int = -1

    def cut(self, at: int) -> Piece:
        """Keep the first ``at`` ids and return the rest."""
        rest = Piece(self.doc_id, self.start + at, self.ids[at:], self.doc_tokens)
        self.ids = self.ids[:at]
        return rest


def balance(pieces: list[Piece], size: int, first: int) -> tuple[list[Piece], list[Piece], int]:
    """Fill as many whole sequences as the pieces' tokens allow.

    Returns the placed pieces, the pieces left over (fewer than ``size``
    tokens together), and the next free sequence number.
    """
    placed, open_ = [], []
    for piece in pieces:
        while len(piece.ids) >= size:
            rest = piece.cut(size)
            piece.sequence, piece.offset, first = first, 0, first + 1
            placed.append(piece)
            piece = rest
        if len(piece.ids):
            open_.append(piece)
    count = sum(len(p.ids) for p in open_) // size
    room, cost = np.full(count, size), np.zeros(count)
    open_.sort(key=lambda p: -len(p.ids))
    left = []
    for piece in open_:
        while piece is not None:
            need = len(piece.ids)
            fits = np.flatnonzero(room >= need)
            if not fits.size:
                fits = np.flatnonzero(room)
            if not fits.size:
                left.append(piece)
                break
            best = fits[np.argmin(cost[fits])]
            rest = piece.cut(int(room[best])) if room[best] < need else None
            piece.sequence, piece.offset = first + int(best), size - int(room[best])
            room[best] -= len(piece.ids)
            cost[best] += LINEAR * len(piece.ids) + QUADRATIC * len(piece.ids) ** 2
            placed.append(piece)
            piece = rest
    return placed, left, first + count


def close(pieces: list[Piece], first: int) -> list[Piece]:
    """Put the last tokens into sequences whose lengths are powers of two, which need no padding."""
    placed, left = [], sum(len(p.ids) for p in pieces)
    queue = list(reversed(pieces))
    while left:
        size = room = 1 << (left.bit_length() - 1)
        while room:
            piece = queue.pop()
            if len(piece.ids) > room:
                queue.append(piece.cut(room))
            piece.sequence, piece.offset = first, size - room
            room -= len(piece.ids)
            placed.append(piece)
        left, first = left - size, first + 1
    return placed


def _rows(pieces: list[Piece]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([p.doc_id for p in pieces], pa.int64()),
            pa.array([p.start for p in pieces], pa.int64()),
            pa.array([len(p.ids) for p in pieces], pa.int64()),
            pa.array([p.ids.astype("<u4").tobytes() for p in pieces], pa.binary()),
            pa.array([p.doc_tokens for p in pieces], pa.int64()),
            pa.array([p.sequence for p in pieces], pa.int64()),
            pa.array([p.offset for p in pieces], pa.int64()),
        ],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, size: int = 1024, end: int = 0) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    Returns one row per piece: its document, the ids before it there, its
    length, its ids (little-endian unsigned 32-bit), the document's tokens,
    and its sequence and place.  Every document ends with the id ``end``; a
    NULL or empty text is that id alone.  Rows that share a doc_id are packed
    as separate documents, and other columns are ignored.  A task's packing
    depends on its own rows only, so a task that runs again replaces its rows;
    ``docs`` should be a stored table, whose partitions don't change.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shipped.value)
        sequence, left = TaskContext.get().partitionId() << 40, []
        for batch in batches:
            names = batch.column(0).to_pylist()
            for a, b, texts in text_slices(batch.column(1), SLICE_CHARS, SLICE_TEXTS):
                encoded = (ids for i, j in slices(texts, PART_CHARS, PART_TEXTS) for ids in encoder.encode(texts[i:j], end))
                pieces = left + [Piece(name, 0, ids, len(ids)) for name, ids in zip(names[a:b], encoded, strict=True)]
                placed, left, sequence = balance(pieces, size, sequence)
                if placed:
                    yield _rows(placed)
            # What is left over must not keep the whole batch's ids in memory.
            left = [Piece(p.doc_id, p.start, p.ids.copy(), p.doc_tokens) for p in left]
        if left:
            yield _rows(close(left, sequence))

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pack, SCHEMA)
