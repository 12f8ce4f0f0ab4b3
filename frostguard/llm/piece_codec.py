"""Encode and decode text with SentencePiece models on the tokenizers library.

The model file is read here and its normaliser, space marker, pieces and byte
fallback are rebuilt as a tokenizer.  Where no piece runs on past the start
of a word, a text's encoding is that of its words, so each distinct word of a
batch is encoded once, on all threads the library may use.
"""

from __future__ import annotations

import functools
import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers

from frostguard.llm.text_batches import slices

SPACE = "▁"
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
MAX_WORDS = 400_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def _fields(raw: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protobuf message's fields."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = raw[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(raw):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(kind) or number()
        yield tag >> 3, raw[at:at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    charsmap: bytes
    dummy_prefix: bool
    collapse_spaces: bool

    @staticmethod
    def parse(raw: bytes) -> PieceModel:
        pieces, scores, kinds, trainer, normaliser = [], [], [], {}, {}
        for number, value in _fields(raw):
            if number == 1:
                piece = dict(_fields(value))
                pieces.append(piece[1].decode())
                scores.append(struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0])
                kinds.append(piece.get(3, NORMAL))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normaliser = dict(_fields(value))
        algorithm = trainer.get(3, UNIGRAM)
        if algorithm not in (UNIGRAM, BPE) or USER_DEFINED in kinds or trainer.get(24):
            raise ValueError("only unigram and BPE models with leading space markers and no user-defined pieces are supported")
        return PieceModel(
            pieces, scores, kinds, algorithm, normaliser.get(2, b""), bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1))
        )


def _merges(model: PieceModel, number: dict[str, int]) -> list[tuple[str, str]]:
    """All ways to put a piece together from two others, best-scored pieces first."""
    found = []
    for piece, score, kind in zip(model.pieces, model.scores, model.kinds, strict=True):
        if kind == NORMAL:
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in number and right in number:
                    found.append((-score, number[left], number[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


@dataclass
class PieceCodec:
    """A SentencePiece model that encodes whole texts to ids and back."""

    model: PieceModel
    known: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        model = self.model
        number = {p: i for i, p in enumerate(model.pieces)}
        unknown = model.kinds.index(UNKNOWN)
        fallback = BYTE in model.kinds
        if model.algorithm == BPE:
            plain = {p: i for p, i in number.items() if model.kinds[i] == NORMAL}
            self.core = Tokenizer(models.BPE(
                number, _merges(model, plain), unk_token=model.pieces[unknown], fuse_unk=True, byte_fallback=fallback
            ))
        else:
            self.core = Tokenizer(models.Unigram(list(zip(model.pieces, model.scores, strict=True)), unknown, fallback))
        self.charsmap = normalizers.Precompiled(model.charsmap) if model.charsmap else None
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in model.pieces)
        self.bytes_of = [
            b"" if kind == CONTROL else " ⁇ ".encode() if kind == UNKNOWN
            else bytes([int(piece[3:5], 16)]) if kind == BYTE else piece.replace(SPACE, " ").encode()
            for piece, kind in zip(model.pieces, model.kinds, strict=True)
        ]

    def normalise(self, text: str) -> str:
        """The text as pieces see it: mapped characters, and the marker for every space."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.model.collapse_spaces:
            text = re.sub(" +", " ", text).strip(" ")
        if text and self.model.dummy_prefix:
            text = " " + text
        return text.replace(" ", SPACE)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text, without begin and end."""
        split = [_WORD.findall(t) if self.by_word else [t] * bool(t) for t in map(self.normalise, texts)]
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        known = self.known
        new = list(set(chain.from_iterable(split)).difference(known))
        for word, found in zip(new, self.core.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[word] = array("I", found.ids).tobytes()
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32) for words in split]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of every list of ids; bytes that are no UTF-8 become U+FFFD."""
        table, out = self.bytes_of, []
        for row in ids:
            text = b"".join([table[i] for i in row.tolist()]).decode("utf-8", "replace")
            out.append(text[1:] if self.model.dummy_prefix and text[:1] == " " else text)
        return out


@functools.lru_cache(maxsize=2)
def piece_codec(raw: bytes) -> PieceCodec:
    """The codec of a model file's bytes, built once in each process."""
    return PieceCodec(PieceModel.parse(raw))


def encode_pieces(docs: DataFrame, model_file: bytes) -> DataFrame:
    """Encode every row of ``docs`` (doc_id, text) and decode it again.

    Returns doc_id, n_pieces, ids (little-endian unsigned 32-bit), decoded
    (the text that the ids stand for) and round_trip (whether that is the
    text that was encoded).  A NULL or empty text has no ids.  Other columns
    are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(shipped.value)
        for batch in batches:
            names, texts = batch.column(0), batch.column(1).to_pylist()
            for a, b in slices(texts):
                ids = codec.encode(texts[a:b])
                decoded = codec.decode(ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        names.slice(a, b - a),
                        pa.array([len(i) for i in ids], pa.int64()),
                        pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                        pa.array(decoded, pa.string()),
                        pa.array([x == y for x, y in zip(decoded, texts[a:b], strict=True)], pa.bool_()),
                    ],
                    ["doc_id", "n_pieces", "ids", "decoded", "round_trip"],
                )

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_pieces long, ids binary, decoded string, round_trip boolean")
