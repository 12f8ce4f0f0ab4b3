"""Count the tokens of whole texts without building the tokens.

A text is cut into chunks.  What a chunk does to a count is a map: its head
(up to the first place where the tokenizer always starts anew), the tokens
counted between its first and last such place, and its tail.  Two neighbours'
maps compose into one by counting the seam between them, in any grouping, so
a text's maps are composed pairwise in a few rounds, as in the up-sweep of a
parallel prefix scan, and all seams of a round are counted at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from frostguard.llm.bpe_transducer import BpeTransducer, transducer
from frostguard.llm.pretokens import split_batch
from frostguard.llm.text_batches import slices

#: Characters of a chunk.
CHUNK = 1 << 16
_ANEW = re.compile(r"(?<=\S) (?=\S)")


@dataclass
class ChunkMap:
    """What a stretch of text does to the count; without a tail it has no place to start anew."""

    head: str
    tokens: int = 0
    tail: str | None = None


def _count(machine: BpeTransducer, texts: list[str]) -> np.ndarray:
    cut = split_batch(texts)
    running = np.concatenate([[0], np.cumsum(machine.counts(cut.words)[cut.numbers])])
    return running[cut.bounds[1:]] - running[cut.bounds[:-1]]


def _chunk_parts(chunk: str) -> tuple[str, str, str | None]:
    """Head, middle and tail of a chunk."""
    first = _ANEW.search(chunk)
    if first is None:
        return chunk, "", None
    last = first.start()
    at = len(chunk)
    while (at := chunk.rfind(" ", last + 1, at)) > 0:
        if _ANEW.match(chunk, at):
            last = at
            break
    return chunk[:first.start()], chunk[first.start():last], chunk[last:]


def _compose(machine: BpeTransducer, pairs: list[tuple[ChunkMap, ChunkMap]]) -> list[ChunkMap]:
    """Compose neighbouring maps; all seams are counted together."""
    seams = [a.tail + b.head if a.tail is not None and b.tail is not None else "" for a, b in pairs]
    out = []
    for (a, b), seam in zip(pairs, _count(machine, seams).tolist(), strict=True):
        if a.tail is None:
            out.append(ChunkMap(a.head + b.head, b.tokens, b.tail))
        elif b.tail is None:
            out.append(ChunkMap(a.head, a.tokens, a.tail + b.head))
        else:
            out.append(ChunkMap(a.head, a.tokens + seam + b.tokens, b.tail))
    return out


def count_tokens(machine: BpeTransducer, texts: list[str], chunk: int = CHUNK) -> np.ndarray:
    """The number of tokens of every text; a special token's string counts as that token."""
    total = np.zeros(len(texts), np.int64)
    special = re.compile("|".join(map(re.escape, sorted(machine.specials, key=len, reverse=True))) or r"(?!)")
    owner, pieces = [], []
    for i, text in enumerate(texts):
        parts = special.split(text) if special.search(text) else [text]
        total[i] += len(parts) - 1
        owner += [i] * len(parts)
        pieces += parts
    short = [k for k, p in enumerate(pieces) if len(p) <= chunk]
    np.add.at(total, np.array([owner[k] for k in short], np.int64), _count(machine, [pieces[k] for k in short]))
    for k, piece in enumerate(pieces):
        if len(piece) > chunk:
            total[owner[k]] += _count_long(machine, piece, chunk)
    return total


def _count_long(machine: BpeTransducer, text: str, chunk: int) -> int:
    parts = [_chunk_parts(text[i:i + chunk]) for i in range(0, len(text), chunk)]
    middles = _count(machine, [middle for _, middle, _ in parts]).tolist()
    maps = [ChunkMap(head, n, tail) for (head, _, tail), n in zip(parts, middles, strict=True)]
    while len(maps) > 1:
        pairs = list(zip(maps[::2], maps[1::2]))
        maps = _compose(machine, pairs) + maps[2 * len(pairs):]
    whole = maps[0]
    return whole.tokens + int(_count(machine, [whole.head, whole.tail or ""]).sum())


def token_count(spark: SparkSession, text: Column, tokenizer_json: str) -> Column:
    """The number of tokens of a text column under a byte-level BPE tokenizer file's text.

    NULL and '' have none.  No begin, end or padding tokens are added, and
    nothing is cut off.
    """
    shipped = spark.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = transducer(shipped.value)
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series(np.concatenate([
                np.zeros(0, np.int64), *(count_tokens(machine, texts[a:b]) for a, b in slices(texts))
            ]))

    return count(F.coalesce(text, F.lit("")))
