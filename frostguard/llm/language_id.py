"""Tell the language of whole texts with a string kernel.

Two texts are as alike as the letter n-grams that both hold, over all lengths
up to four (the blended spectrum), counted once each and scaled by how many
either has.  Texts are described by their likeness to a few hundred landmark
texts (the Nystroem approximation), and a ridge regression for each language
against the rest reads its score from there.  Likeness to the landmarks and
the regression are both linear in the n-grams present, so a batch of texts is
scored by one matrix product.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostguard.llm.labelled_sample import held_out, stratified
from frostguard.llm.text_batches import SLICE_CHARS, SLICE_TEXTS, slices, text_slices

UNDETERMINED = "und"
#: Longest n-gram, and buckets that the n-grams of one length are hashed into.
ORDERS, BUCKETS = 4, 1 << 12
#: Documents to learn from, landmarks among them, and the ridge.
SAMPLE, LANDMARKS, RIDGE = 2400, 300, 1e-2
#: Longest text, in characters, that may be in the sample, which bounds its size.
LONGEST = 40_000
#: Characters hashed at once, and texts whose n-grams are held as numbers at once, which takes much more room.
SLICE, ROWS = 1 << 17, 256
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


@functools.cache
def _letters() -> np.ndarray:
    """Every code point's lower-case letter, or a space for anything but letters."""
    table = np.full(0x110000, 32, np.uint32)
    for cp in range(0x110000):
        sign = chr(cp)
        if sign.isalpha():
            table[cp] = ord(sign.lower()[0])
    return table


def presence(texts: list[str]) -> np.ndarray:
    """Which hashed n-grams each text holds, one row per text; texts without letters have none."""
    gap = " " * ORDERS
    codes = _letters()[np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)]
    lengths = np.fromiter((len(t) + ORDERS for t in texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    out = np.zeros(len(texts) * ORDERS * BUCKETS, bool)
    for a in range(0, len(codes), SLICE):
        row = owner[a:a + SLICE].astype(np.int64) * (ORDERS * BUCKETS)
        mixed = np.zeros(len(row), np.uint32)
        for n in range(ORDERS):
            ahead = codes[a + n:a + n + SLICE]
            mixed[:len(ahead)] += ahead * _FACTORS[n]
            shown = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            out[row + (shown >> np.uint32(20)) + n * BUCKETS] = True
    out = out.reshape(len(texts), -1)
    lettered = np.add.reduceat(codes != 32, np.cumsum(lengths) - lengths) > 0
    out[~lettered] = False
    return out


@dataclass
class LanguageModel:
    """Language names and, per language, the weight of every n-gram and an offset."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1; 'und' and 0 for texts without letters."""
        held = presence(texts)
        sizes = held.sum(1)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        sums = np.concatenate([held[i:i + ROWS].astype(np.float32) @ self.weights for i in range(0, len(held), ROWS)])
        raw = sums / np.sqrt(np.maximum(sizes, 1))[:, None] + self.offsets
        best = raw.argmax(1)
        score = np.clip((raw[np.arange(len(texts)), best] + 1) / 2, 0, 1)
        names = [self.languages[i] if n else UNDETERMINED for i, n in zip(best, sizes, strict=True)]
        return names, np.where(sizes > 0, score, 0.0)


def fit_language_model(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit on labelled texts; each also lends a short excerpt, so that short texts are known too."""
    nothing = LanguageModel([], np.zeros((ORDERS * BUCKETS, 0), np.float32), np.zeros(0))
    if not texts:
        return nothing
    rng = np.random.default_rng(7)
    shorts = []
    for text in texts:
        words = text.split()
        at = int(rng.integers(0, max(1, len(words) - 12)))
        shorts.append(" ".join(words[at:at + int(rng.integers(2, 12))]))
    held = np.concatenate([presence(part[a:b]) for part in (texts, shorts) for a, b in slices(part)])
    names = np.array([*languages, *languages])
    some = held.any(1)
    held, names = held[some], names[some]
    known = sorted(set(names.tolist()))
    if not known:
        return nothing
    scaled = lambda rows: rows / np.sqrt(rows.sum(1, dtype=np.float32))[:, None]
    marks = scaled(held[rng.permutation(len(held))[:LANDMARKS]])
    target = np.where(names[:, None] == np.array(known), 1.0, -1.0)
    likeness = np.concatenate([scaled(held[i:i + ROWS]) @ marks.T for i in range(0, len(held), ROWS)]).astype(np.float64)
    among = (marks @ marks.T).astype(np.float64)
    centre, offset = likeness.mean(0), target.mean(0)
    part = likeness - centre
    left = part.T @ part + RIDGE * len(held) * among / 100 + 1e-6 * np.eye(len(marks))
    solved = np.linalg.solve(left, part.T @ (target - offset))
    return LanguageModel(known, (marks.T @ solved).astype(np.float32), offset - centre @ solved)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Fit on at most about ``SAMPLE`` documents that are not held out, as many of each language."""
    rows = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & (F.length("text") <= LONGEST))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    sizes = dict.fromkeys(counts, max(1, SAMPLE // max(1, len(counts))))
    sample = stratified(rows, "lang", sizes, counts).select("doc_id", "text", "lang").collect()
    sample.sort(key=lambda r: (r["doc_id"], r["lang"], r["text"]))
    return fit_language_model([r["text"] for r in sample], [r["lang"] for r in sample])


def language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """The language of a text column, as a struct of lang_pred and score, read from the whole text."""
    shipped = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], [np.zeros(0)]
            for _, _, texts in text_slices(batch, SLICE_CHARS, SLICE_TEXTS):
                found, score = shipped.value.predict(texts)
                names += found
                scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return predict(F.coalesce(text, F.lit("")))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every row of ``docs`` (doc_id, text): doc_id, held_out, lang_pred and score.

    Nothing but the text is read.  A text that is NULL or has no letter is
    'und' with score 0, and so is every text if there was nothing to learn
    from.  Repeated rows are judged alike, each on its own.  Other columns are
    ignored.
    """
    scored = docs.select("doc_id", language(docs.sparkSession, F.col("text"), model).alias("found"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.lang_pred", "found.score")
