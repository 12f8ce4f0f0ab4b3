"""Score whole texts for toxicity with a small recurrent network, written in numpy.

Each word enters with a learned vector of its own and one made of its character
n-grams, and with how strongly both speak for toxic documents.  A
bidirectional gated recurrent layer reads all overlapping windows of words,
attention pools its states, and the highest window decides the document.
Training repeats that choice: the window that scores highest stands for its
document.  The vectors are trained with the network.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostguard.llm.labelled_sample import held_out, stratified
from frostguard.llm.pretokens import split_batch
from frostguard.llm.text_batches import text_slices

#: Words in a window, and from one window to the next.
WINDOW, STRIDE = 32, 16
HIDDEN = 6
#: Length of the character n-grams, and of the learned vectors of words and n-grams.
GRAM, VECTOR = 5, 3
INPUTS = 2 + 2 * VECTOR
#: Labelled documents to learn from: toxic and clean.
SAMPLE = {1: 700, 0: 1100}
#: Longest text, in characters, that may be in the sample; with the above this bounds its size.
LONGEST = 40_000
FOLDS = 3
#: Every so manieth document of the sample sets the scale of the scores instead of training the network.
CALIBRATE = 5
#: Score from which a document counts as toxic.
THRESHOLD = 0.3
MAX_WORDS = 200_000
#: Windows that the network reads at once.
BATCH = 4096
_LETTERS = re.compile(r"[^\W\d_]")


def _words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct lower-case words of some texts, all words by number, and how many each text has."""
    cut = split_batch([t.lower() for t in texts])
    is_word = np.fromiter((bool(_LETTERS.search(w)) for w in cut.words), bool, len(cut.words))
    keep = is_word[cut.numbers]
    reach = np.concatenate([[0], np.cumsum(keep)])[cut.bounds]
    return [w.strip() if k else "" for w, k in zip(cut.words, is_word, strict=True)], cut.numbers[keep], np.diff(reach)


def _grams(word: str) -> list[str]:
    framed = f"^{word}$"
    return [framed[i:i + GRAM] for i in range(max(1, len(framed) - GRAM + 1))]


@dataclass
class Evidence:
    """How strongly words and character n-grams speak for or against toxic documents (log odds; 0 if never seen)."""

    words: dict[str, float]
    grams: dict[str, float]

    @staticmethod
    def learn(hits: list[Counter], misses: list[Counter], toxic: int, clean: int, less: tuple = ()) -> Evidence:
        """From the number of toxic and clean documents that hold each word and n-gram.

        ``less`` has the same counts of documents to leave out.  What was seen
        in a single toxic document says nothing.
        """
        prior, tables = toxic / max(1, toxic + clean), []
        for i in range(2):
            table = {}
            for key, n in hits[i].items():
                hit, miss = n, misses[i].get(key, 0)
                if less:
                    hit, miss = hit - less[0][i].get(key, 0), miss - less[1][i].get(key, 0)
                if hit > 1:
                    table[key] = math.log((hit + 2 * prior) / (miss + 2 * (1 - prior)) * (1 - prior) / prior)
            tables.append(table)
        return Evidence(*tables)

    def inputs(self, words: list[str]) -> np.ndarray:
        """Two inputs for each word: its own and the highest of its n-grams."""
        own, parts = self.words, self.grams
        rows = [(own.get(w, 0.0), max(parts.get(g, 0.0) for g in _grams(w))) for w in words]
        return np.array(rows, np.float32).reshape(-1, 2)


def _sum_rows(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """``size`` rows, each the sum of the values whose place in ``at`` is its number."""
    return np.stack([np.bincount(at, v, size) for v in values.T], 1).astype(np.float32)


@dataclass
class Vectors:
    """Learned vectors of words and of character n-grams; row 0 is for all that wasn't seen in training."""

    words: dict[str, int]
    grams: dict[str, int]
    tables: dict[str, np.ndarray]

    @staticmethod
    def of(counts: list[Counter]) -> Vectors:
        """A zero vector for every word and n-gram that several documents hold."""
        names = [{key: i + 1 for i, key in enumerate(sorted(k for k, n in c.items() if n > 1))} for c in counts]
        tables = {kind: np.zeros((len(known) + 1, VECTOR), np.float32) for kind, known in zip(("words", "grams"), names, strict=True)}
        return Vectors(*names, tables)

    def places(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Row of each word, rows of all their n-grams, where each word's begin, and how many it has."""
        parts = [[self.grams.get(g, 0) for g in _grams(w)] for w in words]
        many = np.fromiter(map(len, parts), np.int64, len(parts))
        own = np.fromiter((self.words.get(w, 0) for w in words), np.int64, len(words))
        return own, np.fromiter((i for p in parts for i in p), np.int64, int(many.sum())), np.cumsum(many) - many, many

    def read(self, places: tuple[np.ndarray, ...]) -> np.ndarray:
        """Each word's own vector beside the mean of its n-grams' vectors."""
        own, parts, begin, many = places
        if not len(own):
            return np.zeros((0, 2 * VECTOR), np.float32)
        return np.concatenate([self.tables["words"][own], np.add.reduceat(self.tables["grams"][parts], begin) / many[:, None]], 1).astype(np.float32)

    def slopes(self, places: tuple[np.ndarray, ...], slope: np.ndarray) -> dict[str, np.ndarray]:
        """The loss's slope at the tables, given that at the vectors read from them."""
        own, parts, _, many = places
        each = np.repeat(slope[:, VECTOR:] / many[:, None], many, axis=0)
        out = {
            "words": _sum_rows(own, slope[:, :VECTOR], len(self.tables["words"])),
            "grams": _sum_rows(parts, each, len(self.tables["grams"])),
        }
        for table in out.values():
            table[0] = 0
        return out


def _document_counts(docs: list[set[str]]) -> list[Counter]:
    """The number of documents that hold each word and each n-gram."""
    counts = [Counter(), Counter()]
    for distinct in docs:
        counts[0].update(distinct)
        counts[1].update({g for w in distinct for g in _grams(w)})
    return counts


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over documents whose words follow each other.

    Returns the number of the word at each place (place, window), one past the
    last word where there is none, which places are filled, and the document
    of each window.  Every document has a window, if an empty one.
    """
    many = 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
    owner = np.repeat(np.arange(len(lengths)), many)
    order = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    within = order * STRIDE + np.arange(WINDOW)[:, None]
    filled = within < lengths[owner]
    return np.where(filled, within + (np.cumsum(lengths) - lengths)[owner], lengths.sum()), filled, owner


def _with_gap(rows: np.ndarray) -> np.ndarray:
    """The rows and one of zeros, for places without a word."""
    return np.concatenate([rows, np.zeros((1, *rows.shape[1:]), rows.dtype)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedNetwork:
    """Bidirectional gated recurrent layer, attention pooling and one output."""

    def __init__(self, inputs: int = INPUTS, hidden: int = HIDDEN, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        draw = lambda *shape: (rng.standard_normal(shape) * 0.4).astype(np.float32)
        self.p = {"attend": draw(2 * hidden), "out": draw(2 * hidden), "bias": np.zeros(1, np.float32)}
        for way in ("forth", "back"):
            self.p |= {
                f"{way}_in": draw(inputs, 3 * hidden),
                f"{way}_state": draw(hidden, 3 * hidden),
                f"{way}_bias": np.zeros(3 * hidden, np.float32),
            }

    def _read(self, x: np.ndarray, way: str, states: np.ndarray, trace: list | None) -> None:
        """Fill ``states`` (place, unit, window) in one direction; units come first so that gates are whole blocks."""
        h, p = self.hidden, self.p
        state, among = np.zeros((h, x.shape[1]), np.float32), p[f"{way}_state"].T
        own = np.matmul(p[f"{way}_in"].T, x.transpose(0, 2, 1)) + p[f"{way}_bias"][:, None]
        for t in range(len(x)) if way == "forth" else reversed(range(len(x))):
            a, u = own[t], among @ state
            gates = _sigmoid(a[:2 * h] + u[:2 * h])
            keep, reset = gates[:h], gates[h:]
            new = np.tanh(a[2 * h:] + reset * u[2 * h:])
            if trace is not None:
                trace.append((t, state, keep, reset, new, u[2 * h:]))
            state = new + keep * (state - new)
            states[t] = state

    def forward(self, x: np.ndarray, filled: np.ndarray, traces: dict | None = None) -> np.ndarray:
        """A logit for each window; ``x`` has place, window and input."""
        h = self.hidden
        states = np.empty((len(x), 2 * h, x.shape[1]), np.result_type(x, self.p["out"]))
        for k, way in enumerate(("forth", "back")):
            self._read(x, way, states[:, k * h:(k + 1) * h], None if traces is None else traces.setdefault(way, []))
        score = np.where(filled, self.p["attend"] @ states, np.float32(-1e9))
        weight = np.exp(score - score.max(0))
        weight /= weight.sum(0)
        pooled = (weight[:, None] * states).sum(0)
        if traces is not None:
            traces["pool"] = (states, weight, pooled)
        return self.p["out"] @ pooled + self.p["bias"][0]

    def gradient(self, x: np.ndarray, filled: np.ndarray, wrong: np.ndarray, traces: dict) -> dict[str, np.ndarray]:
        """Gradients of the parameters, and of the inputs as 'x', given the loss's slope at each window's logit."""
        h, p, g = self.hidden, self.p, {"x": np.zeros_like(x)}
        states, weight, pooled = traces["pool"]
        g["bias"], g["out"] = wrong.sum(keepdims=True), pooled @ wrong
        d_pooled = p["out"][:, None] * wrong
        d_weight = (states * d_pooled).sum(1)
        d_score = np.where(filled, weight * (d_weight - (weight * d_weight).sum(0)), 0)
        g["attend"] = np.einsum("tb,thb->h", d_score, states)
        d_states = weight[:, None] * d_pooled + d_score[:, None] * p["attend"][:, None]
        for k, way in enumerate(("forth", "back")):
            into, among = np.zeros_like(p[f"{way}_in"]), np.zeros_like(p[f"{way}_state"])
            bias, carried = np.zeros_like(p[f"{way}_bias"]), np.float32(0)
            for t, before, keep, reset, new, u in reversed(traces[way]):
                d = d_states[t, k * h:(k + 1) * h] + carried
                d_new = d * (1 - keep) * (1 - new ** 2)
                d_keep = d * (before - new) * keep * (1 - keep)
                d_reset = d_new * u * reset * (1 - reset)
                d_a = np.concatenate([d_keep, d_reset, d_new])
                d_u = np.concatenate([d_keep, d_reset, d_new * reset])
                into += (d_a @ x[t]).T
                g["x"][t] += d_a.T @ p[f"{way}_in"].T
                among += before @ d_u.T
                bias += d_a.sum(1)
                carried = d * keep + p[f"{way}_state"] @ d_u
            g |= {f"{way}_in": into, f"{way}_state": among, f"{way}_bias": bias}
        return g


def _highest(logits: np.ndarray, owner: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest logit of each document and the window that has it."""
    order = np.lexsort((logits, owner))
    last = np.searchsorted(owner[order], np.arange(docs), "right") - 1
    return logits[order[last]], order[last]


@dataclass
class ToxicityModel:
    """What to read from words, the network, and the line from its logits to log odds."""

    evidence: Evidence
    vectors: Vectors
    network: GatedNetwork
    slope: float = 1.0
    shift: float = 0.0
    #: Row of the inputs of each word seen so far, -1 for what isn't a word.
    known: dict[str, int] = field(default_factory=dict)
    inputs: np.ndarray = field(default_factory=lambda: np.zeros((0, INPUTS), np.float32))

    def _rows(self, words: list[str]) -> np.ndarray:
        if len(self.known) > MAX_WORDS:
            self.known, self.inputs = {}, self.inputs[:0]
        new = [w for w in words if w not in self.known]
        real = [w for w in new if _LETTERS.search(w)]
        self.known.update(dict.fromkeys(new, -1))
        self.known.update(zip(real, itertools.count(len(self.inputs))))
        bare = [w.strip() for w in real]
        read = np.concatenate([self.evidence.inputs(bare), self.vectors.read(self.vectors.places(bare))], 1)
        self.inputs = np.concatenate([self.inputs, read])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def logits(self, texts: list[str]) -> np.ndarray:
        cut = split_batch([t.lower() for t in texts])
        rows = self._rows(cut.words)[cut.numbers]
        lengths = np.diff(np.concatenate([[0], np.cumsum(rows >= 0)])[cut.bounds])
        at, filled, owner = windows(lengths)
        inputs = _with_gap(self.inputs[rows[rows >= 0]])
        logit = np.concatenate([
            self.network.forward(inputs[at[:, lo:lo + BATCH]], filled[:, lo:lo + BATCH]) for lo in range(0, len(owner), BATCH)
        ])
        return _highest(logit, owner, len(texts))[0]

    def scores(self, texts: list[str]) -> np.ndarray:
        """From 0 to 1: how likely each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(texts).astype(float) + self.shift, -30, 30)))


def fit_toxicity_model(texts: list[str], toxic: list[int], share: float | None = None, epochs: int = 8) -> ToxicityModel:
    """Fit on labelled texts; ``share`` is the share of toxic documents where the model will be used.

    Inputs for training come from documents of other folds only, as those of
    unseen documents will.
    """
    y = np.array(toxic, np.float32)
    words, numbers, lengths = _words(texts)
    docs = [{words[i] for i in part.tolist()} for part in np.split(numbers, np.cumsum(lengths)[:-1])] if texts else []
    fold = np.random.default_rng(5).permutation(len(docs)) % FOLDS
    parts = {
        (f, k): _document_counts([d for d, i, t in zip(docs, fold, toxic, strict=True) if i == f and t == k])
        for f in range(FOLDS) for k in (0, 1)
    }
    add = lambda counts: [sum((c[i] for c in counts), Counter()) for i in range(2)]
    misses, hits = (add([parts[f, k] for f in range(FOLDS)]) for k in (0, 1))
    evidence = Evidence.learn(hits, misses, int(y.sum()), int(len(y) - y.sum()))
    vectors, network = Vectors.of(add([hits, misses])), GatedNetwork()
    if not 0 < y.sum() < len(y):
        # One class only, or nothing: the share of toxic rows is all there is to say.
        known = float(y.mean()) if len(y) else 0.0
        return ToxicityModel(evidence, vectors, network, 0.0, 10.0 if known else -10.0)
    folds = [
        Evidence.learn(
            hits, misses, int(y[fold != f].sum()), int((1 - y[fold != f]).sum()), (parts[f, 1], parts[f, 0])
        )
        for f in range(FOLDS)
    ]
    fixed = _with_gap(np.stack([f.inputs(words) for f in folds])[np.repeat(fold, lengths), numbers])
    word, places = np.append(numbers, len(words)), vectors.places(words)
    at, filled, owner = windows(lengths)

    def read(chosen: np.ndarray, learned: np.ndarray) -> np.ndarray:
        return np.concatenate([fixed[at[:, chosen]], learned[word[at[:, chosen]]]], 2)

    def highest() -> tuple[np.ndarray, np.ndarray]:
        every, now = np.arange(len(owner)), _with_gap(vectors.read(places))
        logits = [network.forward(read(c, now), filled[:, c]) for c in np.split(every, range(BATCH, len(every), BATCH))]
        return _highest(np.concatenate(logits), owner, len(docs))

    weigh = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32)
    rng, step = np.random.default_rng(9), 0
    scaling = np.zeros(len(docs), bool)
    for k in (0, 1):
        scaling[np.flatnonzero(y == k)[CALIBRATE - 1::CALIBRATE]] = True
    learning = np.flatnonzero(~scaling)
    learned = network.p | vectors.tables
    mean, spread = ({k: np.zeros_like(v) for k, v in learned.items()} for _ in range(2))
    for _ in range(epochs):
        top = highest()[1]
        for batch in np.array_split(rng.permutation(np.tile(learning, 1 + 1500 // len(learning))), 20):
            chosen, traces = top[batch], {}
            x = read(chosen, _with_gap(vectors.read(places)))
            logit = network.forward(x, filled[:, chosen], traces)
            wrong = (_sigmoid(logit) - y[batch]) * weigh[batch] / len(batch)
            slopes = network.gradient(x, filled[:, chosen], wrong.astype(np.float32), traces)
            at_words = _sum_rows(word[at[:, chosen]].ravel(), slopes.pop("x")[:, :, 2:].reshape(-1, 2 * VECTOR), len(words) + 1)
            slopes |= vectors.slopes(places, at_words[:-1])
            step += 1
            for k, g in slopes.items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                learned[k] -= 0.02 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-6)
    apart = scaling if 0 < y[scaling].sum() < scaling.sum() else ~scaling
    slope, shift = _calibrate(highest()[0][apart].astype(float), y[apart], float(y.mean()) if share is None else share)
    return ToxicityModel(evidence, vectors, network, slope, shift)


def _calibrate(logit: np.ndarray, y: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and shift that turn logits into log odds, for the given share of toxic documents."""
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    design, fit = np.stack([logit, np.ones_like(logit)], 1), np.array([1.0, 0.0])
    prior = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        slope = design.T @ (weight * (p - y)) + 0.5 * (fit - prior)
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.5 * np.eye(2)
        fit -= np.linalg.solve(curve, slope)
    return float(fit[0]), float(fit[1])


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample (``SAMPLE``, ``LONGEST``) of the labelled documents that are not held out.

    A document with several labels counts as toxic if one says so; rows
    without a label or an id are left out.
    """
    marked = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    # The sample's size is bounded, so it may be sent to every task that reads documents.
    chosen = F.broadcast(stratified(marked, "toxic", SAMPLE, counts))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= LONGEST)
    rows = texts.join(chosen, "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit_toxicity_model([r["text"] for r in rows], [r["toxic"] for r in rows], share)


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """The score of a text column, from 0 to 1; all windows of the whole text are scored."""
    shipped = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([np.zeros(0), *(shipped.value.scores(texts) for _, _, texts in text_slices(batch))]))

    return score(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text): doc_id, held_out, score and predicted.

    Nothing but the text is read.  NULL and empty texts are scored as a
    window without words.  Repeated rows are scored alike, each on its own.
    Other columns are ignored.
    """
    scored = docs.select("doc_id", toxicity(docs.sparkSession, F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
