"""Take the main text out of web pages with a linear-chain conditional random field.

A page is a chain of leaf blocks, each of which is main text or not.  What
speaks for either is a block's ancestors, hints in their class names and the
shape of its text; neighbours tend to agree.  The weights are learned from
labelled pages by maximum likelihood and the best labelling of a page is
found by the Viterbi algorithm.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostguard.llm.labelled_pages import labelled_page
from frostguard.llm.page_blocks import Block, page_blocks

#: Labelled pages to learn from.
PAGES = 400


@dataclass
class BlockChain:
    """Weight of each feature for main text, and of each step from one label to the next."""

    weights: dict[str, float]
    steps: list[list[float]]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks."""
        if not blocks:
            return []
        (stay_out, enter), (leave, stay_in) = self.steps
        own = [sum(self.weights.get(f, 0.0) for f in b.features) for b in blocks]
        out, main, back = 0.0, own[0], []
        for here in own[1:]:
            back.append((main + leave > out + stay_out, main + stay_in >= out + enter))
            out, main = max(out + stay_out, main + leave), max(out + enter, main + stay_in) + here
        labels = [main > out]
        for came_from_main in reversed(back):
            labels.append(came_from_main[labels[-1]])
        return labels[::-1]

    def main_text(self, html: str) -> str:
        """The page's main blocks in order, joined by one space; '' if there is none."""
        blocks = page_blocks(html)
        return " ".join(b.text for b, keep in zip(blocks, self.decode(blocks), strict=True) if keep)


def _label(blocks: list[Block], main: str) -> list[int]:
    """Main text holds the article's blocks in order: walk along it."""
    labels, at = [], 0
    for block in blocks:
        hit = main.startswith(block.text, at)
        labels.append(int(hit))
        at += (len(block.text) + 1) * hit
    return labels


def fit_block_chain(pages: list[tuple[str, str]], rounds: int = 120) -> BlockChain:
    """Learn from pages and their main texts by gradient ascent on the log likelihood."""
    chains = [(b, _label(b, main)) for html, main in pages if (b := page_blocks(html))]
    names = sorted({f for blocks, _ in chains for b in blocks for f in b.features})
    number = {f: i for i, f in enumerate(names)}
    n, longest = len(chains), max(len(b) for b, _ in chains)
    x = np.zeros((longest, n, len(names)), np.float32)
    y, there = np.zeros((longest, n), int), np.zeros((longest, n), bool)
    for j, (blocks, labels) in enumerate(chains):
        there[:len(blocks), j] = True
        y[:len(blocks), j] = labels
        for t, block in enumerate(blocks):
            x[t, j, [number[f] for f in block.features]] = 1
    w, steps = np.zeros(len(names)), np.zeros((2, 2))
    speed_w, speed_s = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    both = there[1:]
    seen = np.array([[((y[:-1] == a) & (y[1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(rounds):
        own = np.stack([np.zeros((longest, n)), x @ w], 2)
        ahead, behind = np.zeros((longest, n, 2)), np.zeros((longest, n, 2))
        ahead[0] = own[0]
        for t in range(1, longest):
            ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, :, None] + steps, 1) + own[t]
            ahead[t][~there[t]] = ahead[t - 1][~there[t]]
        for t in range(longest - 2, -1, -1):
            behind[t] = np.logaddexp.reduce(steps + (own[t + 1] + behind[t + 1])[:, None, :], 2)
            behind[t][~there[t + 1]] = 0
        whole = np.logaddexp.reduce(ahead[-1], 1)
        likely = np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole)
        slope_w = np.einsum("tnf,tn->f", x, (y - likely) * there) / n - 1e-4 * w
        pair = np.exp(
            ahead[:-1, :, :, None] + steps + (own[1:] + behind[1:])[:, :, None, :] - whole[:, None, None]
        )
        slope_s = (seen - pair[both].sum(0)) / n - 1e-4 * steps
        speed_w += slope_w ** 2
        speed_s += slope_s ** 2
        w += 0.5 * slope_w / np.sqrt(speed_w)
        steps += 0.5 * slope_s / np.sqrt(speed_s)
    return BlockChain(dict(zip(names, w.tolist(), strict=True)), steps.tolist())


@functools.cache
def default_chain() -> BlockChain:
    """The chain learned from the library's labelled pages."""
    return fit_block_chain([labelled_page(seed) for seed in range(PAGES)])


def extract_main_text(pages: DataFrame, chain: BlockChain | None = None) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    The whole page is read.  White space inside a block becomes one space and
    blocks are joined by one; character references are decoded.  A NULL or
    empty page, or one without main text, gives ''.  Other columns are
    ignored.
    """
    shipped = pages.sparkSession.sparkContext.broadcast(chain or default_chain())

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(shipped.value.main_text).astype(object)

    texts = pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
