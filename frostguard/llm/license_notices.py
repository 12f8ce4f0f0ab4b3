"""License notices in texts: fixed phrases, and blocks that hold most words of a known notice.

The second search is an exact set-similarity join of text blocks with a small
table of notices.  The notices' words are put in one order, rarest in the
whole corpus first.  A block that holds the asked share of a notice must then
hold one of the notice's first few words (prefix filter), have words enough
(length filter), and have enough left from the first shared word on
(positional filter).  Only blocks and notices that pass all three are compared
word by word, so the filters never lose a match.

The notices travel in the plan, whose size their number bounds; texts are
never shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostguard.llm.words import split_words

#: What stands between words: every ASCII sign but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license, and the license's label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label and wording of notices that well-known licenses ask to be kept with a work.
NOTICES = (
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, without warranties or conditions of any kind"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
)


def _words_of(text: str) -> list[str]:
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def rarest_first(docs: DataFrame, words: Sequence[str]) -> list[str]:
    """Some words in ascending order of how often all texts hold them, ties by the word itself."""
    held = F.filter(split_words(F.col("text"), SEPARATORS), lambda w: w.isin(*words))
    counts = {r["word"]: r["n"] for r in docs.select(F.explode(held).alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def _notice_table(notices: Sequence[tuple[str, str]], order: Mapping[str, int], share: float) -> tuple[Column, set[str]]:
    """The notices as an array of (label, words as places in the order, words needed, prefix), and all prefix words."""
    rows, prefixes = [], set()
    for label, text in notices:
        words = sorted(set(_words_of(text)), key=order.__getitem__)
        needed = math.ceil(share * len(words) - 1e-9)
        prefix = words[:len(words) - needed + 1]
        prefixes.update(prefix)
        places = lambda some: F.array(*[F.lit(order[w]) for w in some])
        rows.append(F.struct(
            F.lit(label).alias("label"), places(words).alias("words"), F.lit(needed).alias("needed"), places(prefix).alias("prefix")
        ))
    return F.array(*rows), prefixes


def license_notices(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    share: float = 0.9,
) -> DataFrame:
    """The license phrases and notices in every text.

    Returns one row per row of ``docs``, repeated ones too: doc_id, n_words,
    ``places`` (label and first word of every phrase found, words counted
    from 0) and ``blocks`` (label, first word and share of a notice's distinct
    words, for every block that holds at least ``share`` of them).  Blocks are
    twice as long as the longest notice and begin every such length, so that
    each notice that stands in one piece lies in a block.  Case of A-Z and the
    signs between words don't matter.  A NULL or empty text has no words and
    empty arrays.
    """
    vocabulary = sorted({w for _, text in notices for w in _words_of(text)})
    ranked = rarest_first(docs, vocabulary)
    order = {w: i + 1 for i, w in enumerate(ranked)}
    table, prefixes = _notice_table(notices, order, share)
    step = max(len(_words_of(text)) for _, text in notices)
    named = [(phrase.split(" "), label) for phrase, label in phrases.items()]

    texts = docs.select("doc_id", F.array_remove(split_words(F.col("text"), SEPARATORS), "").alias("words"))
    # Where any phrase or notice can begin to match: few words of most texts.
    telling = sorted(prefixes | {words[0] for words, _ in named})
    marks = F.filter(F.transform("words", lambda w, i: F.when(w.isin(*telling), i)), lambda i: i.isNotNull())
    marked = texts.withColumn("marks", marks)

    def stands(words: list[str], label: str) -> Column:
        wanted = F.array(*[F.lit(w) for w in words])
        here = F.filter("marks", lambda i: F.slice("words", i + 1, len(words)) == wanted)
        return F.transform(here, lambda i: F.struct(F.lit(label).alias("label"), i.alias("at")))

    def block(begin: Column) -> Column:
        known = F.filter(F.slice("words", begin + 1, 2 * step), lambda w: w.isin(*ranked))
        places = F.transform(F.array_distinct(known), lambda w: F.array_position(F.lit(ranked), w).cast("int"))
        return F.struct(begin.alias("at"), F.array_sort(places).alias("held"))

    grid = F.transform("marks", lambda i: F.floor(i / step).cast("int"))
    begins = F.array_distinct(F.concat(grid, F.transform(grid, lambda b: F.greatest(b - 1, F.lit(0)))))
    cut = marked.withColumn("candidates", F.transform(begins, lambda b: block(b * step)))

    def compare(b: Column) -> Column:
        def fits(t: Column) -> Column:
            size = F.size(b["held"])
            first = F.array_intersect(b["held"], t["prefix"])[0]
            return (
                (size >= t["needed"])
                & F.arrays_overlap(b["held"], t["prefix"])
                & (size - F.array_position(b["held"], first) + 1 >= t["needed"])
                & (F.size(F.array_intersect(b["held"], t["words"])) >= t["needed"])
            )

        return F.transform(F.filter(table, fits), lambda t: F.struct(
            t["label"].alias("label"), b["at"].alias("at"),
            (F.size(F.array_intersect(b["held"], t["words"])) / F.size(t["words"])).alias("share"),
        ))

    return cut.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.concat(*[stands(words, label) for words, label in named]).alias("places"),
        F.flatten(F.transform("candidates", compare)).alias("blocks"),
    )
