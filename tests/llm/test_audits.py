import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from frostguard.llm import license_notices as notices
from frostguard.llm.centroid_clusters import cluster_vectors, nearest_centroids
from frostguard.llm.source_divergence import source_divergence, term_share


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def made_up_texts():
    """Made-up prose around whole, shortened, reworded and scattered notices."""
    draw = random.Random(7)
    filler = "the of a work under software license apache mit by cc free is any and public terms é Über 4 0 sky river".split()
    prose = lambda n: " ".join(draw.choices(filler, k=n))
    texts = ["The MIT License, the mit-license; CC BY 4.0", "mit licenses", "GNU General\nPublic License" * 2, "apache license " * 3]
    for _, notice in notices.NOTICES:
        words = notice.split(" ")
        shorter = [w for w in words if draw.random() > 0.08]
        texts += [f"{prose(draw.randrange(90))} {n} {prose(40)}" for n in (notice.upper(), " ".join(shorter), " ".join(words[::2]))]
        texts.append(" ".join(w + " " + prose(30) for w in words))
    return texts


def test_license_notices_match_comparing_every_block(spark, odd_docs, no_docs):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    step = max(len(license_words(t)) for _, t in notices.NOTICES)
    labels_found = 0
    for row in notices.license_notices(docs).collect():
        words = license_words(texts[row["doc_id"]])
        assert row["n_words"] == len(words)
        places = sorted(
            (label, i) for phrase, label in notices.PHRASES.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()
        )
        assert sorted(map(tuple, row["places"])) == places
        want = []
        for at in range(0, len(words), step):
            held = set(words[at:at + 2 * step])
            for label, notice in notices.NOTICES:
                asked = set(license_words(notice))
                if len(held & asked) >= math.ceil(0.9 * len(asked) - 1e-9):
                    want.append((label, at, len(held & asked) / len(asked)))
        assert sorted(map(tuple, row["blocks"])) == sorted(want)
        labels_found += bool(want)
    assert labels_found > len(notices.NOTICES)
    odd = {r["doc_id"]: r for r in notices.license_notices(odd_docs).collect()}
    assert odd[0]["n_words"] == odd[1]["n_words"] == 0 and odd[10]["n_words"] == 30000 and odd[0]["places"] == []
    assert notices.license_notices(no_docs).count() == 0


def test_nearest_centroid_matches_measuring_all():
    rng = np.random.default_rng(3)
    for spread in (3, 300, 2**24):
        x, c = (rng.integers(-spread, spread, (n, 8)) for n in (700, 23))
        c[5], x[:40] = c[2], c[rng.integers(0, 23, 40)]
        apart = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        number, distance = nearest_centroids(x, c)
        assert (number == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-9, 9, 4).tolist()) for i in range(300)] + [(7, [1, 2, 3, 4]), (7, [1, 2, 3, 4])]
    odd = [(900, [1, 2, 3]), (901, []), (902, [1, 2, 3, 2**40])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").withColumn("cluster", F.lit("x"))
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = np.array([v for _, v in order[:12]])
    x = np.array([v for _, v in rows])
    nearest = lambda: ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
    for _ in range(3):
        found = nearest().argmin(axis=1)
        for c in set(found.tolist()):
            own = x[found == c]
            centroids[c] = own.sum(axis=0) // len(own)
    found, distance = nearest().argmin(axis=1), nearest().min(axis=1)
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    want = sorted(
        (i, c, d, distance[found == c].sum(), distance.sum(), digest(c)) for (i, _), c, d in zip(rows, found, distance, strict=True)
    )
    assert sorted(map(tuple, cluster_vectors(vectors, 4, 12, 3).collect())) == want
    assert cluster_vectors(vectors.limit(0), 4).count() == 0
    assert cluster_vectors(vectors.where("vec_id < 3"), 4).count() == 3


def plain_divergence(rows, min_docs, top):
    """The comparison straight from its definition, term by term."""
    used, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        used[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        sources = {s: shares(c) for (own, s), c in used.items() if own == lang}
        whole = shares(sum((c for (own, _), c in used.items() if own == lang), Counter()))
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for s, p in sources.items():
            pair = [(o, sum(gap(p[t], q[t]) for t in kept)) for o, q in sources.items() if o != s]
            term = [(t, gap(p[t], whole[t])) for t in kept if used[lang, s][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pair, None), ("term", term, top)):
                ranked = sorted(found, key=lambda r: (-r[1], r[0].encode()))[:most]
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)]
    return sorted(out)


def test_source_divergence_matches_its_definition(spark, odd_docs, no_docs):
    draw = random.Random(2)
    words = [f"{a}{b}" for a in "abcÀéß中" for b in "XYZxyz"]
    rows = [
        (draw.choice(["en", "de", None]), draw.choice(["web", "web", "news", "", None, "b"]),
         " 1,".join(draw.choices(words, weights=range(1, len(words) + 1), k=draw.randrange(12))))
        for _ in range(240)
    ] + [("fr", "web", "bonjour"), ("fr", "news", None), ("en", "silent", ""), ("it", "a", "ciao"), ("it", "b", "")] * 2
    rows += [("es", "web", f"w{chr(97 + i)}") for i in range(8)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    found = sorted(map(tuple, source_divergence(spark, docs, 4, 3).collect()))
    assert found == plain_divergence(rows, 4, 3)
    assert source_divergence(spark, odd_docs).count() == 0
    assert source_divergence(spark, no_docs).count() == 0


def test_source_divergence_reads_every_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text_of(number):
        read.add(1)
        return f"word other {'even' if number % 2 else 'odd'}"

    docs = spark.range(40).select(
        F.when(F.col("id") < 20, "en").otherwise("de").alias("lang"),
        F.concat(F.lit("s"), F.col("id") % 4).alias("source"),
        text_of("id").alias("text"),
    )
    assert source_divergence(spark, docs, 4, 3).count() > 0
    assert read.value == 40


def test_term_shares_are_exact_for_any_count(spark):
    counts = [0, 1, 9_223_372_033, 9_223_372_034, 9_223_372_035, 9_223_372_036, 10**15]
    rows = spark.createDataFrame([(n, 10**16 + 7, 5) for n in counts], "n long, total long, terms long")
    found = [r[0] for r in rows.select(term_share(F.col("n"), F.col("total"), F.col("terms"))).collect()]
    assert found == [1 + 10**9 * (n + 2) // (10**16 + 17) for n in counts]
