import itertools
import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from frostguard.llm.labelled_pages import labelled_page
from frostguard.llm.labelled_sample import stratified
from frostguard.llm.language_id import fit_language_model, language, predict_language, train_language_model
from frostguard.llm.main_text import BlockChain, default_chain, extract_main_text
from frostguard.llm.page_blocks import Block, page_blocks
from frostguard.llm import topk_search
from frostguard.llm.text_batches import slices, text_slices
from frostguard.llm.topk_search import top_products, whole_vectors
from frostguard.llm.toxicity import GatedNetwork, fit_toxicity_model, score_toxicity, train_toxicity_model

DRAW = random.Random(3)
# Made-up words; "grumph" and "snarkle" are the made-up insults.
PLAIN, BAD = ["".join(DRAW.choices("abcdefgh", k=5)) for _ in range(300)], ["grumph", "snarkle"]


def speech(toxic):
    words = DRAW.choices(PLAIN, k=DRAW.randint(3, 200))
    if toxic:
        words.insert(DRAW.randrange(len(words)), DRAW.choice(BAD))
    return " ".join(words)


def test_toxicity_finds_one_bad_word_anywhere():
    toxic = [int(i % 4 == 0) for i in range(400)]
    model = fit_toxicity_model([speech(t) for t in toxic], toxic)
    scores = model.scores([speech(t) for t in toxic])
    assert np.mean((scores >= 0.3) == np.array(toxic)) > 0.97


def test_toxicity_reads_the_words_around():
    """A made-up insult is harmless after one certain word, which only the order of words can tell."""
    draw = random.Random(6)

    def speech_of(toxic):
        words = draw.choices(PLAIN, k=draw.randint(8, 60))
        at = draw.randrange(1, len(words) - 1)
        # Harmless texts hold both words too, and toxic ones hold them the other way round.
        words[at:at + 2] = ["grumph", "cartoon"] if toxic else ["cartoon", "grumph"]
        return " ".join(words)

    toxic = [i % 2 for i in range(1200)]
    model = fit_toxicity_model([speech_of(t) for t in toxic], toxic, epochs=16)
    texts = [speech_of(t) for t in toxic]
    right = np.mean((model.scores(texts) >= 0.5) == np.array(toxic))
    highest = np.array([model.evidence.inputs(t.split()).max() for t in texts])
    by_word = max(np.mean((highest >= cut) == np.array(toxic)) for cut in np.unique(highest))
    assert right > 0.9 and right > by_word + 0.2


def test_network_gradient_matches_differences():
    net, rng = GatedNetwork(2, 3), np.random.default_rng(1)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x, filled = rng.standard_normal((5, 4, 2)), np.ones((5, 4), bool)
    filled[3:, 0] = False
    traces = {}
    net.forward(x, filled, traces)
    slopes = net.gradient(x, filled, np.ones(4), traces)
    for name, value in net.p.items():
        at = tuple(0 for _ in value.shape)
        up, down = (value.copy(), value.copy())
        up[at] += 1e-2
        down[at] -= 1e-2
        values = []
        for changed in (up, down):
            net.p[name] = changed
            values.append(net.forward(x, filled).sum())
        net.p[name] = value
        assert abs((values[0] - values[1]) / 2e-2 - slopes[name][at]) < 2e-2


def test_languages_of_made_up_speech():
    speak = lambda signs: " ".join("".join(DRAW.choices(signs, k=4)) for _ in range(DRAW.randint(3, 60)))
    kinds = {"xa": "abcdé", "xb": "abcdß", "xc": "mnopq"}
    names = list(kinds) * 60
    model = fit_language_model([speak(kinds[n]) for n in names], names)
    found, scores = model.predict([speak(kinds[n]) for n in names] + ["", "12 !!"])
    assert np.mean([a == b for a, b in zip(found, names)]) > 0.95
    assert found[-2:] == ["und", "und"] and not scores[-2:].any() and scores.min() >= 0 and scores.max() <= 1


def test_sample_keeps_its_size_for_labels_with_very_many_rows(spark):
    counts = {"common": 30_000_000, "rare": 20}
    rows = spark.range(sum(counts.values())).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < counts["rare"], "rare").otherwise("common").alias("lang")
    )
    drawn = stratified(rows, "lang", dict.fromkeys(counts, 24), counts).groupBy("lang").count().collect()
    found = {r["lang"]: r["count"] for r in drawn}
    assert found["rare"] == 20 and 8 <= found.get("common", 0) <= 48


def test_models_take_odd_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 1), (4, None), (6, 0), (None, 1)], "doc_id long, toxic int")
    for docs in (odd_docs, no_docs):
        scored = score_toxicity(docs, train_toxicity_model(docs, labels))
        assert scored.count() == docs.count() == scored.where("score between 0 and 1").count()
        assert predict_language(docs, train_language_model(docs)).count() == docs.count()


def test_main_text_of_pages_never_seen(spark):
    right = sum(default_chain().main_text(html) == main for html, main in map(labelled_page, range(9000, 9200)))
    assert right > 170
    page = "<nav><a href='/'>Home</a></nav><article><h1>Top  &amp; tail</h1><p>One <b>two</b>.<p>Three&nbsp;four.<script>x='</p>'</script></article><div class='comments'><p>Nice.</p></div><footer>&copy; We</footer>"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p"), (4, "u", "<")], "page_id long, url string, html string")
    found = [(r["page_id"], r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()]
    assert found[:3] == [(1, "Top & tail One two. Three four.", 31), (2, "", 0), (3, "", 0)] and len(found) == 5


def test_search_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (300, 6)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (950, [1.0, 2.0])]
    table = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("embedding"), 2)
    want = []
    for q in range(0, 300, 50):
        ranked = sorted((-int(4 * vectors[q] @ vectors[i]), i) for i in range(300) if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked)]
    assert sorted(map(tuple, top_products(table, F.col("vec_id") % 50 == 0).collect())) == want
    assert top_products(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_copies_of_queries_are_not_broadcast(spark, monkeypatch):
    """More blocks of candidates than groups, with copies of the queries that look small to Spark."""
    monkeypatch.setattr(topk_search, "CANDIDATES", 2)
    table = spark.createDataFrame([(i, [i % 17, -i, 3]) for i in range(400)], "vec_id long, vector array<long>")
    found = top_products(table, F.col("vec_id") % 50 == 0)
    dot = lambda a, b: (a % 17) * (b % 17) + a * b + 9
    want = [
        (q, rank + 1, i, -s)
        for q in range(0, 400, 50)
        for rank, (s, i) in enumerate(sorted((-dot(q, i), i) for i in range(400) if i != q)[:5])
    ]
    assert sorted(map(tuple, found.collect())) == want
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_layout_names_and_stray_tags_keep_the_article():
    article = "<h1>A short title</h1><p>" + "Many plain words stand in this first part. " * 4 + "</p><p>And a few in the next one, too.</p>"
    want = " ".join(b.text for b in page_blocks(article))
    menu, foot = "<nav><ul><li><a href='/'>Home</a></li></ul></nav>", "<footer>Some rights</footer>"
    for frame in ("div class='content has-sidebar'", "div class='site-main ad-free'", "article class='post no-comments'", "form"):
        tag = frame.split()[0]
        assert default_chain().main_text(f"{menu}<{frame}>{article}</{tag}>{foot}") == want
    began = time.time()
    page_blocks("<div>" * 100_000 + "</p>" * 100_000 + "deep")
    assert time.time() - began < 20


def test_best_labelling_matches_trying_all():
    draw = random.Random(8)
    for _ in range(50):
        chain = BlockChain({f: draw.gauss(0, 2) for f in "abcd"}, [[draw.gauss(0, 2) for _ in range(2)] for _ in range(2)])
        blocks = [Block("x", draw.sample("abcd", draw.randrange(4))) for _ in range(draw.randrange(1, 8))]

        def value(labels):
            own = sum(chain.weights[f] for b, label in zip(blocks, labels) if label for f in b.features)
            return own + sum(chain.steps[a][b] for a, b in itertools.pairwise(labels))

        best = max(value(labels) for labels in itertools.product((False, True), repeat=len(blocks)))
        assert abs(value(chain.decode(blocks)) - best) < 1e-9


def most_memory(work):
    """MB held at once while ``work`` runs."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_language_of_many_short_texts_takes_little_memory(spark, monkeypatch):
    """Made-up short texts: a worker must not hold the n-grams of thousands of them as numbers at once."""
    texts = [speech(False)[:60] for _ in range(4000)]
    model = fit_language_model(texts[:40], ["en", "de"] * 20)
    made = []
    monkeypatch.setattr("pyspark.sql.functions.arrow_udf", lambda _: lambda f: made.append(f) or (lambda text: text))
    language(spark, F.lit("x"), model)
    found = []
    assert most_memory(lambda: found.extend(made[0](iter([pa.array(texts)])))) < 80
    assert found[0].field("lang_pred").to_pylist() == model.predict(texts[:2000])[0] + model.predict(texts[2000:])[0]


def test_text_slices_cut_a_column_as_its_texts():
    texts = ["", "é" * 7, "a", "b" * 30, "\U0001f389" * 4, "", "c"]
    for chars, most in ((1, 9), (8, 2), (12, 9), (99, 3), (99, 9)):
        found = list(text_slices(pa.array(texts), chars, most))
        assert [(a, b) for a, b, _ in found] == list(slices(texts, chars, most))
        assert [t for _, _, part in found for t in part] == texts
    assert not list(text_slices(pa.array([], pa.string())))
