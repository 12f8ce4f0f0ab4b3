import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from frostguard.llm.components import connected_components
from frostguard.llm.dart_signatures import dart_signatures
from frostguard.llm.exact_dedup import exact_duplicates
from frostguard.llm.id_maps import split_by_ids
from frostguard.llm.near_dedup import _links, _met_in_parts, _parts, near_duplicates
from frostguard.llm.sharding import assign_shards, write_shards


def test_exact_duplicates_match_grouping_by_text(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        normal = re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "")
        groups[hashlib.sha256(normal.encode()).hexdigest()].append(r["doc_id"])
    want = sorted((i, min(g), len(g), i == min(g), h) for h, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_duplicates(odd_docs).collect())) == want
    assert exact_duplicates(no_docs).count() == 0


def test_shards_fit_and_hold_every_row(spark, odd_docs, no_docs, scratch):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    found = assign_shards(docs, 600)
    sizes = defaultdict(int)
    for r in found.collect():
        sizes[r["shard_id"]] += r["n_bytes"]
    assert found.count() == 400 and max(sizes.values()) <= 600 and len(sizes) > 10
    write_shards(docs, found, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 400
    # Texts over the limit stay whole in shards of their own.
    odd = assign_shards(odd_docs, 1000).collect()
    assert len(odd) == odd_docs.count() and {r["doc_id"] for r in odd if r["over_limit"]} == {9, 10}
    assert assign_shards(no_docs).count() == 0


def test_signatures_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(0)
    a = rng.random(300) * 3 * (rng.random(300) < 0.8)
    b = np.where(rng.random(300) < 0.85, a, rng.random(300) * 3)
    owner, element, weight = np.repeat([0, 1], 300), np.tile(np.arange(300, dtype=np.uint64), 2), np.concatenate([a, b])
    some = weight > 0
    first, second = dart_signatures(owner[some], element[some], weight[some], 2, 4000)
    assert abs((first == second).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_components_of_a_chain_and_a_star(spark, scratch):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long"), scratch).collect()}
    assert found == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 140)}


def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    texts = []
    for _ in range(15):
        base = [word() for _ in range(120)]
        for changes in (0, 0, 1, 2, 3, 5, 8):
            copy = list(base)
            for i in draw.sample(range(120), changes):
                copy[i] = word()
            texts.append(" ".join(copy))
    # Texts that differ in how often they repeat a passage.
    passage = " ".join(word() for _ in range(40))
    texts += [" ".join([passage] * n) for n in (1, 2, 9, 10, 11, 20)]
    bags = [Counter(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total() - 1e-9 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["class_id"], r["class_size"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (g, group.count(g), g == i) for i, g in enumerate(group)}
    odd = near_duplicates(odd_docs)
    assert odd.count() == odd_docs.count()
    assert {r["doc_id"] for r in odd.where("class_id = 11").collect()} == {11, 12}
    assert near_duplicates(no_docs).count() == 0


def test_members_of_a_large_band_all_meet_once(spark):
    sizes = {1: 1300, 2: 3}
    rows = spark.createDataFrame([(key, node, n) for key, n in sizes.items() for node in range(n)], "key long, node long, members long")
    met = _met_in_parts(rows).groupBy("key").agg(F.count("*").alias("pairs"), F.countDistinct("node_a", "node_b").alias("distinct"))
    assert {r["key"]: (r["pairs"], r["distinct"]) for r in met.collect()} == {key: (n * n, n * n) for key, n in sizes.items()}


def test_pairs_of_a_hot_text_are_all_checked(spark):
    # Text 0 is at one end of 1,300 pairs; every third other text has nine of its ten shingles, the rest have five.
    held = [(0, list(range(10)))] + [(i, list(range(9 if i % 3 == 0 else 5))) for i in range(1, 1301)]
    sets = spark.createDataFrame(held, "node long, shingles array<long>")
    for pair in (lambda i: (i, 0), lambda i: (0, i)):
        pairs = spark.createDataFrame([pair(i) for i in range(1, 1301)], "a long, b long")
        parts = {end: _parts(pairs, end) for end in ("a", "b")}
        assert max(r["parts"] for end in parts.values() for r in end.collect()) == 3
        assert sorted(map(tuple, _links(pairs, parts, sets).collect())) == sorted(pair(i) for i in range(3, 1301, 3))


def test_rows_split_by_ids_are_all_there(spark, odd_docs, no_docs):
    docs = odd_docs.selectExpr("*", "1 as part", "'x' as map").union(spark.sql("select null, 'a', null, null, 1, 'x', 1, 'x'"))
    ids = spark.createDataFrame([(3,), (12,), (None,), (77,)], "doc_id long")
    maybe, never = split_by_ids(docs, ids)
    assert maybe.columns == never.columns == docs.columns
    assert {3, 12, None} <= {r["doc_id"] for r in maybe.collect()} and maybe.count() + never.count() == docs.count()
    assert split_by_ids(docs, ids.limit(0))[1].count() == docs.count()
    assert split_by_ids(no_docs, ids)[1].count() == 0
