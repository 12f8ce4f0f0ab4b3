import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from frostguard.operators.split import keyed_split_assignment, random_split_keyless, tag_split


def python_bucket(reading_id: int, seed: int = 42) -> int:
    digest = hashlib.md5(f"{seed}:{reading_id}".encode()).hexdigest()
    return int(digest[:8], 16) % 10000


def test_bucket_matches_definition(spark):
    ids = [0, 1, 123, -5, 2**63 - 1, -(2**63), 683514570668507136]
    df = spark.createDataFrame([(i,) for i in ids], "reading_id long")
    got = {r["reading_id"]: (r["bucket"], r["split"]) for r in keyed_split_assignment(df).collect()}
    for i in ids:
        b = python_bucket(i)
        assert got[i] == (b, "train" if b < 8000 else "test")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=30))
def test_split_depends_only_on_the_id(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "reading_id long")
    whole = {r[0]: r[1] for r in tag_split(df).select("reading_id", "split").collect()}
    alone = {r[0]: r[1] for r in tag_split(df.limit(1)).select("reading_id", "split").collect()}
    for k, v in alone.items():
        assert whole[k] == v


def test_keyless_split_covers_input_and_repeats(spark):
    df = spark.range(5000).repartition(4)
    a = random_split_keyless(df, (0.8, 0.2), 42)
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    n = 5000
    assert counts["train"] + counts["test"] == n
    assert abs(counts["train"] - 0.8 * n) <= 4 * (0.16 * n) ** 0.5 + 1
    b = random_split_keyless(df, (0.8, 0.2), 42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
