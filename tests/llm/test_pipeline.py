import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

DRAW = random.Random(11)
SIGNS = {"xa": "abcde", "xb": "mnopq", "xc": "vwxyz"}


def prose(lang, words):
    return " ".join("".join(DRAW.choices(SIGNS[lang], k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents in three made-up languages; "grumph" is the made-up insult."""
    base = [(i, prose(lang, 60), lang) for i, lang in enumerate(["xa", "xb", "xc"] * 100)]
    docs = [(i, t + " grumph" * 2 if i % 5 == 0 else t, lang) for i, t, lang in base]
    docs += [(1000, docs[1][1].replace(" ", "  "), "xb"), (1001, docs[3][1] + " abcde", "xa"), (1002, "12 !!", "xa"), (1004, " ".join(prose(s, 20) for s in SIGNS), "xb")]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(*d, "s", 1) for d in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept(spark, tables, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = stage(spark, docs, tables)
    assert out.columns == docs.columns
    return {r["doc_id"] for r in out.select("doc_id").collect()}


def test_toxic_documents_go(spark, tables):
    left = kept(spark, tables, pipeline.drop_toxic)
    toxic, clean = set(range(0, 300, 5)), {i for i in range(300) if i % 5}
    assert len(left & toxic) <= 2 and len(clean - left) <= 5


def test_documents_without_a_clear_language_go(spark, tables):
    # The text with words of all languages has an id that is held out from training.
    left = kept(spark, tables, pipeline.drop_doubtful_languages)
    assert 1002 not in left and 1004 not in left and len(left & set(range(300))) >= 298


def test_copies_go_and_near_copies_go_later(spark, tables):
    assert kept(spark, tables, pipeline.drop_copies) == {*range(300), 1001, 1002, 1004}
    assert kept(spark, tables, pipeline.drop_near_copies) == {*range(300), 1002, 1004}


def test_packing_holds_every_document(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = pipeline.pack(spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
