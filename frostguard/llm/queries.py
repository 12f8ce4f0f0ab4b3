"""Each operator applied to its whole table, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostguard.llm.centroid_clusters import cluster_vectors
from frostguard.llm.exact_dedup import exact_duplicates
from frostguard.llm.language_id import predict_language, train_language_model
from frostguard.llm.license_notices import license_notices
from frostguard.llm.main_text import extract_main_text
from frostguard.llm.near_dedup import near_duplicates
from frostguard.llm.packing import pack_documents
from frostguard.llm.piece_codec import encode_pieces
from frostguard.llm.sharding import assign_shards
from frostguard.llm.source_divergence import source_divergence
from frostguard.llm.token_counts import token_count
from frostguard.llm.topk_search import top_products, whole_vectors
from frostguard.llm.toxicity import score_toxicity, train_toxicity_model

#: Tokens of a training sequence.
SEQUENCE = 1024


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut and packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    docs = _table(spark, tables_dir, "documents")
    packed = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    docs = _table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE)


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the smallest doc_id with the same text and whether it stays."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, none over 64 MiB of text."""
    return assign_shards(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, _table(spark, tables_dir, "labels")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    return predict_language(docs, train_language_model(docs))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with a SentencePiece model: size and checksum of its ids, and whether they give the text back."""
    docs = _table(spark, tables_dir, "documents")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        encoded = encode_pieces(docs, f.read())
    return encoded.select("doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), "round_trip")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, in whole 256ths."""
    vectors = whole_vectors(_table(spark, tables_dir, "embeddings"), F.col("embedding"), 256)
    return top_products(vectors, F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, and the one of each group that stays."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names or carries a notice of."""
    found = license_notices(_table(spark, tables_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.coalesce(F.array_max("blocks.share"), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"),
        F.array_max("places.at").cast("long").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "blocks.label")).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(best).alias("score"),
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector of 64 components in one of 40 clusters, in whole 256ths."""
    return cluster_vectors(whole_vectors(_table(spark, tables_dir, "embeddings"), F.col("embedding"), 256))


def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word use of each source lies from the others of its language, and by which terms."""
    return source_divergence(spark, _table(spark, tables_dir, "documents"))
