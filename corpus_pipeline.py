"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes the documents that the one before it kept.  All but the last
return them with their columns as they are.  A stage reads its input from
stored Parquet, so a lost executor never sends the work back past it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostguard.llm.exact_dedup import exact_duplicates, normalise_space
from frostguard.llm.id_maps import split_by_ids
from frostguard.llm.language_id import UNDETERMINED, language, train_language_model
from frostguard.llm.near_dedup import near_duplicates
from frostguard.llm.packing import pack_documents
from frostguard.llm.queries import SEQUENCE, tokenizer_file
from frostguard.llm.toxicity import THRESHOLD, toxicity, train_toxicity_model
from frostguard.workspace import job_dir

#: Least score of a document's likeliest language; below it, a text is too short or too odd to tell.
SURE_LANGUAGE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a model of the labelled ones doesn't find toxic."""
    model = train_toxicity_model(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))
    return docs.where(toxicity(spark, docs["text"], model) < THRESHOLD)


def drop_doubtful_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose language is clear; those without any letter or without a likely language go."""
    found = language(spark, docs["text"], train_language_model(docs))
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= SURE_LANGUAGE))


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Rows that are read several times, computed once."""
    path = f"{job_dir(spark, name)}/rows"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each text, that of the smallest doc_id.  Only documents that may have copies are shuffled."""
    found = _stored(spark, exact_duplicates(docs), "copies")
    copied, single = split_by_ids(docs, found.where("group_size > 1").select("doc_id"))
    kept = found.where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    digest = F.sha2(normalise_space(copied["text"]), 256)
    same = copied["doc_id"].eqNullSafe(kept["kept_id"]) & (digest == kept["kept_text"])
    # Rows that repeat a doc_id and its text are one document.
    return copied.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"]).union(single)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.  Only documents that may have to go are shuffled."""
    found = _stored(spark, near_duplicates(docs), "near_copies")
    doubtful, safe = split_by_ids(docs, found.where("not kept").select("doc_id"))
    kept = found.where("kept").select(F.col("doc_id").alias("kept_id"))
    return doubtful.join(kept, doubtful["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").union(safe)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut and pack the documents into training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_doubtful_languages),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    base = job_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
