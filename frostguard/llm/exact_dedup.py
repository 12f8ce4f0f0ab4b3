"""Find equal texts by merging sorted runs of digests up a tree.

Every row belongs to a leaf by a hash of its doc_id.  A leaf's run holds one
entry per digest: the smallest doc_id and the number of rows.  In each round,
neighbouring leaves hand their runs to one partner, which puts the entries in
order of digest and doc_id and keeps the first of each digest with the sum of
all.  Entries are equal only if a second hash and the length agree too.  An
entry stands for a whole run below it, so even a text that fills a third of
the table arrives at no task as more than a few entries from each child.  Runs
are exchanged in ranges of digests, so that the last merges are spread over
all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostguard.workspace import job_dir

#: Leaves of the tree, and how many runs one merge takes in (four rounds of pairwise exchange).
LEAVES = 4096
FAN_IN = 16

#: What must agree for two texts to count as equal: the digest, and a second hash and the length against chance.
PROOF = ("digest", "second_hash", "n_bytes")


def normalise_space(text: Column) -> Column:
    """The text with every run of ASCII white space turned into one space; NULL is ''."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, leaf, and the proof of the normalised text."""
    rows = docs.select("doc_id", normalise_space(F.col("text")).alias("text"))
    return rows.select(
        "doc_id",
        F.pmod(F.xxhash64("doc_id"), F.lit(LEAVES)).cast("int").alias("leaf"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.xxhash64("text").alias("second_hash"),
        F.octet_length("text").alias("n_bytes"),
    )


def merge_runs(digests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves' runs, and the single run they merge into: keep_id and group_size of every digest."""
    leaves = digests.groupBy(*PROOF, "leaf").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    run, width = leaves.withColumnRenamed("leaf", "node"), LEAVES
    # Each partner's task sorts what it is handed once; both functions read that order.
    same = Window.partitionBy("node", *PROOF).orderBy(F.asc_nulls_last("keep_id"))
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    while width > 1:
        width //= FAN_IN
        met = run.withColumn("node", F.shiftright("node", FAN_IN.bit_length() - 1))
        ordered = met.select(
            "node", *PROOF, "keep_id", F.sum("group_size").over(whole).alias("group_size"), F.row_number().over(same).alias("place")
        )
        run = ordered.where("place = 1").drop("place")
    return leaves, run.drop("node")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), which row of its equal texts stays.

    Returns doc_id, keep_id (the smallest doc_id of the equal texts),
    group_size, kept and text_sha256, one row per row of ``docs``.  Texts are
    equal when they are identical after white space is normalised; NULL is
    ''.  A NULL doc_id never stays while the group has another.  Rows that
    repeat the kept doc_id are copies of one document and are all marked as
    kept.  Other columns are ignored.
    """
    spark = docs.sparkSession
    # The digests are stored so that texts are read once and a lost executor costs no new scan.
    path = f"{job_dir(spark, 'exact_dedup')}/digests"
    text_digests(docs).write.parquet(path)
    digests = spark.read.parquet(path)
    leaves, merged = merge_runs(digests)
    answers = leaves.select(*PROOF, "leaf").join(merged, list(PROOF))
    return digests.join(answers, [*PROOF, "leaf"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
