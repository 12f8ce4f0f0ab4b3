"""Group near-duplicate documents: banded weighted signatures, checked exactly.

Documents with the same words are one node from the start.  Nodes that share
a band are first compared with one of them only, the node that meets most
others, which joins big groups of near copies at the cost of one comparison
each.  Bands that still
hold several groups have their members compared across groups, so no pair
that shares a band goes unchecked, except where counting shingles that no
other group has already rules the pair out.  Links are pairs whose five-word
shingles, weighted by how often a text holds them, have a Jaccard similarity of
at least 0.8; groups are the connected components.

A band of very many texts is a hot key.  Counts per band are stored before they
are joined back, since Spark splits a hot key only in joins of plain shuffles,
and the members of a large band are compared in parts, two parts to a task.  A
text that is compared with very many others has its pairs dealt into parts too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostguard.llm.components import connected_components
from frostguard.llm.dart_signatures import BANDS, ROWS, band_keys, dart_signatures, shingles, single_elements
from frostguard.llm.id_maps import id_map
from frostguard.llm.text_batches import text_slices
from frostguard.workspace import job_dir

SIMILARITY = 0.8
#: Characters and texts that are signed at once; many passes are made over the arrays of each run, so runs are not too short.
SIGN_CHARS, SIGN_TEXTS = 1_000_000, 1_000
#: Members of a band that are compared with each other in one go; larger bands are cut into parts.
PART = 500


def _ragged(owner: np.ndarray, values: np.ndarray, rows: int) -> pa.ListArray:
    offsets = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int64)))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, digest of its words, number of shingles and band keys of each text."""
    for batch in batches:
        for a, b, texts in text_slices(batch.column(1), SIGN_CHARS, SIGN_TEXTS):
            owner, element, count, digests = shingles(texts)
            keys = band_keys(dart_signatures(owner, element, count.astype(float), b - a, BANDS * ROWS))
            sizes = np.bincount(owner, count, b - a).astype(np.int64)
            row = np.repeat(np.arange(b - a), np.where(sizes > 0, BANDS, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array(digests, pa.binary()), pa.array(sizes), _ragged(row, keys[sizes > 0].reshape(-1), b - a)],
                ["doc_id", "words", "size", "keys"],
            )


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and its shingles' hashes, one for each occurrence."""
    for batch in batches:
        for a, b, texts in text_slices(batch.column(1), SIGN_CHARS, SIGN_TEXTS):
            owner, element = single_elements(*shingles(texts)[:3])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), _ragged(owner, element, b - a)], ["node", "shingles"])


def _among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc_id is in ``wanted``, without shuffling most of the others."""
    marked, same_part, listed = id_map(wanted)
    return texts.join(marked, same_part).where(listed).select(texts.columns).join(wanted, "doc_id", "left_semi")


def _parts(pairs: DataFrame, end: str) -> DataFrame:
    """For each node at one end of the pairs, the number of parts of about ``PART`` that its pairs are dealt into."""
    return pairs.groupBy(F.col(end).alias("node")).agg(F.ceil(F.count("*") / PART).alias("parts"))


def _links(pairs: DataFrame, parts: dict[str, DataFrame], sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar enough, by their whole sets of shingles.

    A text at one end of very many pairs is a hot key: its set is sent to each part of its pairs.
    """
    for end, other in (("a", "b"), ("b", "a")):
        dealt = F.pmod(F.xxhash64(other), F.col("parts")).alias(f"part_{end}")
        pairs = pairs.join(parts[end].withColumnRenamed("node", end), end).select(*pairs.columns, dealt)
    for end in ("a", "b"):
        # Sets are large: only those that a pair asks for are sent on.
        part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias(f"part_{end}")
        asked = sets.join(parts[end], "node").select(F.col("node").alias(end), F.col("shingles").alias(f"of_{end}"), part)
        pairs = pairs.join(asked, [end, f"part_{end}"])
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.where(shared >= SIMILARITY * (F.size("of_a") + F.size("of_b") - shared) - 1e-9).select("a", "b")


def _overlap(size: Column, other: Column) -> Column:
    """Shingles that two sets of these sizes must share to be similar enough."""
    return SIMILARITY / (1 + SIMILARITY) * (size + other) - 1e-6


def _several_groups(members: DataFrame) -> DataFrame:
    """The bands whose members (key, group) belong to more than one group, and how many members they have."""
    groups = members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("members"))
    return groups.where("low != high").select("key", "members")


def _met_in_parts(members: DataFrame) -> DataFrame:
    """Every two members of each band (key, node, members, ...) in one row, their columns ending in _a and _b.

    A band is cut into parts of about ``PART`` members, and each two parts
    meet under a key of their own.
    """
    parts = F.ceil(F.col("members") / PART)
    cut = members.withColumn("own", F.pmod(F.xxhash64("node"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    columns = [c for c in members.columns if c not in ("key", "members")]

    def side(end: str, row: str, column: str) -> DataFrame:
        return cut.select("key", F.col(row).alias("row"), F.col(column).alias("column"), *(F.col(c).alias(f"{c}_{end}") for c in columns))

    return side("a", "own", "other").join(side("b", "other", "own"), ["key", "row", "column"])


def _known_elsewhere(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each of some nodes (node, group), how many of its shingles occur in several groups."""
    held = sets.join(nodes, "node").select("node", "group", F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    shared = held.join(common, "shingle").groupBy("node").agg(F.count("*").alias("known"))
    return nodes.join(shared, "node", "left").select("node", F.coalesce("known", F.lit(0)).alias("known"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of every row of ``docs`` (doc_id, text): doc_id, class_id, class_size and kept.

    class_id is the group's smallest doc_id and that document is kept.
    Documents without words (NULL, empty or only signs) are groups of their
    own, and so are rows without a doc_id, whose class_id is NULL and which
    are kept.  Rows that share a doc_id have one class.  Other columns are
    ignored.
    """
    spark, base = docs.sparkSession, job_dir(docs.sparkSession, "near_dedup")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = stored(texts.mapInArrow(_signed, "doc_id long, words binary, size long, keys array<long>"), "signed")
    worded = signed.where("doc_id is not null and size > 0")
    # Texts with the same words: the smallest doc_id stands for all.
    nodes = stored(
        worded.groupBy("words").agg(F.min(F.struct("doc_id", "size", "keys")).alias("first"), F.count("*").alias("rows"))
        .select("words", "rows", F.col("first.doc_id").alias("node"), "first.size", "first.keys"),
        "nodes",
    )
    bands = nodes.select("node", "size", F.explode("keys").alias("key"))
    members = stored(bands.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "members")
    met = stored(bands.join(members, "key"), "met")
    # The node that meets most others is the likeliest original of their copies.
    central = met.groupBy("node").agg(F.sum("members").alias("meets"))
    hubs = stored(met.join(central, "node").groupBy("key").agg(
        F.max(F.struct("meets", (-F.col("node")).alias("first"), "node", "size")).alias("hub")
    ), "hubs")
    shared = stored(met.select("key", "node", "size").join(hubs, "key"), "shared")

    def pairs_of(rows: DataFrame) -> DataFrame:
        """Pairs whose sizes allow the similarity."""
        close = F.least("size_a", "size_b") >= SIMILARITY * F.greatest("size_a", "size_b") - 1e-9
        return rows.where(close).select("a", "b").distinct()

    first = stored(pairs_of(shared.where("node != hub.node").select(
        F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("hub.node").alias("b"), F.col("hub.size").alias("size_b")
    )), "first_pairs")
    # Only documents that share a band need their shingles again.
    wanted = stored(shared.select(F.col("node").alias("doc_id")).distinct(), "wanted")
    sets = stored(_among(texts, wanted).mapInArrow(_shingled, "node long, shingles array<long>"), "sets")

    def links_of(pairs: DataFrame, name: str) -> DataFrame:
        return _links(pairs, {end: stored(_parts(pairs, end), f"{name}_parts_{end}") for end in ("a", "b")}, sets)

    links = stored(links_of(first, "first"), "first_links")
    grouped = connected_components(links, f"{base}/first_groups")
    # Bands that hold several groups: compare their members across groups, but for the pairs already checked.
    placed = stored(
        shared.join(grouped, "node", "left").select("key", "node", "size", F.coalesce("component", "node").alias("group")), "placed"
    )
    mixed = stored(placed.join(stored(_several_groups(placed), "mixed_bands").select("key"), "key"), "mixed")
    known = stored(_known_elsewhere(sets, mixed.select("node", "group").distinct()), "known")
    # A node shares no more than what others know of it; that must do for the smallest member it could be like.
    least = stored(mixed.groupBy("key").agg(F.min("size").alias("least")), "least")
    able = F.col("known") >= _overlap(F.col("size"), F.greatest("least", SIMILARITY * F.col("size")))
    able_members = stored(mixed.join(known, "node").join(least, "key").where(able).drop("least"), "able")
    open_ = stored(able_members.join(stored(_several_groups(able_members), "open_bands"), "key"), "open")
    keys = open_.groupBy("node").agg(F.collect_set("key").alias("keys"))
    ready = stored(open_.join(keys, "node"), "ready")
    across = _met_in_parts(ready).where(
        (F.col("group_a") > F.col("group_b"))
        & (F.least("known_a", "known_b") >= _overlap(F.col("size_a"), F.col("size_b")))
        # Of all bands that a pair shares, one brings it up.
        & (F.col("key") == F.array_min(F.array_intersect("keys_a", "keys_b")))
    )
    second = stored(
        pairs_of(across.select(F.col("node_a").alias("a"), "size_a", F.col("node_b").alias("b"), "size_b"))
        .join(first, ["a", "b"], "left_anti").join(first.select(F.col("a").alias("b"), F.col("b").alias("a")), ["a", "b"], "left_anti"),
        "second_pairs",
    )
    groups = connected_components(links.union(links_of(second, "second")), f"{base}/groups")
    classes = nodes.join(groups, "node", "left").select("words", "rows", F.coalesce("component", "node").alias("class_id"))
    sizes = classes.groupBy("class_id").agg(F.sum("rows").alias("class_size"))
    found = classes.join(sizes, "class_id").select("words", "class_id", "class_size")
    grouped_rows = worded.select("doc_id", "words").join(found, "words").select("doc_id", "class_id", "class_size")
    alone = signed.where("doc_id is null or size = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return grouped_rows.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
