"""A bounded, repeatable sample of labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by a checksum of its id; a NULL id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def stratified(rows: DataFrame, label: str, sizes: dict[object, int], counts: dict[object, int]) -> DataFrame:
    """About ``sizes[v]`` rows of each label value, chosen by a hash of doc_id.

    ``counts`` has the number of rows of each value.  The share of hashes that
    passes shrinks as the table grows, so the sample stays bounded.  Hashes are
    read as fractions of 53 bits, all that a double holds, so that even a tiny
    share of a very large table is kept to.
    """
    chosen = F.lit(False)
    draw = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit("sample")), 11) / F.lit(2.0**53)
    for value, size in sizes.items():
        share = size / max(1, counts.get(value, 0))
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < share))
    return rows.where(chosen)
