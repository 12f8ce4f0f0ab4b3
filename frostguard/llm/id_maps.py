"""Tell rows apart by a list of ids that may be long, without shuffling the rows.

The ids are hashed into a map of bits whose size is bounded, and every task
gets that map.  A row that it rules out has none of the ids for certain; the
others may have one, and a join has to decide.  A full map only sends more
rows to that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most bits of a map (64 MB), and bits for each id.
MAP_BITS, BITS_EACH = 1 << 29, 16


def id_map(ids: DataFrame) -> tuple[DataFrame, Column, Column]:
    """The map of ``ids`` (doc_id), how rows with a doc_id join it, and whether a joined row may have one of the ids."""
    bits = min(MAP_BITS, 1 << max(15, (BITS_EACH * ids.count()).bit_length()))
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    marked = ids.groupBy(F.bitmap_bucket_number(spot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("map")
    )
    at = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("map", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.broadcast(marked), F.bitmap_bucket_number(spot) == F.col("part"), F.getbit(byte, (at % 8).cast("int")) == 1


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` that may have one of ``ids`` (doc_id), and those that have none for certain.

    Every row is in one of the two, with all its columns; a NULL doc_id is an id like any other.
    """
    marked, same_part, listed = id_map(ids)
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(marked, same_part, "left")
    maybe = F.coalesce(listed, F.lit(False))
    return rows.where(maybe).select("row.*"), rows.where(~maybe).select("row.*")
