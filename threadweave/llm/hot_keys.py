"""Joining rows with facts about their group: however large some groups are, and without
shuffling rows that have none.

A key is *hot* if it holds more than one in ``MOST_HOT`` of all rows. So there are
fewer than ``MOST_HOT`` hot keys at any size of the data, and they can always be
broadcast. The rows of all other keys are shuffled; none of these keys can fill a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_HOT = 20_000
# Keys with no more rows than this are never worth a broadcast.
SMALL_GROUP = 1_000

# A bitmap of keys has so many bits for each, but no more than 16 MB in all. With more keys
# than it has room for, it only sorts out fewer rows.
BITS_PER_KEY = 16
MOST_BITS = 1 << 27
_BITS = 15  # of a position in one row of the bitmap


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str = "n") -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row for each key and the
    key's number of rows in ``size``. That column is dropped.

    Both are read more than once, so they should be stored. Null keys match nothing."""
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) > max(SMALL_GROUP, total // MOST_HOT)
    hot = groups.where(is_hot).drop(size)
    if hot.isEmpty():
        return rows.join(groups.drop(size), on)
    rest = rows.join(F.broadcast(hot.select(*on)), on, "left_anti")
    return rows.join(F.broadcast(hot), on).unionByName(rest.join(groups.where(~is_hot).drop(size), on))


def mark_likely(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` with a column ``likely``: false only where ``keys`` surely lacks the row's
    key. So rows can be sorted out, with large columns that would be costly to shuffle,
    before they are joined. ``keys`` is read twice and should be stored. Null is a key."""
    pieces = -(-min(MOST_BITS, max(1, keys.count()) * BITS_PER_KEY) // (1 << _BITS))
    slot = F.pmod(F.xxhash64(*on), F.lit(pieces << _BITS))

    def position(column: Column) -> Column:
        return column.bitwiseAND(F.lit((1 << _BITS) - 1).cast("bigint"))

    bitmap = (keys.select(F.shiftright(slot, _BITS).alias("_piece"), position(slot).alias("_bit")).repartition("_piece")
              .groupBy("_piece").agg(F.bitmap_construct_agg("_bit").alias("_bitmap")))
    bit = position(F.col("_slot"))
    byte = F.conv(F.hex(F.substr("_bitmap", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.substr(F.lpad(F.bin(byte), 8, "0"), (8 - bit % 8).cast("int"), F.lit(1)) == "1"
    return (rows.withColumn("_slot", slot).withColumn("_piece", F.shiftright("_slot", _BITS))
            .join(F.broadcast(bitmap), "_piece", "left").withColumn("likely", F.coalesce(is_set, F.lit(False)))
            .drop("_slot", "_piece", "_bitmap"))
