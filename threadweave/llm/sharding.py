"""Shards of nearly equal size, cut along a key.

Keys are sampled in proportion to their rows' sizes, and the quantiles of the
sample split the keys into ranges. A range that is still too full, such as that of
one text with very many copies, is divided further. Running totals over these
small parts then place each row exactly, so shards differ by less than one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadweave.session import materialize

ROWS_PER_RANGE = 200_000
SAMPLES_PER_RANGE = 64
_DRAWS = 1 << 30


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted ``splitters`` are not above ``key``, by bisection."""
    steps = [1 << i for i in reversed(range(len(splitters).bit_length()))]
    borders = F.from_json(F.lit(str(splitters)), "array<bigint>")
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda at, step: F.when(
        F.get(borders, at + step - 1) <= key, at + step).otherwise(at))


def sample_splitters(rows: DataFrame, ranges: int, total: int) -> list[int]:
    """Borders of about ``ranges`` key ranges of equal size. ``rows`` has columns
    ``id``, ``key`` and ``size``; ``total`` is the sum of sizes. A key that fills a
    range by itself gets one of its own."""
    if ranges < 2:
        return []
    draw = F.pmod(F.xxhash64(F.lit("draw"), "id", "key"), F.lit(_DRAWS)) / float(_DRAWS)
    sample = rows.where(draw * float(total) < F.col("size") * float(ranges * SAMPLES_PER_RANGE))
    wanted = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    found = sample.agg(F.percentile_approx("key", wanted, max(10_000, 10 * ranges))).first()[0] or []
    own = {b for a, b in zip(found, found[1:]) if a == b}
    return sorted({*found, *(k + 1 for k in own if k < (1 << 63) - 1)})


def assign_shards(docs: DataFrame, shards: int = 8, rows_per_range: int = ROWS_PER_RANGE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot), one row for each row of ``docs``.

    ``size`` is the text's bytes in UTF-8 plus one, the null text's one; the sums
    of the shards differ by less than the largest row. Equal texts lie side by
    side, so a group of copies is in one shard unless a border cuts it. ``slot``
    numbers the rows of each shard from zero. An empty table has no rows."""
    text = F.col(text_col)
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1).cast("bigint")).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")))
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    splitters = sample_splitters(rows, max(16 * shards, -(-count // rows_per_range)), total)
    ranged = rows.withColumn("range", _range_of(F.col("key"), splitters) if splitters else F.lit(0))
    # At most one row for each range, whose number is set above.
    full = F.broadcast(ranged.groupBy("range").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(max(1, min(rows_per_range, count // (8 * shards))))).alias("parts")))
    parted = (ranged.join(full, "range")
              .withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "id"), F.col("parts")).cast("int")).drop("parts"))
    order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parted.groupBy("range", "part").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))
               .select("range", "part", F.coalesce(F.sum("rows").over(order), F.lit(0)).alias("rows_before"),
                       F.coalesce(F.sum("bytes").over(order), F.lit(0)).alias("bytes_before")))
    inside = Window.partitionBy("range", "part").orderBy("key", "id", "size")
    placed = materialize(
        parted.withColumns({"_row": F.row_number().over(inside) - 1,
                            "_bytes": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")})
        .join(F.broadcast(offsets), ["range", "part"])
        .select("id", "size", "text_crc32", (F.col("_row") + F.col("rows_before")).alias("row"),
                F.floor((F.col("_bytes") + F.col("bytes_before")) * shards / F.lit(max(1, total))).cast("int").alias("shard")))
    first = F.broadcast(placed.groupBy("shard").agg(F.min("row").alias("first")))
    return (placed.join(first, "shard")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` as Parquet under ``path``, one folder for each shard.

    Ids must be unique. The rows of a shard are spread over files of about a
    hundred thousand rows in the order of their slots."""
    placed = assign_shards(docs, shards, id_col=id_col, text_col=text_col).select(id_col, "shard", "slot")
    (docs.join(placed, id_col).withColumn("_file", F.floor(F.col("slot") / 100_000))
     .repartition("shard", "_file").sortWithinPartitions("shard", "slot").drop("_file")
     .write.partitionBy("shard").parquet(path))
