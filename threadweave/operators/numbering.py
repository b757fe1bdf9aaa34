"""Dense 0-based numbering in a global sort order, without a single-task window.

Rows are range-partitioned and sorted on the order columns; each partition
counts its rows; a running sum over the (few) partition counts gives every
partition its starting offset; a row's number is its partition's offset plus
its position inside the partition. The numbered rows are stored in the
shared checkpoint folder first, so the positions are fixed before they are
counted and a retried task cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadweave.session import materialize


def dense_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name`` = 0, 1, 2, ... in ``order`` (a total order)."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = materialize(ordered.withColumn("_part", F.spark_partition_id())
                         .withColumn("_pos", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    return (numbered.withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint"))
            .drop("_part", "_pos", "_offset", "_first"))
