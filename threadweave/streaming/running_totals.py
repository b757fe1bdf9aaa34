"""Running totals of activity-mode edges as streaming state.

The edge deltas are appended to a delta log, partitioned by slice. A second streaming query reads the log as it grows and keeps a
keyed running sum per pair in its state store, never expired; each trigger
publishes the pairs whose totals changed, keyed by trigger id. The current
total of a pair is its entry from the latest trigger, so totals replace and
deltas add: replaying a trigger rewrites the same partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threadweave.operators.indexes import latest_per_key

DELTA_LOG_SCHEMA = T.StructType([
    T.StructField("user1", T.StringType()), T.StructField("user2", T.StringType()),
    T.StructField("weight", T.LongType()), T.StructField("slice_id", T.LongType()),
])


def append_deltas(deltas: DataFrame, log_dir: str) -> None:
    """Append (slice_id, user1, user2, weight) deltas to the log. A small slice is
    one file; Spark spreads a large one over several tasks and files."""
    (deltas.select("user1", "user2", F.col("weight").cast("bigint"), F.col("slice_id").cast("bigint"))
     .hint("rebalance", F.col("slice_id")).write.mode("append").partitionBy("slice_id").parquet(log_dir))


def start_running_totals(spark: SparkSession, log_dir: str, run_dir: str,
                         available_now: bool = False, max_files_per_trigger: int = 1000,
                         processing_time: str = "10 seconds") -> StreamingQuery:
    """Keep the sums in ``run_dir/totals``. They do not depend on how many files a
    trigger takes."""
    deltas = (spark.readStream.schema(DELTA_LOG_SCHEMA)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(log_dir))
    totals = deltas.groupBy("user1", "user2").agg(F.sum("weight").cast("bigint").alias("total"))
    out = f"{run_dir}/totals"

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("trigger_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("trigger_id").parquet(out))

    writer = (totals.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", f"{run_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()


def current_totals(spark: SparkSession, run_dir: str) -> DataFrame:
    """(user1, user2, total): each pair's total from its latest trigger."""
    published = spark.read.parquet(f"{run_dir}/totals")
    return latest_per_key(published, ["user1", "user2"], ["trigger_id"], ["total"])
