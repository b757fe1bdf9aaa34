"""Streaming exact distinct-author counts, overall or per month of comment time.

The set of authors seen so far is streaming state (de-duplication without a
watermark, so no comment is ever dropped for lateness); the count over it is
a second stateful operator in complete mode. Both live in the checkpoint, so
a restart continues the count instead of recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadweave.functions.columns import month_label
from threadweave.sources.messages import decode_messages


def distinct_user_counts(messages: DataFrame, by_month: bool) -> DataFrame:
    """Streaming DataFrame of (n_users) or (year_month, n_users)."""
    comments = (decode_messages(messages, dedupe=False)
                .where(F.col("reason").isNull()).select("author", "created_utc"))
    if by_month:
        keyed = comments.select(month_label("created_utc").alias("year_month"), "author")
        return (keyed.dropDuplicates(["year_month", "author"]).groupBy("year_month")
                .agg(F.count(F.lit(1)).cast("bigint").alias("n_users")))
    return (comments.select("author").dropDuplicates(["author"])
            .groupBy().agg(F.count(F.lit(1)).cast("bigint").alias("n_users")))


def start_distinct_users(messages: DataFrame, run_dir: str, by_month: bool,
                         available_now: bool = False,
                         processing_time: str = "10 seconds") -> StreamingQuery:
    """Keep the counts in ``run_dir/counts``, replaced after each batch."""
    out = f"{run_dir}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (distinct_user_counts(messages, by_month).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", f"{run_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()


def run_distinct_users(messages: DataFrame, run_dir: str, by_month: bool) -> DataFrame:
    """Run until caught up and return the published counts."""
    start_distinct_users(messages, run_dir, by_month, available_now=True).awaitTermination()
    return messages.sparkSession.read.parquet(f"{run_dir}/counts")
