"""Tables that a streaming aggregation keeps current, one row per key.

The aggregation's state holds each key's value; after every micro-batch the whole
table is published. State and progress are in the checkpoint, so a restart goes on
where the last batch ended and re-sent messages change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadweave.functions.columns import hour_start
from threadweave.operators.numbering import dense_number
from threadweave.sources.messages import ARRIVAL_ORDER, decode_messages


def _comments(messages: DataFrame) -> DataFrame:
    return decode_messages(messages, dedupe=False).where(F.col("reason").isNull())


def run_keyed_table(table: DataFrame, run_dir: str) -> DataFrame:
    """Run a streaming aggregation until it has caught up, and return its table."""
    out = f"{run_dir}/table"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    (table.writeStream.outputMode("complete").foreachBatch(publish)
     .option("checkpointLocation", f"{run_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
    return table.sparkSession.read.schema(table.schema).parquet(out)


def title_table(messages: DataFrame) -> DataFrame:
    """Streaming (url, title): the last title that arrived for each url."""
    titled = _comments(messages).where(F.col("title").isNotNull())
    return titled.groupBy("url").agg(F.max_by("title", F.struct(*ARRIVAL_ORDER)).alias("title"))


def post_users_by_hour(messages: DataFrame) -> DataFrame:
    """Streaming (hour_start, url, n_users): distinct authors by hour of arrival."""
    seen = (_comments(messages).select(hour_start("timestamp").alias("hour_start"), "url", "author")
            .dropDuplicates(["hour_start", "url", "author"]))
    return seen.groupBy("hour_start", "url").agg(F.count(F.lit(1)).alias("n_users"))


def rank_by_hour(posts: DataFrame) -> DataFrame:
    """Number each hour's posts from 1, most users first, then by url. An hour's
    posts may span several tasks."""
    order = [F.col("hour_start"), F.col("n_users").desc(), F.col("url")]
    rows = dense_number(posts, order, "_n")
    starts = rows.groupBy("hour_start").agg(F.min("_n").alias("_start"))
    return rows.join(starts, "hour_start").select(
        "hour_start", "url", "n_users", (F.col("_n") - F.col("_start") + 1).alias("hot_rank"))
