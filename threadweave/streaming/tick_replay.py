"""Tick files as a live topic at their own pace, without a broker.

Each tick line holds the comments of one second. A rate source counts the seconds, and
each micro-batch publishes the lines whose turn has come. The count is part of the
job's checkpoint, so a restarted replay goes on with the next line instead of sending
the missed ones in a burst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadweave.sources.messages import write_messages
from threadweave.sources.ticks import tick_elements


def store_lines(lines: DataFrame, path: str) -> None:
    """Store tick lines (line_no, line) in order, so that a micro-batch reads only the
    row groups that hold its own lines."""
    (lines.select("line_no", "line").repartitionByRange("line_no").sortWithinPartitions("line_no")
     .write.mode("errorifexists").parquet(path))


def start_tick_replay(spark: SparkSession, lines_path: str, run_dir: str, first_line: int = 0,
                      lines_per_batch: int = 1, max_per_line: int = 1000, available_now: bool = False,
                      kafka_options: dict | None = None, topic: str = "comments") -> StreamingQuery:
    """Publish stored lines from ``first_line`` on, one for each second and at most
    ``max_per_line`` elements of each.

    Messages go to a Kafka topic or, without ``kafka_options``, to ``{run_dir}/topic``, which
    :func:`~threadweave.streaming.source.read_topic` follows as files arrive. There, a message's offset
    is ``line_no * max_per_line + pos``: a micro-batch that is repeated after a failure
    sends the same offsets again, and readers drop repeated offsets. Lines that are not
    arrays publish nothing. ``available_now`` publishes one micro-batch at once and ends.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        turn = batch.agg(F.min("value").alias("first"), F.max("value").alias("last")).first()
        if turn["first"] is None:
            return
        lines = batch.sparkSession.read.schema("line_no bigint, line string").parquet(lines_path).where(
            F.col("line_no").between(first_line + turn["first"], first_line + turn["last"]))
        elements = tick_elements(lines).where(F.col("pos") < max_per_line)
        if kafka_options:
            write_messages(elements.select(F.col("element").alias("value")), kafka_options=kafka_options, topic=topic)
            return
        (elements.select(F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                         (F.col("line_no") * max_per_line + F.col("pos")).alias("offset"),
                         F.current_timestamp().alias("timestamp"), F.lit(None).cast("binary").alias("key"),
                         F.col("element").cast("binary").alias("value"))
         .write.mode("append").parquet(f"{run_dir}/topic"))

    seconds = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", lines_per_batch)
               .option("numPartitions", 1).load())
    writer = seconds.writeStream.foreachBatch(publish).option("checkpointLocation", f"{run_dir}/_checkpoint")
    pace = {"availableNow": True} if available_now else {"processingTime": f"{lines_per_batch} seconds"}
    return writer.trigger(**pace).start()
