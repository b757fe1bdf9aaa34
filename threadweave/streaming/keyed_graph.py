"""The realtime graph with its memberships kept as streaming state.

Each post is a key whose state is the list of its members. A comment by a new member
adds one common post to the member's pairs with all others there; any other comment
changes nothing. A micro-batch therefore reads the state of the posts it touches, and
neither the archive nor earlier batches: its time does not grow with them. The state is
filled once, from a snapshot of the batch layer, when the job starts for the first time.

A post with very many members is split into shards by a hash of the member's name, and
its keys are the pairs of shards. A member is kept in every pair with their own shard, so
each pair of members meets under exactly one key, which can also tell by itself who is new.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from threadweave.sources.messages import stream_comments
from threadweave.streaming.graph_job import RealtimeLayer

#: Members of one shard of a post when the job starts.
SHARD_MEMBERS = 2_000

KEY = ["url", "low", "high"]
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class PostMembers(StatefulProcessor):
    """Gives (user1, user2) once for every post that the two come to share."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.members = handle.getValueState("members", "low array<string>, high array<string>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        low, high = map(list, self.members.get()) if self.members.exists() else ([], [])
        known, count = {*low, *high}, len(low) + len(high)
        _, i, j = key
        for row in rows:
            if row.author in known:
                continue
            own, others = (high, low) if row.in_high else (low, low if i == j else high)
            for other in others:
                yield Row(user1=min(row.author, other), user2=max(row.author, other))
            own.append(row.author)
            known.add(row.author)
        if len(known) > count:
            self.members.update((low, high))

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.members.update((list(initialState.members_low), list(initialState.members_high)))

    def close(self) -> None:
        pass


def in_shards(members: DataFrame, split_posts: DataFrame) -> DataFrame:
    """(url, low, high, in_high, author): each membership under every key it belongs to.
    ``split_posts`` has (url, shards) of the posts with more than one shard."""
    shards = F.coalesce("shards", F.lit(1))
    spread = (members.select("url", "author").join(split_posts, "url", "left")
              .withColumn("home", F.pmod(F.xxhash64("author"), shards).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), shards - 1))))
    low, high = F.least("home", "other"), F.greatest("home", "other")
    return spread.select("url", low.alias("low"), high.alias("high"),
                         ((F.col("home") == high) & (low < high)).alias("in_high"), "author")


def _split_posts(layer: RealtimeLayer, members: DataFrame, shard_members: int) -> DataFrame:
    """The posts that are split, as decided when the layer was started."""
    path, schema = layer.path("split_posts"), "url string, shards int"
    try:
        return layer.spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    (members.groupBy("url").agg(F.ceil(F.count(F.lit(1)) / shard_members).cast("int").alias("shards"))
     .where("shards > 1").write.parquet(path))
    return layer.spark.read.schema(schema).parquet(path)


def start_keyed_graph(messages: DataFrame, members: DataFrame, run_dir: str, available_now: bool = False,
                      processing_time: str = "10 seconds", shard_members: int = SHARD_MEMBERS) -> StreamingQuery:
    """Start the job over a streaming DataFrame of messages.

    ``members`` has the distinct (url, author) memberships of the batch layer. They are
    read once, when ``run_dir`` is new; a restart goes on from its checkpoint. Names of
    users are compared as they are, in binary order."""
    spark = messages.sparkSession
    layer = RealtimeLayer(spark, run_dir)
    split = _split_posts(layer, members, shard_members)
    known = in_shards(members, split).groupBy(*KEY).agg(
        F.collect_list(F.when(~F.col("in_high"), F.col("author"))).alias("members_low"),
        F.collect_list(F.when(F.col("in_high"), F.col("author"))).alias("members_high"))
    pairs = (in_shards(stream_comments(messages, dedupe=False), split).groupBy(*KEY)
             .transformWithState(PostMembers(), "user1 string, user2 string", "Append", "None", known.groupBy(*KEY)))

    def add(batch: DataFrame, batch_id: int) -> None:
        layer.write(batch.groupBy("user1", "user2").agg(F.count(F.lit(1)).alias("delta")), "rt_delta", batch_id)

    writer = pairs.writeStream.foreachBatch(add).option("checkpointLocation", layer.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    provider = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)  # the only store for this kind of state; a query keeps what it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(_PROVIDER, provider)
