"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.operators import graph
from threadweave.sources.comments import clean_comments
from threadweave.sources.messages import stream_comments
from threadweave.sources.tables import read_table


def clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean archive comments with url and title."""
    return clean_comments(read_table(spark, root, "comments"),
                          read_table(spark, root, "submissions"))


def stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream comments decoded from the captured topic."""
    return stream_comments(read_table(spark, root, "stream_messages"))


def requested_names(spark: SparkSession, root: str, route: str | None = None,
                    drop_empty: bool = False) -> DataFrame:
    """Distinct non-null ``user_name`` of lookup requests, optionally of one
    route and without the empty name. Names are kept exactly as typed."""
    req = read_table(spark, root, "view_requests").where(F.col("user_name").isNotNull())
    if route is not None:
        req = req.where(F.col("route") == route)
    if drop_empty:
        req = req.where(F.col("user_name") != "")
    return req.select("user_name").distinct()


def write_history(spark: SparkSession, root: str, run_dir: str) -> DataFrame:
    """Store the archive's memberships once as the stream's static side."""
    path = f"{run_dir}/history"
    graph.memberships(clean(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
