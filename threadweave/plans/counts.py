"""Distinct-user count jobs over the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.operators import counts
from threadweave.operators.retention import add_month
from threadweave.session import new_run_dir
from threadweave.sources.comments import typed_comments
from threadweave.sources.tables import read_table


def distinct_user_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct known authors of every comment row (no other filter)."""
    return counts.distinct_users(read_table(spark, root, "comments"))


def monthly_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct authors per UTC month of comments with a valid time."""
    return counts.distinct_users(typed_comments(read_table(spark, root, "comments")),
                                 keys=("year_month",))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """(first_month, year_month, n_users): how many of each month's new users have
    comments in each month. Months are added one after another, as they would arrive."""
    store = new_run_dir(spark, "retention")
    authors = typed_comments(read_table(spark, root, "comments")).select("author", "year_month").distinct()
    authors.write.partitionBy("year_month").parquet(f"{store}/authors")
    authors = spark.read.schema("author string, year_month string").parquet(f"{store}/authors")
    months = sorted(row["year_month"] for row in authors.select("year_month").distinct().collect())
    for number, month in enumerate(months):
        add_month(authors.where(F.col("year_month") == month), month, months[:number], store)
    schema = "first_month string, year_month string, n_users bigint"
    if not months:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{store}/retention/{month}" for month in months])


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    return counts.approx_distinct_users(read_table(spark, root, "comments"))


def approx_monthly_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    return counts.approx_distinct_users(typed_comments(read_table(spark, root, "comments")),
                                        keys=("year_month",))
