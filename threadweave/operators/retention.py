"""How many of each month's new users come back, one month at a time.

The store has a folder for each month with the users who were new in it, and one with
the month's result. Adding a month reads its own comments and the names known so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_month(authors: DataFrame, month: str, earlier: list[str], store: str) -> None:
    """Add ``month`` ('YYYY_MM') to the store; ``authors`` are its comments' authors.

    ``earlier`` lists the months in the store that come before. Adding a month again
    replaces its result, so a job that failed can be repeated."""
    spark = authors.sparkSession
    active = authors.select("author").distinct()
    if earlier:
        known = spark.read.schema("author string, first_month string").parquet(*[f"{store}/new_users/{m}" for m in earlier])
        active = active.join(known, "author", "left")
    else:
        active = active.withColumn("first_month", F.lit(None).cast("string"))
    active = active.persist()
    (active.where("first_month IS NULL").select("author", F.lit(month).alias("first_month"))
     .write.mode("overwrite").parquet(f"{store}/new_users/{month}"))
    (active.groupBy(F.coalesce("first_month", F.lit(month)).alias("first_month"))
     .agg(F.lit(month).alias("year_month"), F.count(F.lit(1)).alias("n_users"))
     .write.mode("overwrite").parquet(f"{store}/retention/{month}"))
    active.unpersist()
