"""Small hand-built inputs for operator tests."""

from pyspark.sql import functions as F

COMMENT_COLS = "id string, author string, url string, created_utc bigint"


def comments(spark, rows):
    """rows: (author, url, created_utc); ids follow row order."""
    data = [(f"c{i:03d}", a, u, t) for i, (a, u, t) in enumerate(rows)]
    return spark.createDataFrame(data, COMMENT_COLS)


def known(df):
    return df.where(F.col("author").isNotNull() & (F.col("author") != "[deleted]"))


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())
