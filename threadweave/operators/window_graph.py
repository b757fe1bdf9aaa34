"""The co-comment graph of a trailing month, kept current by its changes.

A comment is in the windows of the days from its own up to the day when it is a month
old. So a membership of a post enters with its first comment, and leaves when its last
one does; in between, new comments only put off the leaving. Two members of a post gain it
on the day when the later of them enters, and lose it when the first of them leaves.
Adding these changes to a window's graph gives a later window's, without a rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadweave.functions.columns import utc_date
from threadweave.operators.skew import DEFAULT_BLOCK_ROWS, pairs_in_cells
from threadweave.session import materialize


def day_of_leaving(day: Column) -> Column:
    """The first day whose window, the calendar month up to its end, is without ``day``.
    Where the next month is too short to have the day, that is the 1st of the one after."""
    next_month = F.add_months(day, 1)
    return F.when(F.dayofmonth(next_month) == F.dayofmonth(day), next_month).otherwise(F.date_add(next_month, 1))


def active_spans(comments: DataFrame) -> DataFrame:
    """(url, author, enters, leaves): the days on which a membership is in the window,
    the last one not included. Spans of one membership neither overlap nor touch."""
    days = comments.select("url", "author", utc_date("created_utc").alias("enters")).distinct() \
        .withColumn("leaves", day_of_leaving(F.col("enters")))
    in_order = Window.partitionBy("url", "author").orderBy("enters")
    latest = F.max("leaves").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum(F.when(F.col("enters") <= F.col("latest"), 0).otherwise(1)).over(in_order)
    return (days.withColumn("latest", latest).withColumn("span", number).groupBy("url", "author", "span")
            .agg(F.min("enters").alias("enters"), F.max("leaves").alias("leaves")).drop("span"))


def window_changes(comments: DataFrame, first: dt.date, last: dt.date,
                   block_rows: int | None = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(cell, day, user1, user2, change): how pairs' weights differ between the windows of each
    day from ``first`` to ``last`` and of the day before.

    The graph of the window before ``first`` is included, as changes on that day. Rows of
    ``comments`` have url, author and created_utc; repeated rows change nothing. All changes
    of a pair arise in the task of its ``cell``."""
    before = first - dt.timedelta(days=1)
    day = utc_date("created_utc")
    spans = materialize(active_spans(comments.where((day <= F.lit(last)) & (day_of_leaving(day) > F.lit(before)))))
    both = (pairs_in_cells(spans, ["url"], "author", [], block_rows, ("enters", "leaves"))
            .select("cell", "user1", "user2", F.greatest("enters_a", "enters_b", F.lit(before)).alias("gained"),
                    F.least("leaves_a", "leaves_b").alias("lost"))
            .where("gained < lost"))
    events = F.array(F.struct(F.col("gained").alias("day"), F.lit(1).alias("change")),
                     F.struct(F.col("lost").alias("day"), F.lit(-1).alias("change")))
    return (both.select("cell", "user1", "user2", F.inline(events)).where(F.col("day") <= F.lit(last))
            .groupBy("cell", "day", "user1", "user2").agg(F.sum("change").alias("change")).where("change <> 0"))
