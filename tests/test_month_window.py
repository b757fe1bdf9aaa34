"""The sliding month graph against graphs that are built for each day anew."""

import calendar
import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.builders import comments
from threadweave.operators.retention import add_month
from threadweave.operators.window_graph import day_of_leaving, window_changes


def month_before(day):
    year, month = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def test_every_day_leaves_when_it_is_a_month_old(spark):
    days = [dt.date(2023, 12, 1) + dt.timedelta(n) for n in range(500)]
    found = spark.createDataFrame([(d,) for d in days], "day date").select("day", day_of_leaving(F.col("day")).alias("leaves")).collect()
    for row in found:
        assert month_before(row.leaves) >= row.day > month_before(row.leaves - dt.timedelta(1))


@pytest.mark.parametrize("block_rows", [None, 2])
def test_changes_add_up_to_each_days_graph(spark, block_rows):
    rnd = random.Random(4)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(rnd.choice("abcdef"), rnd.choice("xyz"), int((start + dt.timedelta(rnd.randint(0, 110), rnd.randint(0, 86399))).timestamp()))
            for _ in range(150)]
    first, last = dt.date(2024, 2, 10), dt.date(2024, 4, 5)
    changes = window_changes(comments(spark, rows + rows[:20]), first, last, block_rows).collect()
    weights = Counter()
    for n in range(-1, (last - first).days + 1):
        day = first + dt.timedelta(n)
        weights.update({(r.user1, r.user2): r.change for r in changes if r.day == day})
        active = {(u, a) for a, u, t in rows if month_before(day) < dt.datetime.fromtimestamp(t, dt.timezone.utc).date() <= day}
        expected = Counter(pair for url in "xyz" for pair in combinations(sorted(a for u, a in active if u == url), 2))
        assert +weights == expected, day


def test_adding_a_month_again_changes_nothing(spark, tmp_path):
    months = {"2024_01": "aab", "2024_02": "bc", "2024_03": "acd"}
    for names in (list(months), ["2024_03"]):
        for month in names:
            authors = spark.createDataFrame([(a,) for a in months[month]], "author string")
            add_month(authors, month, [m for m in months if m < month], str(tmp_path))
    found = spark.read.parquet(*[f"{tmp_path}/retention/{m}" for m in months]).collect()
    assert sorted(map(tuple, found)) == [("2024_01", "2024_01", 2), ("2024_01", "2024_02", 1), ("2024_01", "2024_03", 1),
                                         ("2024_02", "2024_02", 1), ("2024_02", "2024_03", 1), ("2024_03", "2024_03", 1)]
