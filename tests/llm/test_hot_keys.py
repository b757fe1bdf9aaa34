"""Joins of rows with facts about their group."""

from pyspark.sql import functions as F

from threadweave.llm import hot_keys


def test_only_rows_without_a_key_are_sorted_out(spark, monkeypatch):
    rows = spark.range(40_000).select((F.col("id") % 20_000).alias("id"), F.when(F.col("id") % 5 > 0, F.col("id") % 7).alias("hash"))
    keys = rows.where("id % 10 = 3 OR hash IS NULL AND id % 2 = 0")
    for bits in (1 << 27, 1 << 15):  # enough room for the keys, and too little
        monkeypatch.setattr(hot_keys, "MOST_BITS", bits)
        marked = hot_keys.mark_likely(rows, keys, ["id", "hash"])
        assert marked.count() == 40_000
        likely = marked.where("likely").drop("likely")
        assert keys.exceptAll(likely).count() == 0
        assert bits == 1 << 15 or likely.count() < keys.count() + 4_000
    assert hot_keys.mark_likely(rows, keys.limit(0), ["id", "hash"]).where("likely").count() == 0


def test_hot_groups_join_like_others(spark):
    rows = spark.range(9_000).select(F.when(F.col("id") < 5_000, 0).otherwise(F.col("id")).alias("key"), "id")
    groups = rows.groupBy("key").agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
    found = hot_keys.join_groups(rows, groups, ["key"])
    assert found.columns == ["key", "id", "last"] and found.count() == 9_000
    assert found.where("last = 4999").count() == 5_000
    assert hot_keys.join_groups(rows.limit(0), groups.limit(0), ["key"]).count() == 0
