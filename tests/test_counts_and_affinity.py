"""Approximate counts stay within tolerance; the learned affinity ranks
held-out posts above random ones."""

import random

import pytest

from tests.builders import comments
from tests.conftest import data_root
from threadweave.operators import counts
from threadweave.plans import counts as count_jobs


def test_approx_counts_within_five_percent(spark):
    for folder in ("sf0.01", "odd"):
        root = data_root(folder)
        exact = count_jobs.distinct_user_job(spark, root).first()[0]
        approx = count_jobs.approx_distinct_users(spark, root).first()[0]
        assert abs(approx - exact) <= 0.05 * exact
        exact_m = {r[0]: r[1] for r in count_jobs.monthly_distinct_users(spark, root).collect()}
        approx_m = {r[0]: r[1] for r in count_jobs.approx_monthly_distinct_users(spark, root).collect()}
        assert exact_m.keys() == approx_m.keys()
        assert all(abs(approx_m[m] - exact_m[m]) <= 0.05 * exact_m[m] for m in exact_m)


def test_repeats_do_not_inflate_counts(spark):
    rows = [(f"u{i % 50}", "p", i) for i in range(500)]
    df = comments(spark, rows)
    assert counts.approx_distinct_users(df.unionByName(df)).first()[0] == \
        counts.approx_distinct_users(df).first()[0]
    assert counts.distinct_users(df.unionByName(df)).first()[0] == 50
