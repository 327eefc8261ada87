"""The approximate dashboard counts stay within their stated error of the exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from kinoscope.functions import columns as fn
from kinoscope.plans import base, profiling


def test_weekly_distinct_users_within_error(spark, odd_dir):
    approx = {r["week"]: (r["n"], r["approx_users"]) for r in profiling.approx_distinct_counts(spark, odd_dir).collect()}
    clean = base.clean(spark, odd_dir)
    exact = {r["week"]: (r["n"], r["users"]) for r in
             clean.groupBy(fn.round_to_week("ts").alias("week"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[w][1] - exact[w][1]) / exact[w][1] for w in exact]
    assert all(approx[w][0] == exact[w][0] for w in exact)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_activity_quantiles_within_rank_error(spark, odd_dir):
    got = {r["q"]: r["value"] for r in profiling.approx_rating_quantiles(spark, odd_dir).collect()}
    counts = [r["n"] for r in profiling.user_means(spark, odd_dir).select("n").collect()]
    users = len(counts)
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, value in got.items():
        at_most = sum(c <= value for c in counts)
        below = sum(c < value for c in counts)
        assert value in counts
        assert abs(at_most - q * users) <= 0.01 * users or below <= q * users <= at_most
        assert below <= q * users + 0.01 * users
