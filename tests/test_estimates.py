"""Approximate queries stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from tallyflow.plans import corpus as C, scores as S


def test_vocabulary_estimate(spark, mid_dir):
    est = C.approx_vocabulary_size(spark, mid_dir).first()
    counts = C.count_words(spark, mid_dir)
    exact = counts.count()
    assert abs(est["approx_distinct_words"] - exact) <= 0.05 * exact
    assert est["occurrences"] == counts.agg(F.sum("count")).first()[0]


def test_frequent_words(spark, mid_dir):
    counts = {r["word"]: r["count"] for r in C.count_words(spark, mid_dir).collect()}
    n = sum(counts.values())
    got = {r["word"]: r["approx_count"] for r in C.approx_frequent_words(spark, mid_dir).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    for w, c in got.items():
        assert abs(c - counts[w]) <= 0.0001 * n


def test_active_user_estimate(spark, mid_dir):
    exact = {(r["window_start"], r["team"]): r["users"] for r in S.hourly_active_users(spark, mid_dir).collect()}
    est = {(r["window_start"], r["team"]): r["approx_users"]
           for r in S.approx_active_users_per_team_window(spark, mid_dir).collect()}
    assert set(est) == set(exact)
    errs = [(est[k] - v) / v for k, v in exact.items()]
    assert math.sqrt(sum(e * e for e in errs) / len(errs)) <= 0.05
    assert max(abs(e) for e in errs) <= 0.2


def test_score_quantiles(spark, mid_dir):
    events = S.log_events(spark, mid_dir)
    scores = {}
    for r in events.select("team", "score").collect():
        scores.setdefault(r["team"], []).append(r["score"])
    for r in S.approx_team_score_quantiles(spark, mid_dir).collect():
        vals = sorted(scores[r["team"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r["team"], q, v)


def test_sketches_of_fixed_size_find_frequent_items(spark):
    from tallyflow.operators import approx
    # 200,000 values that occur once, 40 frequent ones, one just below the limit, and nulls.
    n = 200_000
    often = {f"often{i}": 1000 + 50 * i for i in range(40)} | {"rarely": 180}
    rows = spark.range(n).select(F.concat(F.lit("once"), "id").alias("item"))
    more = spark.createDataFrame([*often.items(), (None, 50)], "item string, n int").select("item", F.explode(F.array_repeat(F.lit(0), F.col("n")))).select("item")
    df = rows.unionByName(more).repartition(16)
    total = n + sum(often.values())
    error = 0.0002
    assert approx.sketch_size(error) < 50_000
    got = {r["item"]: r["approx_count"] for r in approx.frequent_items(df, "item", 0.001, error).collect()}
    assert {w for w, c in often.items() if c >= 0.001 * total} <= set(got) <= {w for w, c in often.items() if c >= (0.001 - error) * total}
    assert all(0 <= c - often[w] <= error * total for w, c in got.items())
    assert approx.frequent_items(df.limit(0), "item", 0.1).count() == 0
