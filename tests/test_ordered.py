"""The distributed running maximum equals a brute-force computation."""

import random

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import ordered


@pytest.mark.parametrize("chunk", [3, 3600])
def test_running_max_matches_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(ordered, "CHUNK_BLOCKS", chunk)
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), f"id{i:04d}", rnd.randint(-1000, 10**12)) for i in range(400)]
    df = spark.createDataFrame(rows, "t long, id string, v long").repartition(7)
    got = {r["id"]: r["prev"] for r in ordered.exclusive_running_max(df, ["t", "id"], "v", F.floor(F.col("t") / 2), "prev").collect()}
    best = None
    for t, i, v in sorted(rows):
        assert got[i] == best, (i, got[i], best)
        best = v if best is None else max(best, v)
