"""Related documents against their SQL statement and brute force."""

import math
import random
from collections import Counter

import pytest

from tallyflow.operators import similarity
from tallyflow.plans import vocabulary as V
from tallyflow.sources.tables import new_work_dir

from .conftest import assert_same_rows, duck


@pytest.mark.parametrize("tables", ["mid_dir", "odd_dir"])
def test_related_documents_equal_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(V.related_documents_job(spark, folder), duck(V.RELATED_DOCUMENTS_SQL, folder))


def closest(docs, k):
    held = Counter(w for words in docs.values() for w in set(words))
    weights = {f: {w: n * math.log(len(docs) / held[w]) for w, n in Counter(words).items()} for f, words in docs.items()}
    norms = {f: math.sqrt(sum(x * x for x in v.values())) for f, v in weights.items()}
    out = set()
    for f, v in weights.items():
        near = []
        for g, u in weights.items():
            if f != g and norms[f] and norms[g]:
                cosine = round(sum(x * u.get(w, 0) for w, x in v.items()) / (norms[f] * norms[g]), 6)
                if cosine > 0:
                    near.append((-cosine, g))
        out |= {(f, i + 1, g, -c) for i, (c, g) in enumerate(sorted(near)[:k])}
    return out


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(set(found)) == len(found)
    return {(f, rank, g, round(c, 6)) for f, rank, g, c in found}


@pytest.mark.parametrize("first_words", [1, 20])
def test_closest_documents_equal_brute_force(spark, monkeypatch, first_words):
    monkeypatch.setattr(similarity, "FIRST_WORDS", first_words)
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(80)]
    frequency = [1 / (i + 1) for i in range(80)]
    docs = {f"d{i:03d}": ["all", *rng.choices(vocabulary, frequency, k=rng.randint(1, 60))] for i in range(90)}
    # Copies, a document of words that nobody else uses and a copy of it, and one of the common word only.
    docs |= {f"c{i}": docs["d003"] for i in range(6)} | {"e1": docs["d004"], "alone": ["all", "x"], "twin-a": ["all", "y"], "twin-b": ["all", "y"], "flat": ["all"]}
    counts = spark.createDataFrame([(f, w, n) for f, words in docs.items() for w, n in Counter(words).items()], "source_file string, word string, count long")
    got = rows(similarity.closest_documents(counts, 3))
    assert got == closest(docs, 3)
    assert {r[0] for r in got}.isdisjoint({"alone", "flat"}) and ("twin-a", 1, "twin-b", 1.0) in got


def test_nothing_to_compare(spark):
    schema = "source_file string, word string, count long"
    assert similarity.closest_documents(spark.createDataFrame([], schema)).count() == 0
    assert similarity.closest_documents(spark.createDataFrame([("a", "x", 1), ("b", "x", 2)], schema)).count() == 0


def test_many_blocks_and_tiles_give_the_same_documents(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SMALL_BLOCK", 200)
    monkeypatch.setattr(similarity, "TILE", 7)
    monkeypatch.setattr(similarity, "FIRST_WORDS", 5)
    rng = random.Random(3)
    docs = {f"d{i:03d}": rng.choices([f"w{j}" for j in range(40)], k=rng.randint(1, 30)) for i in range(80)}
    counts = spark.createDataFrame([(f, w, n) for f, words in docs.items() for w, n in Counter(words).items()], "source_file string, word string, count long")
    assert rows(similarity.closest_documents(counts, 3)) == closest(docs, 3)


def test_pairs_of_documents_are_not_stored(spark, monkeypatch):
    root = new_work_dir(spark, "t-related")
    monkeypatch.setattr(similarity, "new_work_dir", lambda *_: root)
    rng = random.Random(5)
    counts = [(f"d{i:03d}", f"w{w}", 1) for i in range(200) for w in rng.sample(range(40), 10)]
    found = similarity.closest_documents(spark.createDataFrame(counts, "source_file string, word string, count long"))
    assert found.count() == 200 * 5
    stored = spark.read.option("recursiveFileLookup", "true").schema("doc string").parquet(root)
    assert stored.count() < 2 * len(counts)
