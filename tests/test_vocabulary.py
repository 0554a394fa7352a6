"""Word queries against their SQL statements and brute force."""

import os
import random
from collections import Counter

import pytest

from tallyflow.plans import vocabulary as V
from tallyflow.sources.tables import new_work_dir

from .conftest import assert_same_rows, duck


@pytest.mark.parametrize("query,sql", [(V.concordance_job, V.CONCORDANCE_SQL), (V.spelling_suggestion_job, V.MISSPELT_WORDS_SQL)],
                         ids=["concordance", "spelling"])
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_query_equals_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(query(spark, folder), duck(sql, folder))


def lines_table(spark, lines):
    root = new_work_dir(spark, "t-vocabulary")
    spark.createDataFrame(lines, "source_file string, line_no long, line string").write.parquet(os.path.join(root, "corpus_lines.parquet"))
    return root


def test_contexts_run_over_lines_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(V, "BLOCK_LINES", 4)
    rng = random.Random(2)
    # Made-up lines of no to four words in three documents.
    docs = {f: [[rng.choice(["can", "cannot", "a", "b", "c"]) for _ in range(rng.choice([0, 0, 1, 2, 4]))] for _ in range(60)] for f in "xyz"}
    root = lines_table(spark, [(f, i + 1, " ".join(line)) for f, text in docs.items() for i, line in enumerate(text)])
    want = set()
    for f, text in docs.items():
        flat = [(i + 1, j + 1, w) for i, line in enumerate(text) for j, w in enumerate(line)]
        said = [w for *_, w in flat]
        want |= {(f, i, j, " ".join(said[max(0, at - 3):at]), w, " ".join(said[at + 1:at + 4])) for at, (i, j, w) in enumerate(flat) if w == "can"}
    got = V.concordance_job(spark, root, "can", 3).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def slips(word, letters):
    cut = range(len(word) + 1)
    return ({word[:i] + c + word[i:] for i in cut for c in letters} | {word[:i] + word[i + 1:] for i in cut[:-1]}
            | {word[:i] + c + word[i + 1:] for i in cut[:-1] for c in letters}
            | {word[:i] + word[i + 1] + word[i] + word[i + 2:] for i in cut[:-2]}) - {word, ""}


def test_suggestions_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abé東", k=rng.randint(1, 4))) for _ in range(60)]
    said = [w.upper() if rng.random() < 0.2 else w for w in words for _ in range(rng.choice([1, 2, 12, 150]))]
    counts = Counter(w.lower() for w in said)
    want = set()
    for word, n in counts.items():
        near = [(-counts[s], s) for s in slips(word, "abé東") if counts.get(s, 0) >= 10 * n]
        if near:
            want.add((word, n, min(near)[1], -min(near)[0]))
    got = V.spelling_suggestion_job(spark, lines_table(spark, [("f", i, w) for i, w in enumerate(said)])).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)
