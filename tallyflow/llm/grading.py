"""Grading documents with an ordinal regression on hashed text.

One weight per hashed text feature gives a document its place on a single scale, and ordered
thresholds cut the scale into grades: P(grade <= k) = sigmoid(threshold_k - place). Expected
grade and the probability of the top grades rank and select documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallyflow.llm.common import hashed_sample

FEATURES = 1 << 18
#: At most this many labelled documents fit the model, read whole.
FIT_ROWS = 20_000
_LETTERS = re.compile(r"[^\W\d_]+")


@lru_cache(maxsize=1 << 18)
def word_features(word: str) -> tuple[int, int]:
    """Hashed feature of a word's letters in lower case, and of the signs and capitals around them."""
    shape = _LETTERS.sub("A" if len(word) > 3 and word.isupper() else "a", word)
    letters = "".join(_LETTERS.findall(word)).lower()
    return (xxhash.xxh32_intdigest(letters) % FEATURES, xxhash.xxh32_intdigest("shape " + shape[-4:]) % FEATURES)


def text_features(text: str | None) -> np.ndarray:
    """The hashed features present in a text, each once. An empty text has the one of no words."""
    words = (text or "").split()
    found = {f for word in set(words) for f in word_features(word)}
    echoes = sum(map(str.__eq__, words, words[1:]))
    found.add(xxhash.xxh32_intdigest(f"echoes {min(9, 10 * echoes // max(1, len(words)))}") % FEATURES)
    return np.fromiter(found, np.int64, len(found))


class OrdinalModel:
    """Cumulative-link logistic regression over sets of hashed features."""

    def __init__(self, grades: int):
        self.weights = np.zeros(FEATURES)
        self.cuts = np.linspace(-2.0, 0.0, grades - 1)

    def fit(self, rows: list[np.ndarray], grade: np.ndarray, steps: int = 300, rate: float = 0.05,
            ridge: float = 1e-4, least_link: float = 4.0) -> OrdinalModel:
        """Minimise the negative log-likelihood with Adam over all rows at once.

        Features that occur in every grade about as often as chance has it, within ``least_link``
        standard errors, keep weight 0: they would only memorise the sample.
        """
        grade = np.asarray(grade)
        cell, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        counts, linked = np.bincount(cell, minlength=FEATURES), np.zeros(FEATURES, bool)
        for share, mine in ((np.mean(grade == g), grade[row] == g) for g in np.unique(grade)):
            excess = np.bincount(cell, mine, FEATURES) - share * counts
            linked |= np.abs(excess) > least_link * np.sqrt(share * (1 - share) * counts)
        linked = linked[cell]
        used, cell = np.unique(cell[linked], return_inverse=True)
        row = row[linked]
        n, k = len(used), len(self.cuts)
        # Parameters: a weight per feature, the lowest cut, and logarithms of the gaps above it.
        x = np.concatenate([np.zeros(n), self.cuts[:1], np.log(np.diff(self.cuts))])
        mean, square = np.zeros_like(x), np.zeros_like(x)
        for step in range(1, steps + 1):
            place = np.bincount(row, x[cell], len(rows))
            cuts = np.concatenate([[-np.inf], np.cumsum([x[n], *np.exp(x[n + 1:])]), [np.inf]])
            upper, lower = _sigmoid(cuts[grade + 1] - place), _sigmoid(cuts[grade] - place)
            inside = 1 / np.maximum(upper - lower, 1e-9)
            up, down = inside * upper * (1 - upper), inside * lower * (1 - lower)
            cut_slope = np.bincount(grade, -up, k + 1)[:k] + np.bincount(grade, down, k + 1)[1:]
            above = np.cumsum(cut_slope[::-1])[::-1]
            slope = np.concatenate([np.bincount(cell, (up - down)[row], n), above[:1], above[1:] * np.exp(x[n + 1:])]) / len(rows)
            slope[:n] += ridge * x[:n]
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
            x = x - rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        self.weights[used] = x[:n]
        self.cuts = np.cumsum([x[n], *np.exp(x[n + 1:])])
        return self

    def at_least(self, rows: list[np.ndarray]) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..., one row per document."""
        place = np.array([self.weights[r].sum() for r in rows])
        return _sigmoid(place[:, None] - self.cuts[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def grade_documents(df: DataFrame, labels: DataFrame, identity: str, text: str = "text",
                    least: float = 0.5) -> DataFrame:
    """(``identity``, ``expected_grade``, ``p_top``, ``kept``) of every row of ``df``.

    ``labels`` holds ``identity`` and an integer ``grade`` from 0 (worst); null ones are left out. The
    model is fitted on at most ``FIT_ROWS`` labelled documents with the lowest identity hash and
    scores whole texts. ``kept`` means that the top grade has probability ``least`` or more. Null and
    empty texts are graded as texts without words. With fewer than two grades among the labels
    there is nothing to tell apart: every document has the one grade and is kept.
    """
    chosen = hashed_sample(labels.select(identity, "grade").dropna().dropDuplicates([identity]), identity, FIT_ROWS)
    sample = df.select(identity, text).join(chosen, identity)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(x.as_py()).astype("<i4").tobytes() for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["features", "grade"])

    fit = sample.select(text, sample["grade"].cast("int")).mapInArrow(featured, "features BINARY, grade INT").toPandas()
    grades = int(fit["grade"].max()) + 1 if len(fit) else 1
    model = None
    if fit["grade"].nunique() > 1:
        model = OrdinalModel(grades).fit([np.frombuffer(x, "<i4") for x in fit["features"]], fit["grade"].to_numpy())

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tail = np.full((batch.num_rows, 1), 1.0) if model is None else model.at_least(
                [text_features(x.as_py()) for x in batch.column(1)]).reshape(batch.num_rows, -1)
            expected = tail.sum(1) if model else np.full(batch.num_rows, grades - 1.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(expected), pa.array(tail[:, -1]), pa.array(tail[:, -1] >= least)],
                [identity, "expected_grade", "p_top", "kept"])

    kind = df.schema[identity].dataType.simpleString()
    return df.select(identity, text).mapInArrow(graded, f"`{identity}` {kind}, expected_grade DOUBLE, p_top DOUBLE, kept BOOLEAN")
