"""Toxicity grades by cumulative-link ordinal regression over words and word beginnings.

Severity grades are ordered: 0 is harmless, higher is worse. One weight per feature is shared by
all grades, and a threshold between each grade and the next turns a text's sum of weights into
the probability of each grade. Features are words and their first letters (so that endings don't
hide a stem); only those that go with severity in the labelled sample are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from logweave.llm.sampling import sample_by_class
from logweave.llm.slices import text_parts
from logweave.session import materialize

_WORD = re.compile(r"\w+")
_STEMS = (4, 5, 6)
#: Characters worked on at once.
_BLOCK = 1 << 20


def _words(text: str | None) -> set[str]:
    words: set[str] = set()
    text = text or ""
    for at in range(0, len(text), _BLOCK):
        words.update(_WORD.findall(text[at : at + _BLOCK].lower()))
    return words


def features(text: str | None) -> set[str]:
    """The distinct words of a text, and with an asterisk the beginnings of longer ones."""
    words = _words(text)
    return words | {w[:n] + "*" for w in words for n in _STEMS if len(w) >= n}


@dataclass(frozen=True)
class ToxicityModel:
    """P(grade > k) is the logistic function of the weights of a text's features less `thresholds[k]`."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def severity(self, text: str | None) -> float:
        """The expected grade."""
        words = _words(text)
        total = sum(self.weights[w] for w in words & self.weights.keys())
        for n, stems in self._stems.items():
            total += sum(stems[x] for x in {w[:n] for w in words} & stems.keys())
        return float(sum(1 / (1 + np.exp(min(t - total, 500))) for t in self.thresholds))

    @cached_property
    def _stems(self) -> dict[int, dict[str, float]]:
        """Weights of word beginnings, by length."""
        return {n: {x[:n]: w for x, w in self.weights.items() if len(x) == n + 1 and x[n] == "*"} for n in _STEMS}


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, weights: np.ndarray, n_features: int, n_grades: int, *, ridge: float = 1e-5, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and thresholds that make the grades likeliest (Adam on all rows).

    `rows` holds the feature numbers of each text, `weights` how much each text counts.
    """
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    columns = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    w = np.zeros(n_features)
    above = grades[:, None] > np.arange(n_grades - 1)[None, :]
    share = (weights[:, None] * above).sum(axis=0) / weights.sum()
    first = -np.log(np.clip(share, 1e-6, 1 - 1e-6) / np.clip(1 - share, 1e-6, 1))
    # thresholds rise by the exponential of a step, so they stay in order
    steps_up = np.log(np.maximum(np.diff(first), 1e-3))
    state = np.concatenate([w, first[:1], steps_up])
    m, v = np.zeros_like(state), np.zeros_like(state)
    weights = weights / weights.sum()
    for step in range(1, steps + 1):
        w, rises = state[:n_features], np.exp(state[n_features + 1 :])
        t = state[n_features] + np.concatenate([[0.0], np.cumsum(rises)])
        z = np.bincount(at, w[columns], len(rows))[:, None] - t[None, :]
        p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        # grade k lies between thresholds k-1 and k
        upper = np.concatenate([np.ones((len(rows), 1)), p], axis=1)
        lower = np.concatenate([p, np.zeros((len(rows), 1))], axis=1)
        each = np.arange(len(rows))
        likely = np.maximum(upper[each, grades] - lower[each, grades], 1e-9)
        slope = p * (1 - p)
        dz = np.zeros_like(z)
        has_low, has_high = grades > 0, grades < n_grades - 1
        dz[each[has_low], grades[has_low] - 1] += (slope[each[has_low], grades[has_low] - 1] / likely[has_low])
        dz[each[has_high], grades[has_high]] -= (slope[each[has_high], grades[has_high]] / likely[has_high])
        dz *= weights[:, None]
        dw = np.bincount(columns, dz.sum(axis=1)[at], n_features) - ridge * w
        dt = -dz.sum(axis=0)
        gradient = np.concatenate([dw, [dt.sum()], [dt[k + 1 :].sum() * rises[k] for k in range(len(rises))]])
        m = 0.9 * m + 0.1 * gradient
        v = 0.99 * v + 0.01 * gradient**2
        state = state + 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return state[:n_features], state[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(state[n_features + 1 :]))])


def train(documents: DataFrame, labels: DataFrame, *, grade: str = "toxic", per_grade: int = 4000, max_features: int = 2000) -> ToxicityModel:
    """Learn from the texts of `documents` that `labels` (`doc_id` and whole numbers from 0 in `grade`) covers.

    About `per_grade` texts of each grade are used, each counted by its grade's share of all
    labels. Features that fewer than three texts have, or that don't clearly go with severity, are
    dropped; at most `max_features` stay. Null grades and texts don't count. With fewer than two
    grades nothing can be learned, and every text gets the one grade there is, or 0.
    """
    known = labels.select("doc_id", F.col(grade).cast("int").alias("grade")).where("doc_id is not null and grade is not null").distinct()
    sample, counts = sample_by_class(known, "grade", per_grade)
    if len(counts) < 2:
        return ToxicityModel({}, (-1e9,) * max([0, *counts]))
    texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            own = [list(features(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(own, pa.list_(pa.string()))], ["grade", "features"])

    marked = materialize(texts.select("grade", "text").mapInArrow(found, "grade int, features array<string>"), "toxicity_sample")
    seen = {r["grade"]: r["n"] for r in marked.groupBy("grade").agg(F.count("*").alias("n")).collect()}
    n = sum(seen.values())
    if len(seen) < 2:
        return ToxicityModel({}, (-1e9,) * max([0, *seen]))
    # for each threshold, by how many standard errors the texts with a feature pass it more or less often
    above = {t: sum(k for g, k in seen.items() if g > t) / n for t in range(max(seen))}
    passed = [F.count(F.when(F.col("grade") > t, 1)).alias(f"above{t}") for t in above]
    strength = [
        F.abs(F.col(f"above{t}") - F.col("n") * p) / F.sqrt(F.col("n") * p * (1 - p) * F.greatest(1 - F.col("n") / n, F.lit(1e-6)))
        for t, p in above.items() if 0 < p < 1
    ]
    best = (
        marked.select("grade", F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("n"), *passed)
        .where("n >= 3").withColumn("strength", F.array_max(F.array(*strength))).where("strength >= 4.5").orderBy(F.desc("strength"), "feature").limit(max_features)
    )
    names = sorted(r["feature"] for r in best.collect())
    number = {x: i for i, x in enumerate(names)}
    kept = marked.select("grade", F.array_intersect("features", F.array(*[F.lit(x) for x in names]).cast("array<string>")).alias("features")).collect()
    rows = [np.array([number[x] for x in r["features"]], np.int64) for r in kept]
    grades = np.array([r["grade"] for r in kept], np.int64)
    each = np.array([counts[g] / seen[g] for g in grades.tolist()])
    w, thresholds = fit_ordinal(rows, grades, each, len(names), int(grades.max()) + 1)
    return ToxicityModel({x: float(w[i]) for x, i in number.items()}, tuple(map(float, thresholds)))


def grade_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """`doc_id` and `severity`, the expected grade, of every row; a null text is like an empty one."""
    return with_severity(documents.select("doc_id", "text"), model).select("doc_id", "severity")


def with_severity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of `documents`, with `severity` (replacing a column of that name)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop("severity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in text_parts(batches):
            found = pa.array([own.severity(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "severity"])

    return rows.mapInArrow(run, StructType(list(rows.schema.fields)).add("severity", DoubleType()))
