"""Language identification by naive Bayes over hashed character n-grams.

Counts of n-grams by language come from a bounded sample of labelled texts. The logarithms of
their probabilities are one small matrix that goes to every task, where numpy sums its rows
over a text's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from logweave.llm.sampling import sample_by_class

_BITS = 15
_LETTER = regex.compile(r"\p{L}")
#: Characters worked on at once, which bounds memory on very long texts.
_BLOCK = 1 << 20
UNKNOWN = "und"


def hashed_ngrams(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all runs of two and three characters, in blocks."""
    for at in range(0, len(text), _BLOCK):
        codes = np.frombuffer(text[max(0, at - 2) : at + _BLOCK].lower().encode("utf-32-le", "replace"), np.uint32)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
        triples = pairs[:-1] * np.uint32(0x85EBCA77) + codes[2:]
        for grams in (pairs[1 if at else 0 :], triples):
            yield (grams * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - _BITS)


@dataclass(frozen=True)
class LanguageModel:
    """`weights` has a row for each n-gram bucket and a column for each of `languages`."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; `und` and 0 for a text without letters."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for grams in hashed_ngrams(text):
            total += self.weights[grams].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.minimum(total - total[best], 0)).sum())


def train(labelled: DataFrame, *, per_language: int = 1000) -> LanguageModel:
    """Learn from the columns `text` and `lang`.

    About `per_language` texts of each language are used, whole. Rows in which either is null
    don't count; without any, the model answers `und`. All languages are held equally likely
    beforehand.
    """
    rows = labelled.where("text is not null and lang is not null")
    sample, counts = sample_by_class(rows, "lang", per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                own = totals.setdefault(lang, np.zeros(1 << _BITS, np.int64))
                for grams in hashed_ngrams(text.as_py()):
                    own += np.bincount(grams, minlength=1 << _BITS)
        if totals:
            yield pa.RecordBatch.from_pydict({"lang": list(totals), "grams": pa.array([x.tolist() for x in totals.values()], pa.list_(pa.int64()))})

    # a sampled language has a bounded number of rows and meets in one task
    found = {r["lang"]: r["grams"] for r in sample.select("lang", "text").repartition("lang").mapInArrow(count, "lang string, grams array<long>").collect()}
    languages = tuple(sorted(x for x in counts if x in found))
    if not languages:
        return LanguageModel((), np.zeros((1 << _BITS, 0), np.float32))
    table = np.array([found[x] for x in languages], np.float64).T + 0.5
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """`doc_id, lang_pred, score` of every row, from the text alone."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = [own.predict(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
