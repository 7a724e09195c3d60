"""Columns of the input come through every operator, whatever their names."""

from __future__ import annotations

import pytest

from logweave.llm import decontamination, repeats, simhash
from logweave.llm.url_filters import UrlRule, filter_urls

#: Names that operators use inside, and some that need quoting.
NAMES = [
    "_row", "row", "_key", "key", "text_key", "found", "spans", "place", "trigger", "count", "doc_id", "component_id", "fingerprint",
    "input_0", "input_1", "_address", "_ranked", "address", "words", "a.b", "c`d",
]
PASSAGE = " ".join(f"word{i}" for i in range(60))


def _rows(spark, column):
    """Made-up texts that share a long passage, each row with its own value in every other column."""
    texts = [PASSAGE + " one two three", "four five six " + PASSAGE, "nothing in common with the others", None]
    rows = [(*(f"{name} {i}" for name in NAMES), text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join("`" + n.replace("`", "``") + "` string" for n in [*NAMES, column]))


OPERATORS = {
    "near-duplicates": ("text", simhash.drop_near_duplicates),
    "repeats": ("text", repeats.remove_repeats),
    "benchmark": ("text", lambda rows: decontamination.mark_contaminated(rows, rows.sparkSession.createDataFrame([(1, PASSAGE)], "item_id long, text string"))),
    "addresses": ("url", lambda rows: filter_urls(rows, [UrlRule("com/", "allow")])),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_column_keeps_its_values(spark, name):
    column, operator = OPERATORS[name]
    given = _rows(spark, column)
    result = operator(given)
    assert result.columns[: len(given.columns)] == given.columns
    got = {tuple(r)[: len(given.columns)] for r in result.collect()}
    assert got == {tuple(r) for r in given.collect()}


def test_rows_that_differ_in_where_a_null_is_are_not_taken_for_copies(spark):
    rows = spark.createDataFrame([(None, "a b c d"), ("a b c d", None)], "title string, text string")
    assert simhash.drop_near_duplicates(rows).count() == 2
