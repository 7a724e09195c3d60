"""All five stages from raw documents to training sequences, on texts made up for the test."""

import random

import numpy as np

import corpus_pipeline
from tests.llm.test_text_operators import tokenizer, words


def test_all_stages_on_small_tables(spark, scratch_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer().rsplit("/", 1)[0])
    r = random.Random(8)
    clean = [words(r, 80) for _ in range(60)]
    toxic = [words(r, 20) + " vile hateful insult " * 3 + words(r, 20) for _ in range(60)]
    item, passage = words(r, 30), words(r, 60)
    texts = [*clean, *toxic, clean[0], clean[1] + " end", words(r, 40) + " " + item, f"{words(r, 50)} {passage}", f"{words(r, 50)} {passage}", None, ""]
    docs = [(i, t, "en", "made-up", len(t or "")) for i, t in enumerate(texts)]
    labels = [(i, 1, int(60 <= i < 120)) for i in range(120) if i % 3]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {x.doc_id for x in rows}
    assert not kept & {*range(60, 120)} and 122 not in kept  # toxic ones and the leak
    assert len(kept & {0, 120}) == 1 and {*range(2, 60), 123, 124} <= kept
    tokens = {i: sum(x.length for x in rows if x.doc_id == i) for i in kept}
    assert all(tokens[x.doc_id] == x.doc_tokens and len(np.frombuffer(x.ids, "<u4")) == x.length for x in rows)
