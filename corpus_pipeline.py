"""From raw documents to training sequences, in five stages.

Toxic documents go, one of each group of near-duplicates stays, passages that occur more than
once are cut out, documents with benchmark passages go, and the rest is packed. Each stage gets
what its predecessor kept, written as Parquet and read again, so a lost executor costs no more
than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import decontamination, packing, queries, repeats, simhash, toxicity
from logweave.session import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected toxicity grade is low, by a model learned from the labelled ones."""
    model = toxicity.train(docs, queries.table(spark, sf_dir, "labels"))
    return toxicity.with_severity(docs, model).where(F.col("severity") < queries.TOXIC_FROM).drop("severity")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the 200-byte passages that occur more than once.

    A character of which only a part was cut goes as a whole. `n_chars` is counted anew.
    """
    cut = repeats.remove_repeats(docs, whole_characters=True).withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def reject_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    marked = decontamination.mark_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))
    return marked.where("n_items = 0").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences, none over 2048 tokens and none with tokens of two documents."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", reject_toxic),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", reject_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's `documents`."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
