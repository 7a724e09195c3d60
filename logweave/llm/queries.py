"""The training-text operators applied to the tables of a data folder.

A folder holds `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text), `pages` (page_id, url, html) and `conversations` (conv_id,
turn, role, text), one Parquet table each. Every function takes (spark, data_dir).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import chat_format, decontamination, filter_audit, jaccard_join, language_id, packing, repeats, sharding, simhash, toxicity, turn_repair
from logweave.llm.url_filters import UrlRule, filter_urls

#: Sites and languages to take pages from.
SITE_RULES = (
    UrlRule("com/", "allow"), UrlRule("example.com/en/", "block"), UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"), UrlRule("net/fr/", "block"),
)
#: Where no site rule fits: host names of link farms and pill shops.
SPAM_RULES = tuple(UrlRule(x, "block") for x in ("*spam-farm.*", "*-pills.*", "*-casino.*", "*-casino-*"))

SHARDS = 24
#: Texts whose expected grade is this high are rejected.
TOXIC_FROM = 0.5

#: A: short texts, B: few distinct words, C: many capitals, D: odd signs, E: texts seen before.
AUDITED_FILTERS = "ABCDE"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, by site rules and else by spam patterns."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, SITE_RULES, fallback=SPAM_RULES).select("page_id", "host", "path", "rule", "verdict", "fallback_rule")


def format_and_digest(conversations: DataFrame) -> DataFrame:
    """Each conversation formatted for training, read back from the output and summed up.

    `turns_sha256` covers role, newline, text, newline of every turn; `loss_chars` and
    `loss_sha256` the texts to learn from; `formatted_chars` the whole output.
    """

    def start() -> dict:
        return {"n": 0, "turns": hashlib.sha256(), "loss": hashlib.sha256(), "loss_chars": 0, "chars": 0}

    def add(state: dict, row: dict) -> None:
        if row["rewrites"] or row["start"] != state["chars"]:
            raise ValueError("the template changes earlier turns")
        for role, text in chat_format.read_turns(row["piece"]):
            state["n"] += 1
            state["turns"].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
        learned = chat_format.unescape(row["piece"][row["learn_from"] : row["learn_to"]])
        state["loss"].update(learned.encode("utf-8", "replace"))
        state["loss_chars"] += len(learned)
        state["chars"] += len(row["piece"])

    def finish(state: dict) -> dict:
        return {
            "n_turns": state["n"], "turns_sha256": state["turns"].hexdigest(), "loss_chars": state["loss_chars"],
            "loss_sha256": state["loss"].hexdigest(), "formatted_chars": state["chars"],
        }

    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return chat_format.fold_conversations(chat_format.format_conversations(conversations), start, add, finish, schema)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tokens of each document go to which training sequence, with a checksum of the ids."""
    packed = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte passages that occur more than once."""
    cut = repeats.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates that it belongs to."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard of near equal bytes and a slot in it for each document; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    placed = sharding.assign_shards(rows, SHARDS, size=F.col("size"), group=F.col("text_key"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language from its text, learned from three quarters of the documents."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(documents.where(~held_out))
    return language_id.identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is expected to be, and whether that is too much."""
    documents = table(spark, data_dir, "documents")
    model = toxicity.train(documents, table(spark, data_dir, "labels"))
    return toxicity.grade_documents(documents, model).withColumn("toxic", F.col("severity") >= TOXIC_FROM)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds benchmark passages, of how many items, and the first of them."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_contaminated(documents, table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "item_id")


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order in which they can run."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    text = F.coalesce("text", F.lit(""))
    conditions = {"A": filter_audit.few_words(text), "B": filter_audit.few_distinct_words(text), "C": filter_audit.many_capitals(text), "D": filter_audit.odd_signs(text)}
    marks = {"good": labels.where("quality = 1"), "toxic": labels.where("toxic = 1")}
    counts = filter_audit.failure_counts(documents, conditions, F.coalesce("source", F.lit("")), marks)
    return filter_audit.audit_orders(counts, AUDITED_FILTERS, list(marks)).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley",
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document, linked by five-word sequences of which four fifths are shared."""
    return jaccard_join.similar_groups(table(spark, data_dir, "documents"))


def repair_and_digest(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """What was wrong with each conversation of `ids`, and its cheapest repair, summed up.

    `gaps` counts missing turn numbers; `blank`, `duplicate` and `truncated` rows by their first
    fault; `illegal` neighbours whose roles can't follow each other. `audit` lists the edits, and
    `repaired_sha256` covers `role:text` of the repaired turns, one a line.
    """

    def start() -> dict:
        return {"turns": [None, None, 0], "faults": dict.fromkeys(("blank", "duplicate", "truncated"), 0), "illegal": 0, "cost": 0, "audit": [], "last": None, "digest": hashlib.sha256(), "lines": 0}

    def add(state: dict, row: dict) -> None:
        edit, fault = row["edit"], row["fault"]
        state["audit"].append(edit)
        state["cost"] += turn_repair.COSTS[edit]
        if edit != turn_repair.INSERT:
            if fault:
                state["faults"][fault] += 1
                state["cost"] += turn_repair.CUT_OFF if fault == "truncated" and edit != turn_repair.DELETE else 0
            initial = row["old_role"][:1]
            state["illegal"] += state["last"] is not None and state["last"] + initial not in ("su", "ua", "au")
            state["last"] = initial
            if row["turn"] == row["turn"] and row["turn"] is not None:
                low, high, distinct = state["turns"]
                state["turns"] = [row["turn"] if low is None else low, row["turn"], distinct + (row["turn"] != high)]
        if edit != turn_repair.DELETE:
            state["digest"].update(("\n" * (state["lines"] > 0) + f"{row['role']}:{row['text']}").encode("utf-8", "replace"))
            state["lines"] += 1

    def finish(state: dict) -> dict:
        low, high, distinct = state["turns"]
        return {
            "gaps": 0 if low is None else int(high - low + 1 - distinct), **state["faults"], "illegal": state["illegal"],
            "cost": state["cost"], "audit": "".join(state["audit"]), "repaired_sha256": state["digest"].hexdigest(),
        }

    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = ", ".join(f"{c} long" for c in numbers) + ", audit string, repaired_sha256 string"
    found = chat_format.fold_conversations(turn_repair.repair_conversations(conversations), start, add, finish, schema)
    return ids.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
    )
