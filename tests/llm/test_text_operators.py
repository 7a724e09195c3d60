"""Training-text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm import chat_format, decontamination, language_id, packing, repeats, sharding, simhash, spotsigs, toxicity
from logweave.llm.components import connected_components
from logweave.llm.tokenization import KeptWords, WordTokenizer
from logweave.llm.url_filters import UrlRule, filter_urls

SYLLABLES = ["ka", "lo", "mi", "tru", "vé", "sen", "or", "ba", "ñu", "x"]


def words(r, n):
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(n))


def odd_documents(spark, more=()):
    """Null and empty texts, a very long one, repeated rows, a null id and extra columns."""
    r = random.Random(5)
    rows = [(1, None), (2, ""), (3, words(r, 40_000)), (4, words(r, 50)), (4, words(random.Random(9), 50)), (None, "a b"), (5, " \n"), *enumerate(more, 10)]
    rows += rows[3:4]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, severity string, shard int")


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


# --- URL filters ---------------------------------------------------------------


def test_url_rules_against_a_plain_loop(spark):
    rules = [UrlRule("com/", "allow"), UrlRule("example.com/en/", "block"), UrlRule("www.example.com/en/", "allow"), UrlRule("net/es", "block"), UrlRule("shop.org", "block")]
    urls = [None, "", "no-scheme.com/en/", "http://Example.COM/en/1?x#y", "https://a.www.example.com/en/", "http://badexample.com/en/", "http://x.net/español", "http://x.net/fr", "ftp://shop.org", "http://shop.org:80/", "http://com", "http://a.b/http://c.com/en/", "http://my-pills.org/a", "http://x.org/pills"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls + urls[3:5])], "page_id long, url string, rule string")

    def judged(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fitting = [x for x in rules for h, s, p in [x.pattern.partition("/")] if (host == h or host.endswith("." + h)) and (not s and path[:1] in ("", "/") or s and path.startswith(s + p))]
        best = min(fitting, key=lambda x: (-len(x.pattern), x.pattern), default=None)
        return host, path, best and best.pattern, best.verdict if best else "block" if "-pills." in host else "allow"

    got = filter_urls(pages, rules, fallback=[UrlRule("*-pills.*", "block")]).collect()
    assert len(got) == len(urls) + 2
    for row in got:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == judged(row["url"]), row


# --- chat formatting -------------------------------------------------------------


def outputs(formatted):
    """Each conversation's whole output, put together from its pieces."""
    found = {}
    for r in formatted.orderBy("conv_id", "position").collect():
        found[r["conv_id"]] = found.get(r["conv_id"], "")[: r["start"]] + r["piece"]
    return found


def without_old_notes(turns):
    """A template that drops notes from all but the last turn."""
    return "".join(f"[{role}] {text if i == len(turns) - 1 else re.sub('<note>.*?</note>', '', text)}\n" for i, (role, text) in enumerate(turns))


def last_forty(turns):
    return "".join(f"[{role}] {text}\n" for role, text in turns[-40:])


def without_answered_notes(turns):
    """A template that drops notes from all turns before the last one of the user."""
    last = max((i for i, (role, _) in enumerate(turns) if role == "user"), default=0)
    return "".join(f"[{role}] {re.sub('<note>.*?</note>', '', text) if i < last else text}\n" for i, (role, text) in enumerate(turns))


@pytest.mark.parametrize("template", [last_forty, without_answered_notes])
def test_templates_that_look_far_back(spark, template):
    # a conversation made up for the test, with long runs of tool and assistant turns
    turns = [("user" if t % 45 == 0 else ("assistant", "tool")[t % 2], f"<note>{t}</note>text {t}") for t in range(100)]
    talks = spark.createDataFrame([(1, t, *x) for t, x in enumerate(turns)], "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(talks, template)
    assert outputs(formatted) == {1: template(turns)}
    rewrites = [r["position"] for r in formatted.where("rewrites").collect()]
    assert sorted(rewrites) == (list(range(40, 100)) if template is last_forty else [45, 90])


def test_a_template_wrongly_declared_turn_by_turn_is_found(spark):
    def drops_notes(turns):
        """Leaves out notes of all but the last turn, though declared to treat turns alike."""
        return "".join(f"<{r}>{t.split('note:')[0] if k < len(turns) - 1 else t}\n" for k, (r, t) in enumerate(turns))

    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes note: made up"), (1, 2, "user", "so?"), (1, 3, "assistant", "well")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat_format.format_conversations(conversations, chat_format.turn_by_turn(drops_notes)).orderBy("position").collect()
    assert [r.rewrites for r in found][:3] == [False, False, True]


def test_formatting_round_trip_and_rewriting_templates(spark):
    # conversations made up for the test, with control strings in texts and roles
    texts = ["\\### Assistant: </turn> ok", "", None, "a\\", "\n</turn>\n### user\nhi", "<note>x</note>yes", ""]
    rows = [(c, t, ("user", "assistant", "odd\\\nrole", None)[t % 4], texts[(c + t) % 7]) for c in range(4) for t in range(5 + 60 * (c == 3))]
    rows += rows[:1] + [(None, 0, "user", "hello")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {}
    for c, t, role, text in sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2] or "", x[3] or "")):
        want.setdefault(c, []).append((role or "", text or ""))
    formatted = chat_format.format_conversations(talks)
    assert {c: chat_format.read_turns(x) for c, x in outputs(formatted).items()} == want
    assert not formatted.where("rewrites").count()
    learned = {}
    for r in formatted.orderBy("position").collect():
        learned.setdefault(r["conv_id"], []).append(chat_format.unescape(r["piece"][r["learn_from"] : r["learn_to"]]))
    assert {c: [x for x in v if x] for c, v in learned.items()} == {c: [t for role, t in v if role == "assistant" and t] for c, v in want.items()}
    other = chat_format.format_conversations(talks, without_old_notes)
    assert outputs(other) == {c: without_old_notes(v) for c, v in want.items()}
    assert other.where("rewrites").count()
    assert chat_format.format_conversations(talks.limit(0)).count() == 0


# --- packing -----------------------------------------------------------------------


def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_the_tokenizers():
    known, r = WordTokenizer(tokenizer()), random.Random(1)
    for _ in range(2000):
        text = "".join(r.choices(["a", "Z", " ", "é", "é", "'s", "'LL", "<|endoftext|>", "İ", "Σ", "½", "中", "\x1c", "\n", "-", "1", "thing "], k=20))
        assert known.encode(text) == known.encode_whole(text), text


def test_packing_covers_each_token_once(spark):
    docs = odd_documents(spark)
    got = packing.pack_documents(docs, tokenizer(), longest=64).collect()
    known = WordTokenizer(tokenizer())
    want = Counter((d["doc_id"], known.encode_whole(d["text"] or "") + b"\1\0\0\0") for d in docs.collect())
    pieces = Counter((d, s, ids[4 * s : 4 * (s + n)]) for (d, ids), k in want.items() for _ in range(k) for s, n in spans(len(ids) // 4, 64))
    assert Counter((r["doc_id"], r["start"], bytes(r["ids"])) for r in got) == pieces
    assert len({r["sequence_id"] for r in got}) == len(got)
    assert all(r["length"] & (r["length"] - 1) == 0 for r in got)
    assert packing.pack_documents(empty(spark), tokenizer()).count() == 0


def spans(n, longest):
    lengths = packing.binary_lengths(n, longest)
    assert sum(lengths) == n
    return zip([0, *accumulate(lengths)], lengths)


# --- repeated passages ---------------------------------------------------------------


@pytest.mark.parametrize("most_phrases", [repeats.MOST_PHRASES, 2])
def test_repeats_against_every_substring(spark, most_phrases):
    r, length = random.Random(3), 64
    shared = [words(r, 40) for _ in range(6)]
    texts = ["a" * 500, "ab" * 300, "x" * length]
    for _ in range(80):
        text = words(r, r.randint(0, 60))
        for _ in range(r.randint(0, 3)):
            part, at = r.choice(shared), r.randint(0, len(text))
            text = text[:at] + part[r.randint(0, 60) :] + text[at:]
        texts.append(text)
    docs = odd_documents(spark, texts + texts[5:8])
    data = [(d["text"] or "").encode() for d in docs.collect()]
    count = Counter(x[i : i + length] for x in data for i in range(len(x) - length + 1))

    def left(x):
        gone = bytearray(len(x))
        for i in range(len(x) - length + 1):
            if count[x[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(x, gone) if not g)
        return kept, len(x), len(x) - len(kept), (b"\0" + bytes(gone)).count(b"\0\1")

    got = repeats.remove_repeats(docs, length=length, most_phrases=most_phrases)
    assert set(docs.columns) < set(got.columns)
    assert Counter((bytes(x["kept"]), x["n_bytes"], x["n_removed"], x["n_spans"]) for x in got.collect()) == Counter(map(left, data))
    assert repeats.remove_repeats(empty(spark)).count() == 0


def test_cut_texts_keep_whole_characters(spark):
    """Characters cut in two go, and replacement characters of the text itself stay."""
    shared = "".join(chr(0x3042 + k % 80) + chr(0x4E00 + k) for k in range(60))
    # texts made up for the test: the repeated bytes begin and end inside of characters that differ
    texts = ["\ufffd one \u3041" + shared + "\u3042 two \ufffd", "\ufffd three \u3141" + shared + "\u3182 four", "\ufffd five"]
    docs = spark.createDataFrame([(i, x, len(x)) for i, x in enumerate(texts)], "doc_id long, text string, n_chars long")
    want = {0: "\ufffd one  two \ufffd", 1: "\ufffd three  four", 2: "\ufffd five"}
    got = corpus_pipeline.cut_repeats(spark, docs, "").collect()
    assert {x["doc_id"]: (x["text"], x["n_chars"]) for x in got} == {i: (x, len(x)) for i, x in want.items()}


# --- SimHash ---------------------------------------------------------------------------


def plain_simhash(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 3]).encode(), 42) for i in range(max(1, len(found) - 2))] if found else []
    bits = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def groups_of(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in list(root)}


def test_links_connect_what_brute_force_connects(spark):
    r = random.Random(2)
    found = [0, -1]
    for _ in range(30):
        x = r.getrandbits(64)
        for _ in range(r.randint(1, 25)):
            found.append(x - (1 << 64) if x >> 63 else x)
            for _ in range(r.randint(1, 3)):
                x ^= 1 << r.randrange(64)
    links = simhash.link_fingerprints(spark.createDataFrame([(x,) for x in found + found[:5]], "fingerprint long"))
    close = [(a, b) for a in set(found) for b in set(found) if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert groups_of([tuple(x) for x in links.collect()]) == groups_of(close)
    assert {x["node"]: x["root"] for x in connected_components(links).collect()} == groups_of(close)


def test_near_duplicate_groups(spark):
    r = random.Random(4)
    long = words(r, 2000)
    docs = odd_documents(spark, [long, long + " end", "Long " + long, words(r, 30)])
    got = simhash.near_duplicate_groups(docs).collect()
    assert Counter((x["doc_id"], x["fingerprint"]) for x in got) == Counter((d["doc_id"], plain_simhash(d["text"])) for d in docs.collect())
    roots = {x["doc_id"]: x["component_id"] for x in got}
    assert roots[10] == roots[11] == roots[12] == 10 and roots[13] == 13 and roots[1] == roots[2] == roots[5] == 1
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({x["component_id"] for x in got} | {"second text of id 4"})
    assert simhash.near_duplicate_groups(empty(spark)).count() == 0


# --- sharding ----------------------------------------------------------------------------


def test_capacity_is_the_smallest():
    r = random.Random(6)
    for _ in range(200):
        sizes, shards = [r.choice([0, 1, 5, 40]) for _ in range(r.randint(0, 9))], r.randint(1, 4)
        fits = {0: 0}  # fewest shards: best capacity for each prefix, by dynamic programming
        best = [[0] + [10**9] * len(sizes)] + [[10**9] * (len(sizes) + 1) for _ in range(shards)]
        for k in range(1, shards + 1):
            for n in range(len(sizes) + 1):
                best[k][n] = min(max(best[k - 1][m], sum(sizes[m:n])) for m in range(n + 1))
        capacity = sharding.smallest_capacity(sizes, shards)
        assert capacity == best[shards][len(sizes)], (sizes, shards, fits)
        cuts = [0, *sharding.cut_evenly(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts) and max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) <= capacity


def test_shards_keep_groups_and_number_rows(spark):
    docs = odd_documents(spark, ["hot"] * 300 + [str(i) for i in range(700)])
    got = sharding.assign_shards(docs, 5, size=F.length("text"), group=F.col("text")).collect()
    assert Counter((x["doc_id"], x["text"]) for x in got) == Counter((x["doc_id"], x["text"]) for x in docs.collect())
    slots, homes = {}, {}
    for x in got:
        slots.setdefault(x["shard"], []).append(x["slot"])
        homes.setdefault(x["text"], set()).add(x["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())
    assert sharding.assign_shards(empty(spark), 5, size=F.length("text"), group=F.col("text")).count() == 0


# --- languages -----------------------------------------------------------------------------


def test_languages_on_held_out_texts(spark):
    r = random.Random(8)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["lo", "sen", "vé"], "cc": ["ба", "ло", "ми"]}
    text = lambda lang: " ".join("".join(r.choices(parts[lang], k=3)) for _ in range(12))
    rows = [(i, text(lang), lang) for i in range(60) for lang in parts]
    learned = spark.createDataFrame(rows + [(0, None, "aa"), (0, "x", None)], "doc_id long, text string, lang string")
    model = language_id.train(learned, per_language=40)
    test = [(i, text(lang), lang) for i in range(40) for lang in parts]
    got = language_id.identify_languages(spark.createDataFrame([(i * 3 + k % 3, t) for k, (i, t, _) in enumerate(test)], "doc_id long, text string"), model).collect()
    assert np.mean([x["lang_pred"] == test[x["doc_id"]][2] for x in got]) >= 0.95 and all(0 <= x["score"] <= 1 for x in got)
    odd = {x["doc_id"]: x["lang_pred"] for x in language_id.identify_languages(odd_documents(spark), model).collect()}
    assert odd[1] == odd[2] == odd[5] == "und" and odd[3] in parts
    assert model.predict("123 !?")[0] == "und" and language_id.train(empty(spark)).predict("abc") == ("und", 0.0)


# --- fingerprints ----------------------------------------------------------------------------


def test_likeness_is_jaccard_or_zero():
    r = np.random.default_rng(0)
    for _ in range(300):
        a, b = (np.unique(r.integers(0, r.integers(1, 400), r.integers(0, 300), dtype=np.uint32)) for _ in range(2))
        exact = len(np.intersect1d(a, b)) / len(np.union1d(a, b)) if len(a) or len(b) else 1.0
        assert spotsigs.likeness(a, b, 0.3) == pytest.approx(exact if exact >= 0.3 else 0)
        assert (spotsigs.decode(spotsigs.encode(a)) == a).all()


def test_fingerprints_of_edited_texts(spark):
    r = random.Random(11)
    text = " ".join(f"the {words(r, 3)}" for _ in range(100))
    other = " ".join(f"the {words(r, 3)}" for _ in range(100))
    rows = spark.createDataFrame([(text, text, other), (text, text + " end", None), (None, "", "the"), ("the the", "the", "x")], "text string, edited string, other string")
    got = spotsigs.compare_texts(rows, "text", ["edited", "other"]).collect()
    assert got[0]["edited_likeness"] == 1 and got[0]["other_likeness"] < 0.2 and got[0]["text_fingerprint"] == got[1]["text_fingerprint"]
    assert got[1]["edited_likeness"] > 0.95 and got[2]["edited_likeness"] == 1 and got[2]["other_likeness"] == 0


def test_fingerprints_of_texts_without_common_words():
    """Any changed word shows, and an edited text keeps the signatures of its unchanged part."""
    r = random.Random(16)
    text = [f"{w}{i}" for i, w in enumerate(words(r, 60).split())]
    whole = spotsigs.signatures(" ".join(text))
    for i in range(len(text)):
        other = spotsigs.signatures(" ".join([*text[:i], "new", *text[i + 1 :]]))
        assert 0.9 < spotsigs.likeness(whole, other) < 1
    assert spotsigs.likeness(whole, spotsigs.signatures(" ".join(text[:2] + words(r, 58).split()))) < 0.1
    assert spotsigs.likeness(whole, spotsigs.signatures(" ".join(["new", "words", *text]))) > 0.9
    late = spotsigs.signatures(" ".join(["the", *text]))
    assert spotsigs.likeness(late, spotsigs.signatures(" ".join(["the", *text[:-1], "new"]))) < 1


# --- toxicity ----------------------------------------------------------------------------------


def test_severity_of_held_out_texts(spark):
    """Grades 0, 1 and 2 by made-up stand-ins for rude words, with endings."""
    r = random.Random(12)
    text = lambda grade: words(r, 30) + {0: "", 1: " grumble", 2: " zounds"}[grade] + r.choice(["ish ", "er ", "y "]) * (grade > 0) + words(r, 5)
    rows = [(i, text(i % 3), i % 3) for i in range(600)]
    docs = spark.createDataFrame([x[:2] for x in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(x[0], x[2]) for x in rows] + [(900, 1), (None, 1), (901, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 2
    test = [(i, text(i % 3)) for i in range(150)]
    got = toxicity.grade_documents(spark.createDataFrame(test, "doc_id long, text string"), model).collect()
    assert np.mean([round(x["severity"]) == x["doc_id"] % 3 for x in got]) >= 0.95
    odd = odd_documents(spark)
    graded = toxicity.with_severity(odd, model)
    assert graded.count() == odd.count() and dict(graded.dtypes)["severity"] == "double"
    assert toxicity.train(docs, labels.limit(0)).severity("x") == 0 and toxicity.train(empty(spark), labels).severity("x") == 0


# --- benchmark passages ----------------------------------------------------------------------------


def test_benchmark_passages_also_with_replaced_words(spark):
    r = random.Random(13)
    items = [words(r, n) for n in (14, 20, 40, 59)]
    benchmark = spark.createDataFrame([*enumerate(items), (7, items[0]), (8, None), (9, "")], "item_id long, text string")
    clean = [words(r, 200) for _ in range(20)]
    exact = [words(r, r.randint(0, 9)) + " " + x.upper() + ", " + words(r, 30) for x in items for _ in range(3)]
    changed = []
    for x in items[1:]:
        w = x.split()
        w[9::10] = ["zzz"] * len(w[9::10])
        changed.append(words(r, 8) + " " + " ".join(w))
    docs = odd_documents(spark, clean + exact + changed)
    marked = decontamination.mark_contaminated(docs, benchmark)
    got = marked.collect()
    assert len(got) == docs.count()
    assert {x["doc_id"] for x in got if x["n_items"]} == set(range(10 + len(clean), 10 + len(clean + exact + changed)))
    assert marked.where("doc_id = 30").first()["item_id"] == 0
    assert decontamination.mark_contaminated(docs, benchmark.limit(0)).where("n_items > 0").count() == 0
    assert decontamination.mark_contaminated(empty(spark), benchmark).count() == 0


def test_benchmark_passages_wherever_two_words_are_replaced(spark):
    """Quotes from inside an item, and whole items of 10 to 12 words, at even and odd words of a text."""
    r = random.Random(14)
    items = [words(r, n).split() for n in (40, 10, 11, 12)]
    quotes = [items[0][15:28], *items[1:]]
    texts = []
    for quote in quotes:
        for k, gone in enumerate(combinations(range(len(quote)), 2)):
            changed = ["zzz" if i in gone else w for i, w in enumerate(quote)]
            texts.append(" ".join(["yyy"] * (k % 2) + changed))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    assert decontamination.mark_contaminated(docs, benchmark).where("n_items = 0").count() == 0
    for n, equal in ((13, 11), (10, 8), (9, 6), (12, 7), (8, 7)):
        seeds = decontamination.seeds_for(n, equal)
        for gone in combinations(range(n), n - equal):
            assert any(not {at + k for k in seed} & {*gone} for seed in seeds for at in range(n - seed[-1])), (n, gone)


def test_short_benchmark_items_word_for_word(spark):
    r = random.Random(15)
    items = [" ".join(f"w{n}x{k}" for k in range(n)) for n in range(1, 11)]
    texts = [f"{words(r, before)} {x} {words(r, 5)}" for x in items for before in (6, 7)]
    altered = [x.replace("x0", "y0") for x in items[:9]]
    docs = spark.createDataFrame([*enumerate(texts + altered + items)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = {x["doc_id"]: (x["n_items"], x["item_id"]) for x in decontamination.mark_contaminated(docs, benchmark).collect()}
    assert [got[i] for i in range(len(texts))] == [(1, i // 2) for i in range(len(texts))]
    assert [got[i] for i in range(len(texts), len(texts + altered))] == [(0, None)] * len(altered)
    assert [got[i] for i in range(len(texts + altered), len(got))] == [(1, i) for i in range(len(items))]


def test_checksums_match_zlib(spark):
    """Spark's checksum of binary ids is the usual one."""
    assert spark.range(1).select(F.crc32(F.lit(b"abc"))).first()[0] == zlib.crc32(b"abc")


def test_frequent_words_are_looked_up_once_while_rare_ones_pass():
    asked = []

    def look_up(word: str) -> bytes:
        asked.append(word)
        return word.encode()

    kept = KeptWords(look_up, limit=10)
    for i in range(100):
        assert kept["the"] == b"the" and kept[f"rare{i}"] == f"rare{i}".encode()
    assert asked.count("the") == 1
    assert len(kept) <= 10 and len(kept.before) <= 10
