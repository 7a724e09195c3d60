"""URL allow and block lists: rules indexed by their rarest literal token.

A rule is a pattern over a URL's host and path (query and fragment are ignored):

* ``example.com/en/`` fits that host and all its subdomains if the path starts with
  ``/en/``; without a slash the whole host is meant;
* a pattern that contains ``*`` is a wildcard over host and path, e.g. ``*-pills.*``.

Testing every rule's regular expression on every URL is what makes long lists slow.
Each rule is therefore filed under one word that any fitting URL must contain, the one
that the fewest URLs have; a URL's own words fetch the few rules to test. The index is a
constant array of hash buckets inside the expression, so filtering is one pass over the
rows without a join, a shuffle or Python.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.names import column, shielded

#: The index travels with every task, so a rule list has a limit (about 100 MB of tasks).
MAX_RULES = 200_000

NEW_COLUMNS = ("host", "path", "rule", "verdict", "fallback_rule")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = re.compile(r"[A-Za-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """A pattern and what it decides: `allow` or `block`."""

    pattern: str
    verdict: str

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"verdict must be allow or block, not {self.verdict!r}")
        if not self.pattern.strip("*"):
            raise ValueError("a rule needs some literal text")

    @property
    def regex(self) -> str:
        """A Java regular expression over host and path, joined as in the URL."""
        if "*" in self.pattern:
            return "(?s)^" + ".*".join(_quoted(x) for x in self.pattern.split("*")) + "$"
        host, slash, path = self.pattern.partition("/")
        return rf"(?s)^(?:[^/]*\.)?{_quoted(host.lower())}" + (_quoted(slash + path) if slash else "(?:/|$)")

    @property
    def tokens(self) -> list[str]:
        """Words that every fitting URL has as whole words."""
        text, found = self.pattern, []
        anchored = "*" not in text
        for m in _WORD.finditer(text):
            starts = m.start() > 0 and text[m.start() - 1] != "*" or m.start() == 0
            ends = m.end() < len(text) and text[m.end()] != "*" or m.end() == len(text) and (not anchored or "/" not in text)
            if starts and ends:
                found.append(m[0].lower())
        return sorted(set(found))


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


def url_host(url: Column) -> Column:
    """The text between the first `://` and `/`, `?`, `#` or the end, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(F.translate(address, _UPPER, _LOWER), "[^a-z0-9]+"))


def count_tokens(urls: DataFrame, address: Column, tokens: Sequence[str]) -> dict[str, int]:
    """In how many URLs each of the rules' tokens occurs (one row per token comes back)."""
    if not tokens:
        return {}
    spark = urls.sparkSession
    wanted = spark.createDataFrame([(t,) for t in tokens], "token string")
    found = urls.select(F.explode(_tokens(address)).alias("token")).join(F.broadcast(wanted), "token")
    return {r["token"]: r["n"] for r in found.groupBy("token").agg(F.count("*").alias("n")).collect()}


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], *, fallback: Sequence[UrlRule] = (), url: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with `host`, `path`, `rule`, `verdict` and `fallback_rule`.

    The longest fitting pattern of `rules` decides (of equally long ones the first in
    alphabetical order) and is named in `rule`. A URL that none fits gets `rule` null and
    the verdict of the longest fitting `fallback` pattern, named in `fallback_rule`, or else
    `default`. A null URL, or one without `://`, has an empty host and path. Every row
    comes back once, also repeated ones; input columns with the names of the new ones are
    replaced.
    """
    if len(rules) + len(fallback) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules")
    pages, restore = shielded(pages.drop(*(c for c in NEW_COLUMNS if c != url)), url)
    host, path = url_host(column(url)), url_path(column(url))
    address = F.concat(host, path)
    seen = count_tokens(pages, address, sorted({t for r in [*rules, *fallback] for t in r.tokens}))

    size = max(1, 2 * (len(rules) + len(fallback)))
    buckets: list[list[dict]] = [[] for _ in range(size)]
    always: list[dict] = []
    for own, group in ((True, rules), (False, fallback)):
        for r in group:
            entry = {"own": own, "size": len(r.pattern), "pattern": r.pattern, "verdict": r.verdict, "regex": r.regex}
            if r.tokens:
                token = min(r.tokens, key=lambda t: (seen.get(t, 0), t))
                buckets[zlib.crc32(token.encode()) % size].append(entry | {"token": token})
            else:
                always.append(entry | {"token": ""})

    one = "array<struct<own:boolean,size:int,pattern:string,verdict:string,regex:string,token:string>>"
    index = F.from_json(F.lit(json.dumps(buckets)), f"array<{one}>")
    rest = F.from_json(F.lit(json.dumps(always)), one)

    def fetched(token: Column) -> Column:
        return F.filter(F.element_at(index, (F.crc32(token) % size + 1).cast("int")), lambda r: r["token"] == token)

    candidates = F.concat(F.flatten(F.transform(_tokens(F.col("_address")), fetched)), rest)
    fitting = F.filter(candidates, lambda r: F.call_function("rlike", F.col("_address"), r["regex"]))
    # rules before fallbacks, then by length; array_sort puts the deciding one first
    ranked = F.array_sort(F.transform(fitting, lambda r: F.struct((~r["own"]).alias("later"), (-r["size"]).alias("short"), r["pattern"].alias("pattern"), r["verdict"].alias("verdict"))))
    best = F.get(F.col("_ranked"), F.lit(0))
    kept = [column(c) for c in pages.columns if c not in NEW_COLUMNS]
    return restore(
        pages.select(*kept, host.alias("host"), path.alias("path"))
        .withColumn("_address", F.concat("host", "path"))
        .withColumn("_ranked", ranked)
        .select(
            *kept, "host", "path",
            F.when(~best["later"], best["pattern"]).alias("rule"),
            F.coalesce(best["verdict"], F.lit(default)).alias("verdict"),
            F.when(best["later"], best["pattern"]).alias("fallback_rule"),
        )
    )
