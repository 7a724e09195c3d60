"""Column expressions over raw log lines.

Each function returns a ``Column`` built only from Spark's built-in
expressions, so everything stays inside whole-stage code generation: no
Python runs per row. Non-matches become NULL (never the empty string), so
callers can group or filter on them and ANSI mode never sees a bad cast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions import patterns as P

ColumnOrName = Column | str

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _extract(line: ColumnOrName, pattern: str, group: int, needs: str | None = None) -> Column:
    """Group ``group`` of the first match, NULL when none.

    ``needs`` is a literal every match contains: lines without it skip the
    regex (a plain substring search is much cheaper than a failed match).
    """
    found = F.nullif(F.regexp_extract(_col(line), pattern, group), F.lit(""))
    return F.when(_col(line).contains(needs), found) if needs else found


def client_ip(line: ColumnOrName = "line") -> Column:
    """First dotted quad anywhere in the line, else NULL."""
    return _extract(line, P.IP_PATTERN, 0)


def first_url(line: ColumnOrName = "line") -> Column:
    """First http(s) URL followed by whitespace, without that whitespace."""
    return _extract(line, P.URL_PATTERN, 1, needs="://")


def article_url(line: ColumnOrName = "line", site: str = P.DEFAULT_SITE) -> Column:
    """On-site thread URL: shortest text from ``site/thread`` to ".html"."""
    return _extract(line, P.article_pattern(site), 1, needs=site + "/thread")


def board_id(line: ColumnOrName = "line") -> Column:
    """Digits of the first ``fid=``, kept as text ('007' stays '007')."""
    return _extract(line, P.BOARD_PATTERN, 1, needs="fid=")


def thread_id(url: ColumnOrName, site: str = P.DEFAULT_SITE) -> Column:
    """Thread number of an article URL as bigint; NULL when absent or too large."""
    digits = _extract(url, P.thread_id_pattern(site), 1)
    return digits.try_cast("bigint")


def referral_type(line: ColumnOrName = "line") -> Column:
    """'inDirect' when the line holds a URL followed by whitespace, else 'direct'."""
    has_url = _col(line).contains("://") & _col(line).rlike(P.URL_PATTERN)
    return F.when(has_url, F.lit("inDirect")).otherwise(F.lit("direct"))


def inner_tokens(line: ColumnOrName = "line") -> Column:
    """Pieces between single whitespace characters, without the first and last.

    A text bounded by whitespace on both sides (with no whitespace inside)
    occurs in a line exactly when it equals one of these pieces.
    """
    pieces = F.split(_col(line), r"\s", -1)
    return F.slice(pieces, 2, F.greatest(F.size(pieces) - 2, F.lit(0)))


def classify_first_match(
    line: ColumnOrName,
    rules: Sequence[tuple[str, str]],
    site: str = P.DEFAULT_SITE,
) -> Column:
    """Label of the first rule, in list order, whose page matches; else NULL.

    A rule for page ``p`` matches when ``site/p`` stands between two
    whitespace characters, which is the same as equalling an inner
    whitespace-separated piece of the line (see ``patterns.page_pattern``).
    The line is split once; intersecting the rule pages (in rule order) with
    its pieces keeps rule order, so the first element is the first rule.
    """
    if not rules:
        return F.lit(None).cast("string")
    pages = F.array(*[F.lit(f"{site}/{page}") for page, _ in rules])
    labels = F.create_map(*[x for page, label in rules for x in (F.lit(f"{site}/{page}"), F.lit(label))])
    first_page = F.get(F.array_intersect(pages, inner_tokens(line)), 0)
    # Lines that contain none of the rule pages as text skip the split.
    mentions = None
    for page, _ in rules:
        hit = _col(line).contains(f"{site}/{page}")
        mentions = hit if mentions is None else mentions | hit
    return F.when(mentions, F.element_at(labels, first_page))


def search_label(line: ColumnOrName = "line", site: str = P.DEFAULT_SITE) -> Column:
    return classify_first_match(line, P.SEARCH_RULES, site)


def navigation_label(line: ColumnOrName = "line", site: str = P.DEFAULT_SITE) -> Column:
    return classify_first_match(line, P.NAVIGATION_RULES, site)


def fold_ipv4(address: ColumnOrName) -> Column:
    """Fold four dot-separated parts left to right as ``n = (n << 8) | part``.

    Leading zeros are decimal and parts over 255 spill into their neighbour,
    exactly as the fold says. NULL when the address is NULL or not four parts.
    """
    parts = F.split(_col(address), r"\.")
    return F.aggregate(
        parts,
        F.lit(None).cast("bigint"),
        lambda acc, part: F.when(acc.isNull(), part.try_cast("bigint")).otherwise(
            F.shiftleft(acc, 8).bitwiseOR(part.try_cast("bigint"))
        ),
        lambda acc: F.when(F.size(parts) == 4, acc),
    )


def trim_control(text: ColumnOrName) -> Column:
    """Strip leading and trailing characters with code 32 or below."""
    return F.regexp_replace(_col(text), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def is_blank(line: ColumnOrName = "line") -> Column:
    """True for an empty line or one made only of characters with code <= 32."""
    return _col(line).rlike(r"^[\x00-\x20]*$")


def parse_utc_timestamp(text: ColumnOrName, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Read wall-clock text as a UTC instant; NULL when it does not parse.

    The text is read with an explicit zero offset appended, so the result
    does not depend on the session time zone.
    """
    return F.try_to_timestamp(F.concat(_col(text), F.lit("+00:00")), F.lit(fmt + "XXX"))


def line_event_time(line: ColumnOrName = "line") -> Column:
    """Event time written at the start of a line (its first 19 characters)."""
    return parse_utc_timestamp(F.substring(_col(line), 1, 19))


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    """Start of the UTC hour holding an instant, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)


def utc_hour_of_day(ts: ColumnOrName) -> Column:
    """Hour of the UTC day (0-23) of an instant."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")


def url_host(url: ColumnOrName) -> Column:
    """Text after the first '://' up to the first '/', '?', '#' or end; ASCII lower-cased."""
    host = F.regexp_extract(_col(url), r"://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_words(line: ColumnOrName = "line") -> Column:
    """Split at every single space; keep leading and inner empty words.

    Empty pieces after the last non-space character are dropped, an empty
    line gives one empty word, and a line of only spaces gives none.
    """
    line_c = _col(line)
    stripped = F.regexp_replace(line_c, r" +\z", "")
    return (
        F.when(line_c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )
