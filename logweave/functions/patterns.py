"""Regular expressions and rule lists that define what each report matches.

Every report runs its pattern over the whole raw log line, never over parsed
fields, so headers, blank lines and cut lines are matched like any other text.
All patterns use Java regex syntax because Spark evaluates them in the JVM.
"""

from __future__ import annotations

DEFAULT_SITE = "http://www.bitforum.example"

# First dotted quad anywhere in the line (no word boundary, no octet check).
IP_PATTERN = r"(?:\d{1,3}\.){3}\d{1,3}"

# First http(s) URL that is followed by a whitespace character; group 1 is the URL.
URL_PATTERN = r"(?s)(https?://.*?)\s"

# Board id: digits after the first "fid=" (also inside "xfid="); group 1.
BOARD_PATTERN = r"fid=(\d+)"

# A bound of the IP range file: four dot-separated groups of 1 to 3 digits.
RANGE_ADDRESS_PATTERN = r"^\d{1,3}(\.\d{1,3}){3}$"

# Search rules, in matching order: (page under the site, label).
SEARCH_RULES = (
    ("search.php?mod=blog", "blog"),
    ("search.php?mod=forum", "forum"),
)

# Navigation rules, in matching order: (page under the site, label).
# The last page is labelled "space", not "share".
NAVIGATION_RULES = (
    ("forum.php?mod=guide", "guide"),
    ("home.php?mod=space&do=blog", "blog"),
    ("forum.php?mod=collection", "collection"),
    ("home.php", "home"),
    ("home.php?mod=space&do=share", "space"),
)

_REGEX_SPECIAL = set("\\.^$|?*+()[]{}")


def escape_regex(text: str) -> str:
    """Escape ``text`` so that a Java (or RE2) regex matches it literally."""
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in text)


def article_pattern(site: str = DEFAULT_SITE) -> str:
    """On-site thread URL after a whitespace, cut at the first ".html"; group 1."""
    return r"(?s)\s(" + escape_regex(site) + r"/thread.*?\.html)"


def page_pattern(page: str, site: str = DEFAULT_SITE) -> str:
    """Whitespace, then exactly ``site/page``, then whitespace."""
    return r"\s" + escape_regex(site + "/" + page) + r"\s"


def thread_id_pattern(site: str = DEFAULT_SITE) -> str:
    """Decimal thread id right after ``site/thread-`` when a '-' follows; group 1."""
    return "^" + escape_regex(site) + r"/thread-(\d+)-"
