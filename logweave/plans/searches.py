"""What visitors searched for before they came to a page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import columns as C

#: Query parameters that hold search words, on the site itself and on search engines.
TERM_PARAMETERS = ("q", "wd", "kw")


def decode_query_value(raw: Column) -> Column:
    """``raw`` with plus signs as spaces and percent codes as bytes, read as UTF-8.

    NULL if a percent sign has no two hex digits after it, or the bytes are not valid UTF-8.
    """
    pieces = F.split(F.translate(raw, "+", " "), "%", -1)
    as_hex = F.transform(
        pieces,
        lambda piece, i: F.when(i == 0, F.hex(piece)).otherwise(
            F.concat(F.substring(piece, 1, 2), F.hex(F.regexp_replace(piece, r"(?s)\A..", "")))
        ),
    )
    text = F.try_validate_utf8(F.unhex(F.array_join(as_hex, "")).cast("string"))
    return F.when(~raw.rlike("%(?![0-9A-Fa-f]{2})"), text)


def search_terms(parsed: DataFrame) -> DataFrame:
    """``host, term, num, visitors``: lines and distinct clients per search term of the referrer.

    The first parameter of the referrer's query that may hold search words counts. Terms are
    lower-cased, with single spaces; referrers without a readable term are left out.
    """
    url = F.regexp_extract("referrer", r"\A[^#]*", 0)
    query = F.regexp_extract("url", r"(?s)\?(.*)", 1)
    raw = F.regexp_extract(F.concat(F.lit("&"), query), f"&(?:{'|'.join(TERM_PARAMETERS)})=([^&]*)", 1)
    term = F.trim(F.regexp_replace(F.lower(decode_query_value(F.col("raw"))), r"[\x00-\x20]+", " "))
    found = (
        parsed.where(F.col("referrer").contains("?"))
        .select("client_ip", url.alias("url"))
        .where(F.col("url").contains("://"))
        .select("client_ip", C.url_host("url").alias("host"), raw.alias("raw"))
        .where("raw <> ''")
        .select("client_ip", "host", term.alias("term"))
        .where("term <> ''")
    )
    per_client = found.groupBy("host", "term", "client_ip").agg(F.count("*").alias("num"))
    return per_client.groupBy("host", "term").agg(F.sum("num").alias("num"), F.count("client_ip").alias("visitors"))
