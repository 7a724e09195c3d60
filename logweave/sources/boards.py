"""Load the forum board list from JSON lines.

Each line must be one JSON object. ``id``, ``name`` and ``rank`` are read as
text: a JSON string gives its decoded value untrimmed, a JSON number gives its
digits as written. Lines that are not valid JSON objects, or whose id is
missing or null, are quarantined with a reason. Ids compare as exact text, and
when several lines share an id the one with the highest ``line_no`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOARD_COLUMNS = ["id", "name", "rank", "line_no"]

_BOARDS = "array<struct<id: string, name: string, rank: string, fup: string>>"

# From one number outside strings to the next; strings are stepped over whole.
_NUMBER = r'\G((?:[^"\d-]|"(?:[^"\\]|\\.)*+")*+)(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)'


def scan_board_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw JSON-lines board file as ``line_no, line`` (increasing positions)."""
    text = spark.read.text(path)
    return text.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def parse_board_lines(lines: DataFrame) -> DataFrame:
    """``line_no, line, id, name, rank, fup, reason``; reason NULL for accepted lines."""
    # As the only element of an array, an object with anything beside it is invalid. Numbers are
    # quoted for the second reading, which keeps their digits as written.
    one = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), _BOARDS)
    as_text = F.from_json(F.concat(F.lit("["), F.regexp_replace("line", _NUMBER, '$1"$2"'), F.lit("]")), _BOARDS)
    parsed = lines.select("line_no", "line", one.alias("one"), F.get(as_text, F.lit(0)).alias("j"))
    not_object = F.coalesce((F.size("one") != 1) | F.get("one", F.lit(0)).isNull(), F.lit(True)) | ~F.coalesce(F.col("line").rlike(r"^[ \t\r\n]*\{"), F.lit(False))
    reason = F.when(not_object, F.lit("invalid_json")).when(F.col("j.id").isNull(), F.lit("null_id"))
    return parsed.select(
        "line_no",
        "line",
        F.when(~not_object, F.col("j.id")).alias("id"),
        F.when(~not_object, F.col("j.name")).alias("name"),
        F.when(~not_object, F.col("j.rank")).alias("rank"),
        F.when(~not_object, F.col("j.fup")).alias("fup"),
        reason.alias("reason"),
    )


def load_boards(lines: DataFrame) -> DataFrame:
    """One row per board id: ``id, name, rank, line_no``; the latest line wins."""
    accepted = parse_board_lines(lines).where(F.col("reason").isNull())
    latest = F.max_by(F.struct("name", "rank", "line_no"), "line_no")
    return accepted.groupBy("id").agg(latest.alias("b")).select("id", "b.name", "b.rank", "b.line_no")


def load_board_parents(lines: DataFrame) -> DataFrame:
    """`id, name, parent` of the boards that `load_boards` keeps; a parent that isn't kept is null."""
    accepted = parse_board_lines(lines).where(F.col("reason").isNull())
    boards = accepted.groupBy("id").agg(F.max_by(F.struct("name", "fup"), "line_no").alias("b")).select("id", "b.name", "b.fup")
    return boards.join(boards.select(F.col("id").alias("parent")), F.col("fup") == F.col("parent"), "left").select("id", "name", "parent")


def board_rejects(lines: DataFrame) -> DataFrame:
    """Quarantined board lines: ``line_no, line, reason``."""
    return parse_board_lines(lines).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
