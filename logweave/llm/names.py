"""Keeping the columns of an input apart from those that an operator makes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """The column of that very name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def shielded(rows: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """`rows` with all columns but those `used` under neutral names, and what gives a result their own names back."""
    neutral = {c: c if c in used else f"input_{i}" for i, c in enumerate(rows.columns)}
    own = {n: c for c, n in neutral.items()}

    def restore(result: DataFrame) -> DataFrame:
        return result.select(*[column(c).alias(own.get(c, c)) for c in result.columns])

    return rows.select(*[column(c).alias(n) for c, n in neutral.items()]), restore


def row_key(rows: DataFrame) -> Column:
    """128 bits that equal rows share; hashes skip nulls, so the second one also covers where they are."""
    columns = [column(c) for c in rows.columns]
    nulls = F.concat(*[c.isNull().cast("int").cast("string") for c in columns])
    return F.struct(F.xxhash64(*columns).alias("first"), F.xxhash64(nulls, *columns).alias("second"))
