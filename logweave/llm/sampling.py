"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_class(rows: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict]:
    """About `per_class` rows of each class, or all if there are fewer, and the rows of each class.

    A row's hash decides, so the same table gives the same sample. Null labels are left out.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    lot = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(1 << 30)) / float(1 << 30)
    keep = F.lit(False)
    for value, n in counts.items():
        keep = keep | ((F.col(label) == F.lit(value)) & (lot < per_class / n))
    return rows.where(keep), counts
