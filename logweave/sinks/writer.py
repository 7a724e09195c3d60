"""Writing reports: files (parquet, json) or a MongoDB collection.

Batch reports are written with ``overwrite`` so that a rerun replaces its
output. The legacy document-store form turns every value into text, with
composite keys printed as tuples, for readers of the old collections.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_FORMATS = ("parquet", "json", "orc", "csv")


def write_report(
    df: DataFrame,
    target: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    options: dict | None = None,
) -> None:
    """Write ``df`` to a path (file formats) or a collection name (``mongodb``).

    For ``mongodb`` the MongoDB Spark connector must be on the classpath and
    ``options`` must hold its connection settings; ``target`` is the collection.
    """
    writer = df.write.mode(mode).options(**(options or {}))
    if fmt == "mongodb":
        writer.format("mongodb").option("collection", target).save()
        return
    if fmt not in FILE_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(target)


def write_reports_together(
    targets: Sequence[tuple[DataFrame, str]],
    fmt: str = "parquet",
    mode: str = "overwrite",
) -> None:
    """Write several independent reports, submitting their Spark jobs together.

    The jobs share the cluster instead of queueing one after another; each
    still overwrites only its own target. The first failure is raised.
    """
    run_together([lambda t=t: write_report(*t, fmt, mode) for t in targets])


def run_together(writes: Sequence[Callable[[], None]]) -> None:
    """Run independent writes at the same time; the first failure is raised."""
    if not writes:
        return
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(w) for w in writes]:
            f.result()


def stringify(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Every listed column cast to text, keeping its name (NULL stays NULL)."""
    out = []
    for c in columns:
        col = F.col(c) if isinstance(c, str) else c
        name = c if isinstance(c, str) else None
        out.append(col.cast("string").alias(name) if name else col.cast("string"))
    return df.select(*out)


def tuple_text(*cols: str) -> Column:
    """Composite key printed as a tuple: ``(a,b,c)``."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]), F.lit(")"))


def row_text(*cols: str) -> Column:
    """Composite key printed as a row: ``[a,b,c]``."""
    return F.concat(F.lit("["), F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]), F.lit("]"))


def float_text(col: str) -> Column:
    """A share printed as a 32-bit float, as the old collections stored it."""
    return F.col(col).cast("float").cast("string")
