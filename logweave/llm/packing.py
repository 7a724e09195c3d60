"""Packing documents into training sequences without padding or mixing documents.

Each document's tokens are cut into pieces whose lengths are powers of two: as many of the
full length as fit, then the binary digits of the rest. Every piece is a sequence of its own,
so none crosses documents and none needs padding; batches are made of sequences of one length,
which lie next to each other in `sequence_id` and can be written to a folder each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.slices import text_parts
from logweave.llm.tokenization import WordTokenizer

#: Room for 33 million partitions of 8 billion pieces in each bucket's range of sequence ids.
_BUCKET_SHIFT = 58


def binary_lengths(n: int, longest: int) -> list[int]:
    """`n` as a sum of powers of two, the largest first, none over `longest`."""
    whole, rest = divmod(n, longest)
    return [longest] * whole + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(documents: DataFrame, tokenizer: str, *, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per sequence: `doc_id, start, length, ids, doc_tokens, sequence_id, offset`.

    `ids` holds the token ids as little-endian unsigned 32-bit numbers; `start` counts the
    document's tokens before the piece, `doc_tokens` all of them, the closing `end_id`
    included. `longest` must be a power of two. `offset` is the piece's place in its sequence,
    always 0. A null or empty text is a document of one token. Repeated rows and rows without a
    `doc_id` are packed like any other; other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = end_id.to_bytes(4, "little")
    kind = documents.schema["doc_id"].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer.load(tokenizer).encode
        for part in text_parts(batches):
            rows, starts, lengths, pieces, totals = [], [], [], [], []
            for row, text in enumerate(part.column("text")):
                ids = encode(text.as_py() or "") + end
                at, total = 0, len(ids) // 4
                for n in binary_lengths(total, longest):
                    rows.append(row)
                    starts.append(at)
                    lengths.append(n)
                    pieces.append(ids[4 * at : 4 * (at + n)])
                    totals.append(total)
                    at += n
            columns = {"doc_id": part.column("doc_id").take(pa.array(rows, pa.int64())), "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()), "ids": pa.array(pieces, pa.binary()), "doc_tokens": pa.array(totals, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {kind.simpleString()}, start long, length long, ids binary, doc_tokens long"
    bucket = F.log2("length").cast("long")
    return documents.select("doc_id", "text").mapInArrow(pack, schema).select(
        "*", (F.shiftleft(bucket, _BUCKET_SHIFT) + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences with a folder for each length, from which batches are read."""
    sequences.write.partitionBy("length").parquet(path)
