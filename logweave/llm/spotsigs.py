"""SpotSigs fingerprints: what follows a text's common words.

Everyday words such as `the` or `und` stand all over running text and hardly in menus or
lists. Each of them, with the next few content words, is a signature; the set of signatures is
the text's fingerprint. Where they are missing, as in tables or in other languages, every content
word starts a signature, so that no long part of a text goes unseen. Two sets whose sizes differ much can't be alike, so sizes are dealt into
partitions, only neighbouring ones are compared, and a comparison ends as soon as the wanted
likeness is out of reach.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logweave.llm.slices import text_parts

#: The commonest function words of English, German, French and Spanish.
ANCHORS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "dans de du elle est et la le les par pas pour que qui sur un une "
    "como con del el en las lo los no para por se su una y".split()
)
CHAIN = 2
#: After so many content words without an anchor, each further one starts a signature.
FAR = 8
_PUNCTUATION = ".,;:!?\"'()[]{}<>«»„“”…-–*/\\|#"
_BLOCK = 1 << 20


def signatures(text: str | None, anchors: frozenset[str] = ANCHORS, chain: int = CHAIN) -> np.ndarray:
    """The sorted distinct signatures as 32-bit numbers.

    The start of a text counts as an anchor, so any text with a word has a signature; chains at
    the end may be shorter. Each content word before the first anchor, or more than `FAR` after the
    last one, also starts a chain. A null or empty text has none.
    """
    content: list[str] = []
    spots: list[tuple[str, int]] = [("", 0)]
    near = -FAR  # where the last anchor stood among the content words
    text = text or ""
    at = 0
    while at < len(text):
        end = at + _BLOCK
        while end < len(text) and not text[end].isspace():
            end += 1
        for word in text[at:end].lower().split():
            word = word.strip(_PUNCTUATION)
            if not word:
                continue
            if word in anchors:
                near = len(content)
                spots.append((word, near))
            else:
                if len(content) - near >= FAR:
                    spots.append(("", len(content)))
                content.append(word)
        at = end
    if not content:
        if len(spots) == 1:
            return np.zeros(0, np.uint32)
        content = [a for a, _ in spots[1:]]  # nothing but common words: they are the content
        spots = [("", k) for k in range(len(content))]
    digest = xxhash.xxh32_intdigest
    return np.unique(np.fromiter((digest(" ".join([a, *content[k : k + chain]])) for a, k in spots), np.uint32))


def encode(found: np.ndarray) -> str:
    """A set of signatures as text."""
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def size_partition(size: int, least: float) -> int:
    """Sets with a likeness of `least` or more lie in the same partition or in neighbouring ones."""
    return math.floor(math.log(size) / -math.log(least) + 1e-9) if size else -2


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.1) -> float:
    """The Jaccard similarity of two sets of signatures, or 0 if it is under `least`.

    Two empty sets are alike (1), an empty and another one aren't (0).
    """
    if not len(a) and not len(b):
        return 1.0
    if abs(size_partition(len(a), least) - size_partition(len(b), least)) > 1:
        return 0.0
    small, large = sorted((a, b), key=len)
    if len(small) < least * len(large):
        return 0.0
    total, common = len(small) + len(large), 0
    step = max(64, -(-len(small) // 8))
    for at in range(0, len(small), step):
        part = small[at : at + step]
        places = np.searchsorted(large, part)
        common += int((large[np.minimum(places, len(large) - 1)] == part).sum())
        most = common + len(small) - at - len(part)
        if most < least * (total - most):
            return 0.0
    found = common / (total - common)
    return found if found >= least else 0.0


def compare_texts(rows: DataFrame, text: str, others: list[str], *, least: float = 0.1) -> DataFrame:
    """Fingerprints of the column `text` and of each in `others`, and their likeness.

    The texts themselves are left out; all other columns of `rows` stay. New columns:
    `<column>_fingerprint` for each text, and `<other>_likeness`. A likeness under `least` is given
    as 0. Equal texts have equal fingerprints; a null text is like an empty one.
    """
    texts = [text, *others]
    new = [f"{c}_fingerprint" for c in texts] + [f"{c}_likeness" for c in others]
    given = rows.drop(*new)
    kept = [c for c in given.columns if c not in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, texts):
            found: dict[str, list] = {c: [] for c in new}
            for row in zip(*(part.column(c) for c in texts), strict=True):
                sets = [signatures(t.as_py()) for t in row]
                for c, s in zip(texts, sets, strict=True):
                    found[f"{c}_fingerprint"].append(encode(s))
                for c, s in zip(others, sets[1:], strict=True):
                    found[f"{c}_likeness"].append(likeness(sets[0], s, least))
            columns = [pa.array(v, pa.float64() if c.endswith("_likeness") else pa.string()) for c, v in found.items()]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *columns], [*kept, *new])

    schema = StructType([f for f in given.schema.fields if f.name in kept])
    for name in new:
        schema = schema.add(name, "double" if name.endswith("_likeness") else "string")
    return given.mapInArrow(run, schema)
