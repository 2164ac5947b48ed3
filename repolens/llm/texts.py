"""Small helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word rule of the deduplication operators: runs free of ASCII white space.
#: ``bytes.split()`` without arguments applies exactly this rule.
WORD = r"[^\x20\x09-\x0D]+"

#: A single space or line end between words: no token reaches across it.
_SPACE = re.compile(r"(?<=\S)[ \n](?=\S)")


def slices(text: str, size: int = 1 << 20) -> Iterator[str]:
    """The whole text in parts of about ``size`` characters, cut at white
    space, so that a very long text never needs all its tokens in memory."""
    start = 0
    while len(text) - start > size:
        cut = _SPACE.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def batches(texts: Iterable[str | None], size: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive texts (null: empty) in lists of about ``size`` characters."""
    group, length = [], 0
    for text in texts:
        group.append(text or "")
        length += len(group[-1])
        if length >= size:
            yield group
            group, length = [], 0
    if group:
        yield group


def held_out(doc_id: Column) -> Column:
    """The evaluation fold: a fixed quarter of the ids, never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """Up to ``size`` labelled documents as (doc_id, text, label), chosen by a
    hash of the id.  Null labels are left out; repeated label rows of one id
    count once, by their largest label.  The chosen ids are few, so they are
    broadcast and the texts are never shuffled."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id"))
