"""Repository document dumps from a database text export.

A dump line is one JSON document whose backslashes were all doubled by the
export, and which may carry stray bytes that are not UTF-8.  Repair runs as
built-in expressions: valid lines skip straight to parsing; the others are
hex-encoded, every byte outside a well-formed UTF-8 sequence is dropped by one
regular expression over byte pairs, and the bytes are decoded again.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import JSON_OPTIONS, single_json_object
from ..schemas import DOCUMENT_DDL

# Well-formed UTF-8 sequences over upper-case hex byte pairs.
_CONT = "[89AB][0-9A-F]"
_UTF8_SEQUENCE = "|".join([
    "[0-7][0-9A-F]",
    f"C[2-9A-F]{_CONT}", f"D[0-9A-F]{_CONT}",
    f"E0[AB][0-9A-F]{_CONT}", f"E[1-9A-CEF]{_CONT}{_CONT}", f"ED[89][0-9A-F]{_CONT}",
    f"F0[9AB][0-9A-F]{_CONT}{_CONT}", f"F[1-3]{_CONT}{_CONT}{_CONT}", f"F48[0-9A-F]{_CONT}{_CONT}",
])
_KEEP_VALID_BYTES = f"({_UTF8_SEQUENCE})|[0-9A-F]{{2}}"

# Times in a dump are text without zone; reading them as text keeps every
# document parseable whatever its time format.
DUMP_DOCUMENT_DDL = DOCUMENT_DDL.replace("timestamp", "string")


def drop_invalid_utf8(line) -> F.Column:
    """Decode binary as UTF-8 after removing every byte that is not part of a
    valid UTF-8 sequence."""
    as_text = line.cast("string")
    cleaned = F.unhex(F.regexp_replace(F.hex(line), _KEEP_VALID_BYTES, "$1"))
    return F.when(F.is_valid_utf8(as_text), as_text).otherwise(F.decode(cleaned, "UTF-8"))


def undouble_backslashes(text) -> F.Column:
    """Replace each pair of consecutive backslashes by one, left to right."""
    return F.regexp_replace(text, r"\\\\", r"\\")


def repair_escaped_json(dump: DataFrame) -> DataFrame:
    """(position, repository_id, ok, document) per dump line: ``document`` is the
    repaired line re-serialized when it parses as one JSON object."""
    text = undouble_backslashes(drop_invalid_utf8(F.col("line")))
    parsed = dump.select("position", single_json_object(text).alias("document"))
    return parsed.select("position", F.get_json_object("document", "$.id").try_cast("bigint").alias("repository_id"),
                         F.col("document").isNotNull().alias("ok"), "document")


def _size(c) -> F.Column:
    return F.when(c.isNotNull(), F.size(c).cast("bigint"))


def _total(arr, inner) -> F.Column:
    """Sum over ``arr``'s elements of ``inner(element)``: 0 for an empty array,
    NULL when ``arr`` or every element's value is NULL."""
    zero = F.lit(0).cast("bigint")
    total = F.aggregate(arr, F.lit(None).cast("bigint"),
                        lambda acc, x: F.coalesce(acc + F.coalesce(inner(x), zero), inner(x)))
    return F.when(F.size(arr) == 0, zero).otherwise(total)


def document_shapes(repaired: DataFrame) -> DataFrame:
    """Read repaired documents under the document schema and count the elements
    of each nested collection (NULL for a missing collection)."""
    schema = T._parse_datatype_string(DUMP_DOCUMENT_DDL)
    docs = repaired.where("ok").select("position", F.from_json("document", schema, JSON_OPTIONS).alias("d"))
    b, r, i, p = (F.col(f"d.{c}") for c in ("branches", "releases", "issues", "pull_requests"))
    return docs.select(
        "position", F.col("d.id").alias("repository_id"), F.col("d.name").alias("name"),
        _size(b).alias("n_branches"),
        _total(b, lambda x: _size(x["pushes"])).alias("n_pushes"),
        _total(b, lambda x: _total(x["pushes"], lambda y: _size(y["commits"]))).alias("n_commits"),
        _size(r).alias("n_releases"),
        _size(i).alias("n_issues"),
        _total(i, lambda x: _size(x["issue_comments"])).alias("n_issue_comments"),
        _size(p).alias("n_pull_requests"),
        _total(p, lambda x: _size(x["pull_request_reviews"])).alias("n_reviews"),
        _total(p, lambda x: _total(x["pull_request_reviews"],
                                   lambda y: _size(y["pull_request_review_comments"]))).alias("n_review_comments"))


#: Lists that hold the elements nested in documents, by the list around them.
NESTED_LISTS = {
    "repositories": ("branches", "releases", "issues", "pull_requests"), "branches": ("pushes",), "pushes": ("commits",),
    "issues": ("issue_comments",), "pull_requests": ("pull_request_reviews",),
    "pull_request_reviews": ("pull_request_review_comments",),
}


def _elements(element, path: str, parent_id: str | None) -> Iterator[tuple]:
    """(path, id, parent_id, content) of an element and of all nested in it."""
    if not isinstance(element, dict):
        yield path, None, parent_id, json.dumps(element)
        return
    lists = {name: element[name] for name in NESTED_LISTS.get(path, ())
             if name in element and isinstance(element[name], list | None)}
    own_id = element.get("id")
    own_id = own_id if own_id is None or isinstance(own_id, str) else json.dumps(own_id)
    yield path, own_id, parent_id, json.dumps({name: value for name, value in element.items() if name not in lists})
    for name, nested in lists.items():
        for child in nested or ():
            if child is not None:
                yield from _elements(child, name, own_id)


def unnest_documents(repaired: DataFrame, rows_at_once: int = 4096) -> DataFrame:
    """(position, path, id, parent_id, content) for every valid document and every
    element nested in it; ``content`` is the element as JSON without the lists
    that give rows of their own.

    Elements keep all their fields, declared or not.  Spark's own functions for
    JSON without a schema refuse texts over 20 million characters and repeated
    names, so the documents are walked in Python, each once."""
    names = ["position", "path", "id", "parent_id", "content"]
    kinds = [pa.int64()] + [pa.string()] * 4

    def walk(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for part in parts:
            for position, document in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                for row in _elements(json.loads(document.as_py()), "repositories", None):
                    rows.append((position, *row))
                    if len(rows) == rows_at_once:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return repaired.where("ok").select("position", "document").mapInArrow(
        walk, "position long, path string, id string, parent_id string, content string")
