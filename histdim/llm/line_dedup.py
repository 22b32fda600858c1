"""Removal of lines that many documents share.

Lines are compared by a key: the line without white space at its ends, A-Z in lower case.  Only the
keys' 128-bit hashes are shuffled to count documents; a text moves once, to meet the keys it loses.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_KEYS = pa.schema([("doc_id", pa.int64()), ("key", pa.binary())])
CLEANED = StructType([StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())])


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """Hash of a line's key, or nothing if the key has fewer than ``least_chars`` characters."""
    key = line.strip().lower()
    if len(key) < least_chars or (len(key) < 4 * least_chars and len(key.decode()) < least_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def line_keys(documents: DataFrame, least_chars: int) -> DataFrame:
    """One row (``doc_id``, ``key``) for each distinct line key of each document row."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids: list[int | None] = []
            found: list[bytes] = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                new = {line_key(line, least_chars) for line in (text.as_py() or "").encode().split(b"\n")} - {None}
                ids.extend([doc_id.as_py()] * len(new))
                found.extend(new)
                if len(found) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], schema=_KEYS)
                    ids, found = [], []
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], schema=_KEYS)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(keys, "doc_id bigint, key binary")


def drop_shared_lines(
    documents: DataFrame, least_documents: int = 3, least_chars: int = 20, describe: tuple[str, Sequence[str], Callable[[str], tuple[int, ...]]] | None = None
) -> DataFrame:
    """The documents with shared lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``least_chars`` characters and occurs in at least
    ``least_documents`` rows stays only in the rows with the largest ``doc_id`` that holds it, there as
    often as it occurs.  The other lines stay in their order.  A null or empty text is one empty line.
    Rows that share a ``doc_id`` count as separate documents but lose the same lines; rows with a null
    ``doc_id`` count too and lose nothing.  Other columns stay as they are; input columns called
    ``n_lines`` or ``n_dropped`` are replaced.

    ``describe`` names one more column, its fields and a function that gives their values for a new text.  It
    runs where the text is made, so no second pass over the texts is needed; texts that lost nothing get null.
    """
    keys = line_keys(documents, least_chars)
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= least_documents)
    lost = keys.join(shared, "key").where(F.col("doc_id") < F.col("keeper"))
    drop, owner, cleaned = (f"{name}_{uuid.uuid4().hex}" for name in ("drop", "owner", "cleaned"))
    lists = lost.groupBy(F.col("doc_id").alias(owner)).agg(F.collect_set("key").alias(drop))

    name, fields, values = describe or ("", (), None)
    extra = [StructField("about", StructType([StructField(f, LongType()) for f in fields]))] if values else []

    @F.arrow_udf(StructType([*CLEANED.fields, *extra]))
    def clean(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out, before, gone, about = [], [], [], []
        for text, keys in zip(texts, drops):
            lines = (text.as_py() or "").encode().split(b"\n")
            keys = set(keys.as_py() or ())
            kept = [line for line in lines if line_key(line, least_chars) not in keys] if keys else lines
            out.append(b"\n".join(kept).decode())
            before.append(len(lines))
            gone.append(len(lines) - len(kept))
            if values:
                about.append(dict(zip(fields, values(out[-1]))) if gone[-1] else None)
        columns = {"text": pa.array(out, pa.string()), "n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(gone, pa.int64())}
        if values:
            columns["about"] = pa.array(about, pa.struct([(f, pa.int64()) for f in fields]))
        return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))

    joined = documents.join(lists, documents["doc_id"].cast("long") == F.col(owner), "left")
    # Spark copies a deterministic function into later filters and would run it twice.
    result = joined.withColumn(cleaned, clean.asNondeterministic()("text", drop))
    others = [F.col(f"`{c}`") if c != "text" else F.col(f"{cleaned}.text").alias("text") for c in documents.columns if c not in ("n_lines", "n_dropped", name)]
    return result.select(*others, f"{cleaned}.n_lines", f"{cleaned}.n_dropped", *[F.col(f"{cleaned}.about").alias(name) for _ in extra])
