"""Packing tokenised documents into training sequences along a space-filling curve.

Each text becomes a vector of hashed four-byte runs, projected to a few dimensions.  Its position along
a Hilbert curve through that space is the sort key, so neighbours in the order have similar wording.
Documents are range-partitioned and sorted by the key, and each partition fills its sequences in that
order, cutting documents where a sequence is full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from histdim.llm.curve import hilbert_keys
from histdim.llm.text import slices
from histdim.llm.tokens import ByteBpe, encoder, id_bytes

HASHED, DIMENSIONS, BITS = 256, 4, 15
_PROJECTION = np.random.default_rng(7).standard_normal((HASHED, DIMENSIONS))

PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


def text_vector(text: str | None) -> np.ndarray:
    """Shares of the hashed four-byte runs of a text, scaled to length one; zeros below four bytes."""
    data = (text or "").encode()
    counts = np.zeros(HASHED)
    for k in range(min(4, len(data) - 3)):
        runs = np.frombuffer(data, "<u4", (len(data) - k) // 4, k)
        counts += np.bincount((runs * np.uint32(2654435761)) >> np.uint32(24), minlength=HASHED)
    return counts / max(1.0, np.linalg.norm(counts))


@F.arrow_udf(LongType())
def curve_key(texts: pa.Array) -> pa.Array:
    """Position of each text along the curve."""
    vectors = np.array([text_vector(text.as_py()) for text in texts]).reshape(-1, HASHED)
    cells = ((np.tanh(vectors @ _PROJECTION / 4) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
    return pa.array(hilbert_keys(cells, BITS), pa.int64())


def fill_sequences(documents: Iterable[tuple[int | None, bytes]], size: int, first_id: int) -> Iterator[tuple]:
    """Cut documents' ids (four bytes each) into sequences of ``size`` ids, in the given order.

    Yields (doc_id, start, ids, doc_tokens, sequence_id, offset).  What is left at the end is cut at
    powers of two, which need no padding.
    """
    sequence, held, room = first_id, [], size
    for doc_id, ids in documents:
        total, start = len(ids) // 4, 0
        while start < total:
            taken = min(room, total - start)
            held.append((doc_id, start, ids[4 * start : 4 * (start + taken)], total))
            start, room = start + taken, room - taken
            if not room:
                offset = 0
                for piece in held:
                    yield *piece, sequence, offset
                    offset += len(piece[2]) // 4
                sequence, held, room = sequence + 1, [], size
    left = size - room
    while left:
        size = 1 << (left.bit_length() - 1)
        offset = 0
        while offset < size:
            doc_id, start, ids, total = held.pop(0)
            fits = min(size - offset, len(ids) // 4)
            yield doc_id, start, ids[: 4 * fits], total, sequence, offset
            if 4 * fits < len(ids):
                held.insert(0, (doc_id, start + fits, ids[4 * fits :], total))
            offset += fits
        sequence, left = sequence + 1, left - size


def pack_sequences(documents: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of at most ``size`` ids.

    ``vocabulary`` is a byte-level vocabulary file that every executor can open.  Every document ends
    with ``end_id``; a null or empty text is that id alone.  One row per piece: ``doc_id``, ``start``
    (ids of its document before it), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (ids of
    the document), ``sequence_id`` and ``offset`` in that sequence.  Equal texts lie next to each
    other; repeated rows are packed as often as they occur, and other columns are dropped.
    """
    end = id_bytes([end_id])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, ByteBpe).encode

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in slices(batches):
                yield from zip(batch["doc_id"].to_pylist(), (ids + end for ids in encode(batch["text"].to_pylist())))

        rows: list[tuple] = []
        for piece in fill_sequences(encoded(), size, TaskContext.get().partitionId() << 36):
            rows.append(piece)
            if len(rows) == 2048:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    keyed = documents.select(F.col("doc_id").cast("long"), F.col("text"), curve_key("text").alias("curve"))
    ordered = keyed.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    return ordered.select("doc_id", "text").mapInArrow(pack, PIECES)
