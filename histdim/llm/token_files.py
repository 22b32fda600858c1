"""Token ids on disk as shuffled byte or bit planes.

The ids of several whole documents form a chunk.  A chunk is cut into blocks of a fixed number of ids;
each block is transposed, so that the first bytes (or bits) of all ids come first, then the second
ones, and each plane is compressed with zstandard.  The high planes hardly vary and shrink to almost
nothing.  A chunk is one row of a Parquet folder and carries the index of its planes and documents, so
any reader can fetch one chunk without the others, and Spark writes and replaces files as a whole when
an executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histdim.llm.text import slices
from histdim.llm.tokens import WordBpe, encoder, id_bytes

#: Ids in a block, and the ids after which a chunk takes no further document.
BLOCK_IDS, CHUNK_IDS = 65_536, 262_144

_CHUNKS = pa.schema(
    [
        ("shard", pa.int32()),
        ("start", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())),
        ("plane_ends", pa.list_(pa.int64())),
        ("planes", pa.binary()),
    ]
)
CHUNKS = "shard int, start bigint, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>, plane_ends array<bigint>, planes binary"
DOCUMENTS = "shard int, start bigint, doc_id bigint, n_tokens bigint, ids binary"


def shuffle_planes(ids: bytes, bits: bool = False, block_ids: int = BLOCK_IDS) -> tuple[bytes, list[int]]:
    """Compressed planes of all blocks, and where each ends."""
    pack, planes, ends, end = zstandard.ZstdCompressor(level=1), [], [], 0
    for first in range(0, len(ids), 4 * block_ids):
        block = np.frombuffer(ids[first : first + 4 * block_ids], np.uint8).reshape(-1, 4)
        if bits:
            rows = np.packbits(np.unpackbits(block, axis=1, bitorder="little"), axis=0).T
        else:
            rows = block.T
        for row in rows:
            planes.append(pack.compress(row.tobytes()))
            end += len(planes[-1])
            ends.append(end)
    return b"".join(planes), ends


def join_planes(planes: bytes, ends: list[int], n_ids: int, bits: bool = False, block_ids: int = BLOCK_IDS) -> bytes:
    """The ids that ``shuffle_planes`` was given."""
    unpack, per_block, out, begin = zstandard.ZstdDecompressor(), 32 if bits else 4, [], 0
    for k in range(0, len(ends), per_block):
        rows = []
        for end in ends[k : k + per_block]:
            rows.append(np.frombuffer(unpack.decompress(planes[begin:end]), np.uint8))
            begin = end
        block = np.stack(rows, axis=1)
        if bits:
            count = min(block_ids, n_ids - k // per_block * block_ids)
            block = np.packbits(np.unpackbits(block, axis=0, count=count), axis=1, bitorder="little")
        out.append(block.tobytes())
    return b"".join(out)


def write_token_files(documents: DataFrame, vocabulary: str, path: str, end_id: int = 1, bits: bool = False) -> None:
    """Encode all documents (``doc_id``, ``text``) in ascending ``doc_id`` order and write them to ``path``.

    ``path`` must be a new folder that all executors reach.  Every document ends with ``end_id``; a
    null or empty text is that id alone.  Null ids come first, repeated ids next to each other.
    """
    end_mark = id_bytes([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        names: list[int | None] = []
        held = 0

        def chunk() -> pa.RecordBatch:
            planes, ends = shuffle_planes(b"".join(ids), bits)
            row = ([shard], [start], [held], [names], [[len(x) // 4 for x in ids]], [ends], [planes])
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, _CHUNKS)], schema=_CHUNKS)

        for batch in slices(batches):
            for name, encoded in zip(batch["doc_id"].to_pylist(), encoder(vocabulary, WordBpe).encode(batch["text"].to_pylist())):
                names.append(name)
                ids.append(encoded + end_mark)
                held += len(ids[-1]) // 4
                if held >= CHUNK_IDS:
                    yield chunk()
                    start, held, ids, names = start + held, 0, [], []
        if ids:
            yield chunk()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, CHUNKS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, bits: bool = False) -> DataFrame:
    """The documents of a folder of token files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids``."""
    chunks = spark.read.schema(CHUNKS).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            ids = join_planes(row["planes"], row["plane_ends"], row["n_ids"], bits)
            ends = np.cumsum(row["doc_lengths"])
            starts = ends - row["doc_lengths"]
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([row["shard"]] * len(ends), pa.int32()),
                    "start": pa.array(starts + row["start"], pa.int64()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "n_tokens": pa.array(row["doc_lengths"], pa.int64()),
                    "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                }
            )

    sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per written file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    documents = chunks.mapInArrow(decode, DOCUMENTS).join(F.broadcast(offsets), "shard")
    return documents.select("doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids")
