"""Near-duplicate documents by SetSketch registers.

A document's set of word shingles is summarised by registers.  Register i holds the smallest of the
set's exponentially distributed hash values, truncated to an exponentially spaced grid; registers of a
union are the maxima of both, and two sets agree in a register about as often as their similarity
says.  Equal values in a band of registers make two documents candidates, a likelihood estimate over
all registers drops hopeless pairs, and the full sets confirm the rest.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from histdim.llm.components import connected_components, written
from histdim.llm.text import shingle_set

#: Registers in 48 bands of 6: a pair of similarity 0.8 shares no band about once in two million times.
REGISTERS, BAND = 288, 6
#: Grid base, rate and largest value of a register.
BASE, RATE, LIMIT = 1.001, 20.0, 65_535
#: Estimates lie within this of the true similarity (over five standard deviations).
SLACK = 0.15
#: What more sets than this around a hub hold counts as part of the hub when pairs are ruled out.
OFTEN = 8
#: 64-bit words that mark which parts of its hub a set lacks.
GAP_WORDS = 8

_RANDOM = np.random.default_rng(11)
_FLIP = _RANDOM.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_FACTOR = _RANDOM.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_GRID = np.linspace(0, 1, 101)

SKETCHES = "doc_id bigint, n_shingles bigint, digest binary, registers binary"
_SKETCHES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("registers", pa.binary())])


def registers(hashes: np.ndarray) -> np.ndarray:
    """The 16-bit register values of a set of 64-bit hashes; zeros for an empty set."""
    if not len(hashes):
        return np.zeros(REGISTERS, np.uint16)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for k in range(0, len(values), 256):
        np.minimum(least, ((values[k : k + 256, None] ^ _FLIP) * _FACTOR).min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LIMIT).astype(np.uint16)


def likely_similarity(left: np.ndarray, right: np.ndarray, n_left: int, n_right: int) -> float:
    """The similarity under which the registers' order (greater, less, equal) is likeliest."""
    share = n_left / (n_left + n_right)
    most = min(share / (1 - share), (1 - share) / share)
    similarity = _GRID * most

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    more = chance(share - (1 - share) * similarity)
    less = chance((1 - share) - share * similarity)
    n_more, n_less = int((left > right).sum()), int((left < right).sum())
    tiny = 1e-12
    fit = n_more * np.log(more + tiny) + n_less * np.log(less + tiny) + (len(left) - n_more - n_less) * np.log(np.maximum(1 - more - less, 0) + tiny)
    return float(similarity[int(np.argmax(fit))])


def sketches(documents: DataFrame, shingle: int) -> DataFrame:
    """Per row of ``documents``: set size, a digest that equal sets share, and the registers."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, values = [], [], []
            for text in batch["text"]:
                hashes = shingle_set(text.as_py(), shingle)
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                values.append(registers(hashes).astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(values, pa.binary())], schema=_SKETCHES)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, SKETCHES)


@F.arrow_udf(ArrayType(LongType()))
def _bands(values: pa.Array) -> pa.Array:
    """A hash of each band of registers, different between bands."""
    rows = [[struct.unpack("<q", xxhash.xxh3_64_digest(v.as_py()[k : k + 2 * BAND], seed=k))[0] for k in range(0, 2 * REGISTERS, 2 * BAND)] for v in values]
    return pa.array(rows, pa.list_(pa.int64()))


@F.arrow_udf(DoubleType())
def _estimate(left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array) -> pa.Array:
    pairs = zip(left.to_pylist(), right.to_pylist(), n_left.to_pylist(), n_right.to_pylist())
    return pa.array([likely_similarity(np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2"), n, m) for a, b, n, m in pairs], pa.float64())


@F.arrow_udf(BinaryType())
def _sets(texts: pa.Array, sizes: pa.Array) -> pa.Array:
    return pa.array([shingle_set(text.as_py(), size.as_py()).tobytes() for text, size in zip(texts, sizes)], pa.binary())


@F.arrow_udf(StructType([StructField("common", LongType()), StructField("extras", ArrayType(LongType())), StructField("gaps", ArrayType(LongType()))]))
def _compare(left: pa.Array, right: pa.Array) -> pa.Array:
    """Size of the intersection of two sets, what only the left one holds, and marks of what only the right one holds."""
    common, extras, gaps = [], [], []
    for a, b in zip(left, right):
        own, other = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
        extras.append(np.setdiff1d(own, other, assume_unique=True).view(np.int64))
        common.append(len(own) - len(extras[-1]))
        marks = np.zeros(64 * GAP_WORDS, np.uint8)
        marks[np.setdiff1d(other, own, assume_unique=True) % np.uint64(len(marks))] = 1
        gaps.append(np.packbits(marks).view(np.int64))
    return pa.StructArray.from_arrays(
        [pa.array(common, pa.int64()), pa.array(extras, pa.list_(pa.int64())), pa.array(gaps, pa.list_(pa.int64()))], names=["common", "extras", "gaps"]
    )


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id``, ``text``) that are linked directly or through others.

    Two documents are linked if their sets of ``shingle``-word runs share at least ``percent`` of their
    union.  One row per input row: ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the
    smallest ``doc_id`` that links reach.  Documents without words have an empty set and stay alone,
    as do rows with a null ``doc_id`` (null component).  Other columns are dropped.  The bands are made for 80
    percent and more; less is refused, because links would be missed.

    Large groups never meet pair by pair.  Equal sets are merged first.  In each band, every set is
    compared with one hub, the set that shares most bands with others.  Two sets that this leaves in
    different components can only be linked if they share something rare that their hub lacks, if both
    are small enough for their overlap with the hub and what is frequent around it, or if one is far
    from the hub.  What either lacks of the hub is missing from their overlap too.  Only pairs that
    pass these bounds are looked at again.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    least = percent / 100
    reach = (100 + percent) / percent  # linked sets have at most so many elements for each one they share
    rows = written(sketches(documents, shingle), "sketches")
    named = rows.where("n_shingles > 0 and doc_id is not null")
    sets = named.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers"))
    sets = written(sets, "sets")
    banded = sets.select("id", F.explode(_bands("registers")).alias("band"))
    crowded = banded.groupBy("band").agg(F.count("*").alias("k")).where("k > 1")
    shared = written(banded.join(crowded, "band"), "bands")
    central = shared.groupBy("id").agg(F.sum("k").alias("weight"))
    hubs = shared.join(central, "id").groupBy("band").agg(F.max_by("id", F.struct("weight", "id")).alias("hub"))
    members = written(shared.join(hubs, "band").where("id <> hub").select("band", "id", "hub"), "members")

    wanted = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(central.select("id"), "id", "left_semi")
    full = written(wanted.select("id", _sets("text", F.lit(shingle)).alias("hashes")).dropDuplicates(["id"]), "full")

    def compared(pairs: DataFrame, lowest: float) -> DataFrame:
        """Pairs (``id``, ``hub``) estimated at ``lowest`` or more, with both sizes and the comparison of their sets."""
        own, other = sets.select("id", "n", "registers"), sets.select(F.col("id").alias("hub"), F.col("n").alias("n_hub"), F.col("registers").alias("registers_hub"))
        near = pairs.join(own, "id").join(other, "hub").where(_estimate("registers", "registers_hub", "n", "n_hub") >= lowest)
        near = near.select("id", "hub", "n", "n_hub").join(full, "id").join(full.select(F.col("id").alias("hub"), F.col("hashes").alias("hashes_hub")), "hub")
        near = near.select("id", "hub", "n", "n_hub", _compare("hashes", "hashes_hub").alias("found")).select("id", "hub", "n", "n_hub", "found.*")
        return near.withColumn("linked", 100 * F.col("common") >= percent * (F.col("n") + F.col("n_hub") - F.col("common")))

    # A set less similar than 2 * least - 1 to a hub cannot be linked to one that is linked to the hub.
    stars = written(compared(members.select("id", "hub").distinct(), 2 * least - 1 - SLACK), "stars")
    links = stars.where("linked").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(links)

    def placed(frame: DataFrame, name: str) -> DataFrame:
        """``frame`` with the component of the set in column ``name``."""
        found = groups.select(F.col("id").alias(name), F.col("component").alias(f"{name}_group"))
        return frame.join(found, name, "left").withColumn(f"{name}_group", F.coalesce(f"{name}_group", name))

    around = placed(placed(stars, "id"), "hub").select("hub", "id", "n", "n_hub", "common", "gaps", "id_group", "hub_group", F.explode_outer("extras").alias("extra"))
    frequent = around.groupBy("hub", "extra").agg(F.count("*").alias("k")).where(F.col("k") > OFTEN).select("hub", "extra", F.lit(1).alias("often"))
    around = around.join(frequent, ["hub", "extra"], "left").groupBy("hub", "id", "n", "n_hub", "common", "gaps", "id_group", "hub_group")
    around = around.agg(F.count("often").alias("more"), F.collect_list(F.expr("if(often is null, extra, null)")).alias("extras"))
    around = written(around.withColumn("common", F.col("common") + F.col("more")), "around")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("hub", "n_hub", "extras", *(F.col(c).alias(f"{c}_{name}") for c in ("id", "n", "common", "more", "gaps", "id_group")))

    def fits(overlap: Column) -> Column:
        """Whether two sets around a hub with so much in common can be linked."""
        return (F.col("n_a") + F.col("n_b") <= reach * overlap) & (F.col("id_group_a") != F.col("id_group_b"))

    left, right = side(around.where("id_group <> hub_group"), "a"), side(around, "b").drop("n_hub")
    at_most = F.least("common_a", "common_b")

    extra = left.drop("gaps_a", "n_hub").withColumn("extra", F.explode("extras")).drop("extras")
    extra = extra.join(right.drop("gaps_b").withColumn("extra", F.explode("extras")).drop("extras"), ["hub", "extra"]).where("id_group_a <> id_group_b")
    extra = extra.groupBy("id_a", "id_b", "n_a", "n_b", "common_a", "common_b", "id_group_a", "id_group_b", "hub").agg(F.count("*").alias("both"))
    extra = extra.where(fits(at_most + F.col("both"))).select("id_a", "id_b")

    step = float(np.log(1.02))
    sized = F.floor(F.log(F.col("n_b")) / step)
    sizes = F.sequence(F.floor(F.log(least * F.col("n_a")) / step), F.floor(F.log(reach * F.col("common_a") - F.col("n_a")) / step))
    lacking = F.expr(" + ".join(f"bit_count(gaps_a[{k}] | gaps_b[{k}])" for k in range(GAP_WORDS)))
    small = left.drop("extras").where(reach * F.col("common_a") - F.col("n_a") >= least * F.col("n_a")).withColumn("size", F.explode(sizes))
    small = small.join(right.drop("extras").withColumn("size", sized), ["hub", "size"])
    small = small.where(fits(F.least(at_most, F.col("n_hub") - lacking + F.least("more_a", "more_b")))).select("id_a", "id_b")

    near = stars.select("id", "hub", "linked")
    apart = placed(members.join(near, ["id", "hub"], "left").where("linked is null or not linked"), "id")
    far = apart.where("linked is null").select("band", F.col("id").alias("id_a"), F.col("id_group").alias("group_a"))
    far = far.join(apart.select("band", F.col("id").alias("id_b"), F.col("id_group").alias("group_b")), "band").where("group_a <> group_b").select("id_a", "id_b")

    again = extra.unionByName(small).unionByName(far).select(F.greatest("id_a", "id_b").alias("id"), F.least("id_a", "id_b").alias("hub")).distinct()
    more = compared(again, least - SLACK).where("linked").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(links.unionByName(more))

    linked = placed(named.join(sets.select("digest", "id"), "digest"), "id").select("doc_id", "n_shingles", F.col("id_group").alias("component_id"))
    alone = rows.where("not (n_shingles > 0 and doc_id is not null)")
    return linked.unionByName(alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
