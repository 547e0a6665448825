"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; documents link when few of them differ.  Links are
found by multi-index hashing: the fingerprint is cut into two segments, and a
pair that differs in at most ``distance`` bits differs in at most half as many
within one of them.  Each fingerprint is listed under every value of a small
Hamming ball around each of its segments, so such a pair meets under a value
that lies between the two, and its complete distance is then verified.

Groups of thousands of near copies would meet pair by pair.  They are first
merged through the values at half the distance from whole fingerprints: all
that share one lie within the distance of each other by construction, so one
link to the smallest replaces the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfold.llm.components import connected_components
from snapfold.llm.text import LOWER_BYTES, with_text_results
from snapfold.operators.joins import broadcast_if_bounded
from snapfold.work import WorkTables

SHINGLE_WORDS = 4
DISTANCE = 4
HASH_SEED = 42

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_CHUNK = 1 << 18


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, each counted as often as it occurs.

    A bit is set if over half the shingle hashes have it.  A text with fewer
    words than a shingle is one shingle; one without words gives zero.
    """
    words = (text or b"").translate(LOWER_BYTES).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle + 1, 1)
    ends = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros((8, 256), np.int64)
    for at in range(0, last, _CHUNK):
        spans = zip(starts[at : min(at + _CHUNK, last)].tolist(), ends[at : at + _CHUNK].tolist(), strict=True)
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], np.dtype("<u8"))
        octets = hashes.view(np.uint8).reshape(-1, 8)
        for i in range(8):
            counts[i] += np.bincount(octets[:, i], minlength=256)
    bits = (counts @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * bits > last, bitorder="little").view("<u8")[0])


_PRINT = T.StructType([T.StructField("value", T.LongType())])


def _with_print(docs: DataFrame, shingle: int, carry: list[str] | None = None) -> DataFrame:
    """Add the fingerprint of every text as ``_print.value``."""

    def judge(texts):
        found = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(found)], ["value"])

    return with_text_results(docs, "_print", _PRINT, judge, carry=carry)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint: bigint) of every row of ``docs``; a null text has no words."""
    return _with_print(docs, shingle, ["doc_id"]).select("doc_id", F.col("_print.value").alias("fingerprint"))


def _ball(value: Column, bits: int, radius: int) -> Column:
    """Every value that differs from ``value`` in at most ``radius`` of its lowest ``bits`` bits."""
    masks = [0]
    ring = [0]
    for _ in range(radius):
        ring = sorted({m | (1 << i) for m in ring for i in range(bits) if not m >> i & 1} - set(masks))
        masks += ring
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.transform(F.expr(f"array({','.join(_long(m) for m in signed)})"), lambda m: value.bitwiseXOR(m))


def _long(m: int) -> str:
    return "bigint('-9223372036854775808')" if m == -(1 << 63) else f"{m}L"


def _segment_keys(value: Column, distance: int) -> Column:
    """The keys under which a fingerprint is listed, with the segment's number in bit 32."""
    radius = (distance // 2 + 1) // 2
    low = value.bitwiseAND(F.lit((1 << 32) - 1))
    high = F.shiftrightunsigned(value, 32)
    return F.concat(
        _ball(low, 32, radius), F.transform(_ball(high, 32, radius), lambda k: k.bitwiseOR(F.lit(1 << 32)))
    )


def near_duplicate_groups(spark: SparkSession, prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Group the documents of ``prints`` (doc_id, fingerprint) by their links.

    Returns every row with ``component_id``, the smallest doc_id it is
    connected to, itself included.  Rows with a null doc_id take part and get
    the smallest non-null id of their group, null if there is none.
    """
    work = WorkTables(spark, "simhash")
    docs = work.store(prints.select("doc_id", "fingerprint"), "prints")
    values = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    # each value is about to be listed under many keys: spread them over all tasks
    values = work.store(values.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))), "values")

    # Fingerprints that share a segment key with another one.
    listed = values.select(F.col("fingerprint").alias("f"), F.explode(_segment_keys(F.col("fingerprint"), distance)).alias("key"))
    shared = listed.groupBy("key").agg(F.min("f").alias("lo"), F.max("f").alias("hi")).where("lo <> hi").select("key")
    listed = work.store(listed.join(broadcast_if_bounded(shared), "key"), "listed")

    # Merge dense groups: within half the distance of one value means within
    # the distance of each other.  A value has at most as many neighbours as
    # its ball has members, so these windows stay small.
    near = listed.select("f").distinct()
    between = near.select("f", F.explode(_ball(F.col("f"), 64, distance // 2 if distance < 4 else 1)).alias("mid"))
    lowest = between.groupBy("mid").agg(F.min("f").alias("b"), F.max("f").alias("hi")).where("b <> hi").select("mid", "b")
    stars = between.join(lowest, "mid").select(F.col("f").alias("a"), "b")
    merged = connected_components(spark, stars, work, "dense")
    listed = listed.join(merged, listed.f == merged.node, "left").select("key", "f", F.coalesce("root", "f").alias("g"))
    listed = work.store(listed, "grouped")

    # Between groups, complete distances decide.  One side leaves out the
    # largest group of each key: two different groups always show from the other.
    sizes = listed.groupBy("key", "g").count()
    largest = sizes.groupBy("key").agg(F.max_by("g", F.struct("count", "g")).alias("most"), F.count(F.lit(1)).alias("groups"))
    mixed = largest.where("groups > 1").select("key", "most")
    others = listed.join(mixed, "key").where("g <> most").select("key", F.col("f").alias("f1"), F.col("g").alias("g1"))
    pairs = others.join(listed, "key").where(
        (F.col("g") != F.col("g1")) & (F.bit_count(F.col("f").bitwiseXOR(F.col("f1"))) <= distance)
    )
    links = pairs.select(F.col("g1").alias("a"), F.col("g").alias("b")).unionByName(
        merged.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    roots = connected_components(spark, links, work, "all")

    rooted = values.join(roots, values.fingerprint == roots.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = work.store(rooted.join(firsts, "root").select("fingerprint", "component_id"), "named")
    return docs.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_fingerprint(value: Column) -> Column:
    """The 16 lower-case hexadecimal digits of a fingerprint."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def keep_first_of_groups(
    spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE
) -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest doc_id.

    Rows without a doc_id come after all others, and of rows with the same one
    stays, so exactly one row of every group is kept.
    """
    work = WorkTables(spark, "first-of-groups")
    rank = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0).cast("bigint")).alias("id"),
        F.monotonically_increasing_id().alias("row"),
    )
    nested = docs.select(F.struct("*").alias("doc"), "doc_id", "text")
    rows = work.store(_with_print(nested, shingle, ["doc", "doc_id"]).select("doc", "_print", rank.alias("_rank")), "rows")
    groups = near_duplicate_groups(
        spark, rows.select(F.col("_rank").alias("doc_id"), F.col("_print.value").alias("fingerprint")), distance
    )
    copies = broadcast_if_bounded(groups.where("doc_id <> component_id").select(F.col("doc_id.row").alias("_row")))
    kept = rows.join(copies, F.col("_rank.row") == F.col("_row"), "left_anti")
    return kept.select("doc.*")
