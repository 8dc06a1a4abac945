"""Near-duplicate documents by SimHash, with pigeonring filtering of candidate pairs.

A fingerprint holds, per bit, the majority over the XXH64 hashes of a text's word
shingles. Two fingerprints that differ in at most ``max_bits`` of 64 bits are linked,
and linked documents form a group named by its smallest document id.

Null and empty texts have fingerprint 0, which is linked like any other. Rows
without an id take part but never name a group; repeated rows get equal results.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewatch.llm.components import components
from featurewatch.llm.text_bytes import Texts, text_column
from featurewatch.workspace import stored

BITS = 64
SEGMENTS = 8
SEED = 42


def _fingerprint(text: bytes, size: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    span = min(size, len(words))
    begins, ends = (ends - lengths)[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(begins, ends, strict=True)), np.uint64, len(begins))
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[k : k + (1 << 14)].view(np.uint8)).reshape(-1, BITS).sum(0, np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The 64-bit SimHash of each whole text's word shingles, A-Z lower-cased."""

    def compute(texts: Texts) -> dict[str, np.ndarray]:
        data, ends = texts.data.tobytes(), texts.offsets.tolist()
        return {"value": np.array([_fingerprint(data[a:b], shingle_words) for a, b in zip(ends, ends[1:], strict=False)], np.int64)}

    return text_column(text, {"value": pa.int64()}, compute)["value"]


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between all distinct ``fingerprint`` values within ``max_bits`` bits.

    The bits form a ring of equal segments. If two values differ in at most
    ``max_bits`` bits, then from some segment on, every chain of consecutive segments
    differs in at most its proportional part. Two chains give the join key:

    * the longest whose part is below one bit must be equal;
    * all segments but the last differ in at most ``max_bits - 1`` bits, so that many of
      those after the equal ones may differ and the others are equal too.

    The chains between are checked one by one before the last, the full Hamming
    distance. With two bits, candidates agree in 48 of 64 bits, so a bucket holds
    near neighbours only, however many values there are.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be from 0 to {SEGMENTS - 1}")
    if max_bits == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    width = BITS // SEGMENTS
    equal = -(-SEGMENTS // max_bits) - 1
    turn = f"shiftleft(fingerprint, {width} * start) | shiftrightunsigned(fingerprint, {BITS} - {width} * start)"
    probes = (
        prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("start"))
        .withColumn("ring", F.expr(turn))
        .withColumn("key", F.shiftrightunsigned("ring", BITS - width * equal))
    )
    probes = stored(_shared(probes, ["start", "key"]).drop("key"), "probes")

    between = range(equal, SEGMENTS - 1)
    open_segments = combinations(between, min(max_bits - 1, len(between)))
    masks = [sum(((1 << width) - 1) << (BITS - width * (k + 1)) for k in range(SEGMENTS - 1) if k not in free) for free in open_segments]
    signed = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in masks])
    probes = probes.select("fingerprint", "start", "ring", F.posexplode(signed).alias("split", "mask"))
    probes = probes.withColumn("key", F.col("ring").bitwiseAND(F.col("mask"))).drop("mask")
    probes = stored(_shared(probes, ["start", "split", "key"]), "probes")

    other = probes.select("start", "split", "key", F.col("fingerprint").alias("b"), F.col("ring").alias("other"))
    pairs = probes.withColumnRenamed("fingerprint", "a").join(other, ["start", "split", "key"]).where("a < b")
    for chain in range(equal + 1, SEGMENTS + 1):
        differs = F.bit_count(F.shiftrightunsigned(F.col("ring").bitwiseXOR(F.col("other")), BITS - width * chain))
        pairs = pairs.where(differs <= chain * max_bits // SEGMENTS)
    return pairs.select("a", "b")


def _shared(probes: DataFrame, key: list[str]) -> DataFrame:
    """The probes that meet another one under ``key``."""
    return probes.join(probes.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where("size > 1").drop("size"), key)


def near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Each document's ``fingerprint`` (bigint) and ``component_id``, the smallest id in its group."""
    prints = stored(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = components(links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(first, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The documents that come first in their group, with all their columns.

    Rows that share an id are one document and stay together; rows without an id stay.
    """
    copies = near_duplicates(documents, shingle_words, max_bits).where("doc_id > component_id").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
