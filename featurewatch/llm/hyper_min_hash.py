"""Near-duplicate documents by HyperMinHash, confirmed on their whole shingle sets.

A document is the set of its distinct strings of five words. Its hashes are dealt to buckets,
and each bucket keeps its smallest hash, compressed to the number of leading zeros and a few
bits after them. Documents that agree on a band of such registers are candidates. The share
of equal registers, less those equal by chance, estimates their likeness; candidates that
may be alike enough are confirmed by comparing both sets.

Equal sets are one node, so exact copies are never paired. Nodes of one band are first
compared with its most central one only, as most near copies are linked by it. What is
left are nodes of one band in different groups: these are compared with each other, where a
band holds many only if the rare shingles of both leave room for it. Alike documents agree on many
bands: a pair right at the limit is missed about once in a million.

Words are split at space and ``\t\n\v\f\r``, with A-Z lower-cased. A text of fewer than five
words has one shingle, all its words. Null texts and texts without a word have none and are
linked with nothing. Rows that share an id are one document, linked if any of its texts is.
Rows without an id take part in the group of documents with their set, but never link or
name one. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewatch.llm.components import components
from featurewatch.llm.text_bytes import Texts, pieces, range_hashes, scramble, text_column, window_hashes
from featurewatch.workspace import held, stored

SHINGLE_WORDS = 5
# Linked documents share at least so many percent of their shingles.
MIN_PERCENT = 85
BUCKETS = 128
# Bits kept after a hash's leading zeros.
MANTISSA = 10
# Registers per band.
BAND = 5
# Where more nodes than this share a band, those that cannot be alike are told by their rare shingles:
# those that no more than this hold.
CROWDED = 8
# Standard errors by which an estimate may fall short of the limit.
MARGIN = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 0x20


def shingle_sets(texts: Texts, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and where each text's begin and end.

    A text with fewer words has one shingle, all its words.
    """
    lowered = Texts(_LOWER[texts.data], texts.offsets)
    starts, ends, owners = lowered.words()
    words = range_hashes(lowered.data, starts, ends)
    at, hashes = window_hashes(words, owners, size)
    of_text = owners[at]
    counts = np.bincount(owners, minlength=len(texts))
    begins = np.searchsorted(owners, np.arange(len(texts)))
    for words_left in range(1, size):
        short = np.flatnonzero(counts == words_left)
        if len(short):
            whole = sum(words[begins[short] + k] * np.uint64(2 * k + 3) for k in range(words_left))
            hashes, of_text = np.concatenate([hashes, scramble(whole + np.uint64(words_left))]), np.concatenate([of_text, short])
    order = np.lexsort((hashes, of_text))
    hashes, of_text = hashes[order], of_text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of_text[1:] != of_text[:-1])
    return hashes[new], np.searchsorted(of_text[new], np.arange(len(texts) + 1))


def registers(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Per text and bucket the leading zeros and next ``MANTISSA`` bits of its smallest hash, from 1 on; 0 if empty."""
    mixed = scramble(hashes + np.uint64(0x632BE59BD9B4E019))
    texts = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    place = texts * BUCKETS + (mixed >> np.uint64(57)).astype(np.int64)
    least = np.full((len(edges) - 1) * BUCKETS, np.iinfo(np.uint64).max, np.uint64)
    rest = (mixed << np.uint64(7)) >> np.uint64(8)
    np.minimum.at(least, place, rest)
    # 56 bits remain; as a float a number shows its leading zeros, and the bits after its first one.
    parts, exponents = np.frexp(np.maximum(least, 1).astype(np.float64))
    zeros = np.clip(56 - exponents, 0, 62)
    mantissa = ((parts * 2 - 1) * (1 << MANTISSA)).astype(np.int64)
    packed = zeros * (1 << MANTISSA) + mantissa + 1
    packed[least == np.iinfo(np.uint64).max] = 0
    return packed.astype(np.uint16).reshape(-1, BUCKETS)


def band_keys(found: np.ndarray) -> np.ndarray:
    """A key per text and band of registers; 0 where all of them are empty."""
    count = BUCKETS // BAND
    bands = found[:, : count * BAND].reshape(-1, count, BAND).astype(np.uint64)
    mixed = np.zeros(bands.shape[:2], np.uint64)
    for k in range(BAND):
        mixed = scramble(mixed + bands[:, :, k] + np.uint64(1))
    mixed = scramble(mixed + np.arange(count, dtype=np.uint64)) | np.uint64(1)
    mixed[~bands.any(2)] = 0
    return mixed


def sketch(text: Column) -> Column:
    """Per text its number of shingles ``size``, its ``registers``, ``bands`` and two hashes of the whole set."""

    def compute(texts: Texts) -> dict[str, np.ndarray]:
        hashes, edges = shingle_sets(texts)
        found = registers(hashes, edges)
        bands = band_keys(found)
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(scramble(hashes + np.uint64(salt)))]) for salt in (1, 2)]
        a, b = ((s[edges[1:]] - s[edges[:-1]]).view(np.int64) for s in sums)
        listed, packed = np.empty(len(texts), object), np.empty(len(texts), object)
        for k in range(len(texts)):
            listed[k], packed[k] = bands[k][bands[k] > 0].view(np.int64), found[k].tobytes()
        return {"size": np.diff(edges), "set_a": a, "set_b": b, "registers": packed, "bands": listed}

    fields = {"size": pa.int64(), "set_a": pa.int64(), "set_b": pa.int64(), "registers": pa.binary(), "bands": pa.list_(pa.int64())}
    return text_column(text, fields, compute)


def _packed_sets(text: pa.Array) -> pa.Array:
    """Each text's sorted shingle hashes, as bytes."""
    out = []
    for texts in pieces(text):
        hashes, edges = shingle_sets(texts)
        out += [hashes[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]
    return pa.array(out, pa.binary())


def _listed_sets(text: pa.Array) -> pa.Array:
    """Each text's shingle hashes, as a list."""
    packed = _packed_sets(text)
    flat = pa.array(np.frombuffer(b"".join(packed.to_pylist()), np.int64))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(x.as_buffer()) // 8 for x in packed])), pa.int32()), flat)


def estimated(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of sets by their registers, and the number of registers that tell it.

    Two unequal smallest hashes can have equal registers: where both have ``z`` leading
    zeros, with a chance of ``2**-MANTISSA``. Summed over ``z`` that gives 0.72 of it, times the
    chance that the minima of both sets are of one size.
    """
    used = np.maximum(((a > 0) | (b > 0)).sum(1), 1)
    equal = ((a == b) & (a > 0)).sum(1) / used
    chance = 0.72 / (1 << MANTISSA) * sizes * other_sizes / (sizes + other_sizes) ** 2.0
    return (equal - chance) / (1 - chance), used


def _may_be_alike(min_percent: int):
    def run(a: pa.Array, b: pa.Array, sizes: pa.Array, other_sizes: pa.Array) -> pa.Array:
        sides = [np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, BUCKETS) for x in (a, b)]
        likeness, used = estimated(*sides, sizes.to_numpy(), other_sizes.to_numpy())
        limit = min_percent / 100
        return pa.array(likeness + MARGIN * np.sqrt(limit * (1 - limit) / used) >= limit)

    return F.arrow_udf(run, "boolean")


def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """Shingles that both packed sets hold."""
    sets = ((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)) for x, y in zip(a, b, strict=True))
    return pa.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in sets], pa.int64())


def _confirmed(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose whole sets are alike enough."""
    sides = [nodes.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("registers").alias(f"registers_{x}")) for x in "ab"]
    sized = pairs.join(sides[0], "a").join(sides[1], "b").where(f"100 * least(size_a, size_b) >= {min_percent} * greatest(size_a, size_b)")
    likely = stored(sized.where(_may_be_alike(min_percent)("registers_a", "registers_b", "size_a", "size_b")).select("a", "b").distinct(), "likely-pairs")
    # Stored, the few ids have a known size, and Spark need not shuffle all texts to find theirs.
    wanted = stored(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired-ids")
    sets = stored(documents.join(wanted, "doc_id").select("doc_id", F.arrow_udf(_packed_sets, "binary").asNondeterministic()("text").alias("set")), "shingle-sets")
    both = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.arrow_udf(_shared, "bigint").asNondeterministic()("set_a", "set_b")
    total = F.expr("(octet_length(set_a) + octet_length(set_b)) div 8")
    compared = both.select("a", "b", total.alias("total"), shared.alias("shared"))
    return stored(compared.where(f"100 * shared >= {min_percent} * (total - shared)").select("a", "b").distinct(), "confirmed-pairs")


def _central_pairs(keyed: DataFrame) -> DataFrame:
    """Each node with the node of its band that shares bands with most others."""
    weights = keyed.groupBy("node").agg(F.sum("held").alias("weight"))
    centres = keyed.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", -F.col("node"))).alias("top"))
    pairs = keyed.join(centres, "key").select(F.col("node").alias("a"), (-F.col("top.col2")).alias("b"))
    return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _parted(keyed: DataFrame) -> DataFrame:
    """``key, node, component, held`` of the keys that still hold several components."""
    keys = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("held"), F.min("component").alias("least"), F.max("component").alias("most"))
    return keyed.select("key", "node", "component").join(keys.where("least < most").select("key", "held"), "key")


def _rare_shingles(members: DataFrame, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Shingles that at most ``CROWDED`` members hold: ``node, count`` of those of one member, and ``node, component, shingle`` of the others."""
    # Stored alone, the ids are small enough for Spark to find their texts without a shuffle of all texts.
    wanted = stored(members.select(F.col("node").alias("doc_id")), "crowded-ids")
    listed = F.arrow_udf(_listed_sets, "array<bigint>").asNondeterministic()("text")
    with held(documents.join(wanted, "doc_id").select(F.col("doc_id").alias("node"), listed.alias("set")), "crowded-shingles") as sets:
        shingles = sets.join(members.select("node", "component"), "node").select("node", "component", F.explode("set").alias("shingle"))
        holders = shingles.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last"), F.count(F.lit(1)).alias("holders"))
        rare = holders.where(f"node = last or holders <= {CROWDED}").select("node", F.when(F.col("node") != F.col("last"), F.col("shingle")).alias("shingle"))
        counts = stored(rare.groupBy("node", "shingle").agg(F.count(F.lit(1)).alias("count")), "rare-shingles")
        shared = stored(shingles.join(counts.select("shingle"), "shingle"), "shared-shingles")
    return counts.where("shingle is null").select("node", "count"), shared


def _pairs_between_groups(keyed: DataFrame, nodes: DataFrame, documents: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of nodes that share a band, are not yet connected and may be alike enough.

    In a crowd of near copies that differ too much, each mostly has shingles that few others
    have. Nodes that share such rare shingles are met by them. All other pairs have only
    frequent ones in common: alike sets then have few rare ones together, so at least one
    of the two has few, and only those are compared with all others.
    """
    parted = stored(_parted(keyed), "parted-bands")
    crowded = stored(parted.where(F.col("held") > CROWDED).groupBy("node", "component").agg(F.collect_set("key").alias("keys")), "crowded-sets")
    own, shares = _rare_shingles(crowded, documents)
    rare = own.unionByName(shares.groupBy("node").count()).groupBy("node").agg(F.sum("count").alias("rare"))
    # Where an id has several texts, it is not known which of them its rare shingles are from.
    texts = documents.select(F.col("doc_id").alias("node")).join(crowded.select("node"), "node").groupBy("node").agg(F.count(F.lit(1)).alias("texts"))
    sizes = nodes.groupBy("node").agg(F.max("size").alias("size")).join(texts, "node").join(rare, "node", "left")
    told = F.when(F.col("texts") == 1, F.coalesce("rare", F.lit(0))).otherwise(F.lit(0))
    sized = stored(crowded.join(sizes, "node").select("node", "component", "keys", "size", told.alias("rare")), "crowded-sizes")
    many = parted.where(F.col("held") > CROWDED).select("key", "node").join(sized, "node")

    def met(left: DataFrame, right: DataFrame) -> DataFrame:
        other = right.select("key", *[F.col(c).alias(f"{c}_b") for c in right.columns if c != "key"])
        return left.join(other, "key").where("component != component_b")

    def alike(shared: Column) -> Column:
        common = F.least(F.expr("size - rare"), F.expr("size_b - rare_b")) + shared
        return 100 * common >= min_percent * (F.expr("size + size_b") - common)

    few = met(*[parted.where(F.col("held") <= CROWDED).select("key", "node", "component")] * 2).where("node > node_b")
    clean = F.expr(f"rare * {100 + min_percent} <= {100 - min_percent} * size")
    room = F.expr(f"rare * 100 <= {100 - min_percent} * size")
    # A pair that shares several bands is met in the first of them only.
    met_often = met(many.where(clean), many.where(room)).where(alike(F.lit(0))).where("key = array_min(array_intersect(keys, keys_b))")
    shared = met(*[shares.withColumnRenamed("shingle", "key")] * 2).where("node > node_b").groupBy("node", "node_b").count()
    sides = sized.select("node", "size", "rare")
    sharing = shared.join(sides, "node").join(sides.toDF("node_b", "size_b", "rare_b"), "node_b").where(alike(F.col("count"))).select("node", "node_b")
    pairs = few.select("node", "node_b").unionByName(met_often.select("node", "node_b")).unionByName(sharing)
    return pairs.select(F.greatest("node", "node_b").alias("a"), F.least("node", "node_b").alias("b")).distinct()


def near_duplicate_sets(documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id``: size of each document's set, and the smallest id it is linked with."""
    documents = documents.select("doc_id", "text")
    sketches = stored(documents.select("doc_id", sketch(F.col("text")).alias("_s")).select("doc_id", "_s.*"), "sketches")
    one_set = ["size", "set_a", "set_b"]
    firsts = sketches.where("size > 0 and doc_id is not null").groupBy(*one_set).agg(F.min("doc_id").alias("node"))
    nodes = stored(firsts.join(sketches.withColumnRenamed("doc_id", "node"), ["node", *one_set]).select("node", "size", "registers", "bands"), "sets")

    keys = nodes.select("node", F.explode("bands").alias("key")).distinct()
    keyed = stored(keys.join(keys.groupBy("key").agg(F.count(F.lit(1)).alias("held")).where("held > 1"), "key"), "shared-bands")
    links = _confirmed(_central_pairs(keyed), nodes, documents, min_percent)
    grouped = keyed.drop("held").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    links = links.unionByName(_confirmed(_pairs_between_groups(grouped, nodes, documents, min_percent), nodes, documents, min_percent))

    named = stored(sketches.where("size > 0").select("doc_id", *one_set).join(firsts, one_set, "left").select("doc_id", "size", "node"), "named-sets")
    # Rows of one id are one document, so its sets are linked as well.
    several = named.where("doc_id is not null").groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most")
    same_id = named.join(several, "doc_id").select(F.col("node").alias("a"), "b")
    found = named.join(components(links.unionByName(same_id)), "node", "left").select("doc_id", "size", F.coalesce("component", "node").alias("component_id"))
    alone = sketches.where("size = 0").select("doc_id", "size", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumnRenamed("size", "n_shingles")
