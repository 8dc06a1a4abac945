"""Remove every long byte string that also stands in an earlier document.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with
a smaller id. Strings are judged on the input, and none crosses a document's end.

Each such string is keyed by the smallest hash of its shorter substrings, so equal strings
have equal keys, and neighbouring strings mostly share one. Keys found in one text only are
set aside first. What the other keys cover goes to shards by key; each shard sorts its
suffixes by induced sorting, and common prefixes of neighbours show the repeated strings.
Texts that repeat as a whole are found by their hash and not sorted again.

Null and empty texts have nothing to remove. Rows without an id keep everything and count
as no one's earlier document. Rows that share an id are never earlier than each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewatch.llm.suffix_array import repeats_previous, suffix_array
from featurewatch.llm.text_bytes import Texts, pieces, powers, range_hashes, scramble
from featurewatch.workspace import stored

LENGTH = 50
KEY_BYTES = 20
# Text bytes per shard; the number of shards grows with the input.
SHARD_BYTES = 1 << 20

# Inverse, modulo 2**64, of the base that ``powers`` raises.
_UNSTEP = np.uint64(pow(int(powers(2)[1]), -1, 1 << 64))


def string_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``LENGTH``-byte strings with one key: the first start, the number of starts, and the key."""
    size = len(texts.data)
    count = size - LENGTH + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((texts.data.astype(np.uint64) + np.uint64(1)) * powers(size), out=sums[1:])
    back = np.full(size - KEY_BYTES + 1, _UNSTEP, np.uint64)
    back[0] = 1
    least = scramble((sums[KEY_BYTES:] - sums[:-KEY_BYTES]) * np.multiply.accumulate(back))
    spans, reach = LENGTH - KEY_BYTES + 1, 1
    while reach < spans:
        step = min(reach, spans - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    # Strings that would cross a text's end do not count.
    room = np.repeat(texts.offsets[1:], np.diff(texts.offsets))[:count] - np.arange(count) >= LENGTH
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (room[1:] != room[:-1]) | np.isin(np.arange(1, count), texts.offsets)
    starts = np.flatnonzero(new)
    lengths = np.diff(starts, append=count)
    inside = room[starts]
    return starts[inside], lengths[inside], least[starts[inside]]


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) * np.uint64(shards) >> np.uint64(24)).astype(np.int64)


def _packed(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _dealt(shards: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The columns' values for each shard, packed."""
    order = np.argsort(shards, kind="stable")
    edges = np.flatnonzero(np.diff(shards[order], prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:], strict=False):
        yield int(shards[order[a]]), *(column[order[a:b]].tobytes() for column in columns)


def _send_keys(shards: int):
    schema = pa.schema([("shard", pa.int32()), ("texts", pa.binary()), ("keys", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column("text_id").to_numpy(), 0
            for texts in pieces(batch.column("text")):
                starts, _, keys = string_keys(texts)
                owners = texts.owner(starts)
                # Within a shard 32 more bits of the key tell strings apart; a clash costs time, not truth.
                short = (keys >> np.uint64(8)).astype(np.uint32)
                yield _packed(schema, list(_dealt(_shard(keys, shards), ids[done : done + len(texts)][owners], short)))
                done += len(texts)

    return run


def _shared_keys(table: pa.Table) -> pa.Table:
    """Of one shard's keys, those of at least two texts, per text."""
    texts = np.frombuffer(b"".join(table.column("texts").to_pylist()), np.int64)
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint32)
    order = np.argsort(keys, kind="stable")
    begins = np.flatnonzero(np.diff(keys[order].astype(np.int64), prepend=-1))
    several = np.minimum.reduceat(texts[order], begins) < np.maximum.reduceat(texts[order], begins)
    chosen = order[np.repeat(several, np.diff(begins, append=len(keys)))]
    chosen = chosen[np.argsort(texts[chosen], kind="stable")]
    edges = np.flatnonzero(np.diff(texts[chosen], prepend=~texts[chosen[:1]])) if len(chosen) else chosen
    sizes = np.diff(edges, append=len(chosen)) * 4
    packed = pa.Array.from_buffers(pa.binary(), len(edges), [None, pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.py_buffer(keys[chosen].copy())])
    return pa.table({"text_id": pa.array(texts[chosen[edges]], pa.int64()), "keys": packed})


def _send_strings(shards: int):
    schema = pa.schema([("shard", pa.int32()), ("owners", pa.binary()), ("starts", pa.binary()), ("sizes", pa.binary()), ("strings", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.stack([batch.column("doc_id").to_numpy(), batch.column("text_id").to_numpy()], 1)
            shared, done = batch.column("keys"), 0
            for texts in pieces(batch.column("text")):
                starts, lengths, keys = string_keys(texts)
                owners = texts.owner(starts)
                edges = np.searchsorted(owners, np.arange(len(texts) + 1))
                short = (keys >> np.uint64(8)).astype(np.uint32)
                wanted = [np.isin(short[edges[k] : edges[k + 1]], np.frombuffer(b"".join(shared[done + k].as_py()), np.uint32)) for k in range(len(texts))]
                chosen = np.flatnonzero(np.concatenate(wanted))
                rows = []
                to = _shard(keys[chosen], shards)
                order = np.argsort(to, kind="stable")
                cuts = np.flatnonzero(np.diff(to[order], prepend=-1, append=-1))
                for a, b in zip(cuts, cuts[1:], strict=False):
                    mine = chosen[order[a:b]]
                    sizes = lengths[mine] + LENGTH - 1
                    at = np.arange(int(sizes.sum())) + np.repeat(starts[mine] - np.cumsum(sizes) + sizes, sizes)
                    rows.append((int(to[order[a]]), both[done + owners[mine]].tobytes(), (starts[mine] - texts.offsets[owners[mine]]).tobytes(), sizes.tobytes(), texts.data[at].tobytes()))
                yield _packed(schema, rows)
                done += len(texts)

    return run


def _repeated_strings(table: pa.Table) -> pa.Table:
    """Where one shard's strings repeat an earlier document, as byte spans per text."""
    joined = {name: b"".join(table.column(name).to_pylist()) for name in ("owners", "starts", "sizes", "strings")}
    owners = np.frombuffer(joined["owners"], np.int64).reshape(-1, 2)
    starts, sizes = np.frombuffer(joined["starts"], np.int64), np.frombuffer(joined["sizes"], np.int64)
    data, ends = np.frombuffer(joined["strings"], np.uint8), np.cumsum(sizes)

    # Equal stretches are sorted once, for the smallest id that has them.
    _, first, same = np.unique(range_hashes(data, ends - sizes, ends), return_index=True, return_inverse=True)
    smallest = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(smallest, same, owners[:, 0])
    spread = sizes[first] + 1
    begins = np.cumsum(spread) - spread
    strings = joined["strings"]
    text = np.frombuffer(b"\xfe".join(strings[a:b] for a, b in zip((ends - sizes)[first].tolist(), ends[first].tolist(), strict=True)) + b"\xfe", np.uint8)

    order = suffix_array(text, LENGTH)
    group = np.cumsum(~repeats_previous(text, order, LENGTH)[order]) - 1
    earliest = np.full(int(group[-1]) + 1, np.iinfo(np.int64).max)
    holder = np.repeat(smallest, spread)
    np.minimum.at(earliest, group, holder[order])
    of_place = np.empty(len(text), np.int64)
    of_place[order] = earliest[group]

    count = sizes - LENGTH + 1
    string = np.repeat(np.arange(len(sizes)), count)
    step = np.arange(len(string)) - np.repeat(np.cumsum(count) - count, count)
    covered = of_place[begins[same][string] + step] < owners[string, 0]
    string, place = string[covered], (starts[string] + step)[covered]
    new = np.ones(len(string), bool)
    new[1:] = (string[1:] != string[:-1]) | (place[1:] != place[:-1] + 1)
    opened = np.flatnonzero(new)
    last = np.append(opened[1:], len(string))[: len(opened)] - 1
    return pa.table({
        "doc_id": pa.array(owners[string[opened], 0], pa.int64()),
        "text_id": pa.array(owners[string[opened], 1], pa.int64()),
        "begin": pa.array(place[opened], pa.int64()),
        "end": pa.array(place[last] + LENGTH, pa.int64()),
    })


def _remaining(text: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
    """Size, removed bytes and spans, and the hash of what is left of each text."""
    rows = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
    k = 0
    for texts in pieces(text):
        for a, b in zip(texts.offsets, texts.offsets[1:], strict=False):
            data = texts.data[a:b]
            marks = np.zeros(len(data) + 1, np.int64)
            if begins[k].is_valid:
                np.add.at(marks, np.minimum(begins[k].values.to_numpy(), len(data)), 1)
                np.add.at(marks, np.minimum(ends[k].values.to_numpy(), len(data)), -1)
            gone = np.cumsum(marks[:-1]) > 0
            rows["n_bytes"].append(len(data))
            rows["n_removed"].append(int(gone.sum()))
            rows["n_spans"].append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            rows["kept_sha256"].append(hashlib.sha256(data[~gone].tobytes()).hexdigest())
            k += 1
    return pa.StructArray.from_arrays([pa.array(v, pa.string() if n == "kept_sha256" else pa.int64()) for n, v in rows.items()], names=list(rows))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every document."""
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    ids = stored(documents.select("doc_id", "text_id", F.xxhash64("text", F.lit(1)).alias("check"), F.octet_length("text").alias("size")), "text-ids")
    first = ids.where("doc_id is not null").groupBy("text_id", "check").agg(F.min("doc_id").alias("first_id"))
    copies = ids.join(first, ["text_id", "check"]).where(f"doc_id > first_id and size >= {LENGTH}")
    whole = copies.select("doc_id", "text_id", F.lit(0).cast("long").alias("begin"), F.col("size").cast("long").alias("end")).distinct()

    total = ids.agg(F.sum("size")).first()[0] or 0
    shards = int(total // SHARD_BYTES) + 1
    named = documents.where("doc_id is not null")
    sent = named.select("text_id", "text").mapInArrow(_send_keys(shards), "shard int, texts binary, keys binary")
    shared = sent.groupBy("shard").applyInArrow(_shared_keys, "text_id bigint, keys binary")
    keys = shared.groupBy("text_id").agg(F.collect_list("keys").alias("keys")).join(first.select("text_id", F.col("first_id").alias("doc_id")), "text_id")

    strings = named.join(keys, ["doc_id", "text_id"]).select("doc_id", "text_id", "text", "keys")
    strings = strings.mapInArrow(_send_strings(shards), "shard int, owners binary, starts binary, sizes binary, strings binary")
    spans = strings.groupBy("shard").applyInArrow(_repeated_strings, "doc_id bigint, text_id bigint, begin bigint, end bigint")
    spans = stored(spans.unionByName(whole), "repeated-spans")

    removed = spans.groupBy("doc_id", "text_id").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    left = F.arrow_udf(_remaining, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string").asNondeterministic()
    found = documents.join(removed, ["doc_id", "text_id"], "left").select("doc_id", left("text", "begins", "ends").alias("_left"))
    return found.select("doc_id", "_left.*")
