"""Compare the vocabulary of each source with the other sources and all texts of its language.

Terms are runs of letters; all characters beyond ASCII count as letters, and only A-Z are
lower-cased. A language keeps the terms that at least ``min_documents`` of its documents
hold. They are found without counting every rare string: documents are counted per byte
prefix, level by level. A prefix held by too few is discarded, and with it all terms that
begin so; only terms that survive the last level are counted whole.

Which prefixes survive is passed on in a filter of fixed size. Its false hits cost time,
not truth, as complete terms are counted exactly.

With smoothed shares ``p`` of a source and ``q`` of what it is compared with, in billionths, a
term's divergence is ``(p - q)^2 / q``, rounded down.

Null texts, languages and sources count as empty strings. Every row is a document, repeated
or not; other columns are ignored. A source without terms is still compared. Very long
texts and terms are counted whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurewatch.llm.text_bytes import Texts, folded, pieces, range_hashes, scramble
from featurewatch.workspace import stored

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Bytes of the prefixes that documents are counted by before complete terms are.
PREFIX_BYTES = (4, 8)
# Size of the filter of surviving prefixes, in 64-bit words, whatever the vocabulary.
FILTER_WORDS = 1 << 18

# Of a language: its sources, and for each of them and for all texts the terms counted plus those kept.
Sizes = tuple[list[str], np.ndarray, int]

COMPARED = "lang string, source string, part string, item string, value bigint"
TERM_COUNTS = "lang string, source string, term string, documents bigint, count bigint"


def prefix_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int, scopes: np.ndarray) -> np.ndarray:
    """A key for each term's first ``size`` (up to 8) bytes within its language."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[starts]
    spare = np.uint64(8) * (np.uint64(8) - np.minimum(ends - starts, size).astype(np.uint64))
    return scramble(scramble((eight << spare) + spare) + scopes)


def _place(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ((keys >> np.uint64(6)) & np.uint64(FILTER_WORDS - 1)).astype(np.int64), keys & np.uint64(63)


class Survivors:
    """A fixed-size filter of the prefixes of one level that enough documents hold."""

    def __init__(self, size: int, bits: np.ndarray):
        self.size, self.bits = size, bits

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        word, bit = _place(prefix_keys(data, starts, ends, self.size, scopes))
        return np.flatnonzero((self.bits[word] >> bit) & np.uint64(1))


def _terms(texts: Texts, scopes: np.ndarray, known: Survivors | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes, and start, end and text number of each term that may be kept."""
    data = folded(texts.data, digits=False, accents=False)
    starts, ends, owners = Texts(data, texts.offsets).words()
    if known:
        chosen = known.of(data, starts, ends, scopes[owners])
        starts, ends, owners = starts[chosen], ends[chosen], owners[chosen]
    return data, starts, ends, owners


def _counts(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each distinct key: where it first stands, how many texts hold it, and how often it stands in all."""
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    begins = np.flatnonzero(new)
    new[1:] |= owners[1:] != owners[:-1]
    texts = np.add.reduceat(new, begins, dtype=np.int64) if len(begins) else begins
    return order[begins], texts, np.diff(begins, append=len(keys))


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as text."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])])


def _by_group(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The rows by language and source, so that the texts counted together share most of their terms."""
    return batch.take(pc.sort_indices(batch, [(name, "ascending") for name in batch.schema.names if name != "text"]))


def _count_prefixes(size: int, known: Survivors | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_by_group, batches):
            scopes, done = batch.column("scope").to_numpy().view(np.uint64), 0
            for texts in pieces(batch.column(1)):
                mine = scopes[done : done + len(texts)]
                data, starts, ends, owners = _terms(texts, mine, known)
                keys = prefix_keys(data, starts, ends, size, mine[owners])
                first, documents, _ = _counts(keys, owners)
                yield pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(documents)], names=["key", "documents"])
                done += len(texts)

    return run


def _count_terms(known: Survivors | None):
    names = [part.split()[0] for part in TERM_COUNTS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_by_group, batches):
            scopes, done = batch.column("scope").to_numpy().view(np.uint64), 0
            langs, sources = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
            groups = scramble(langs.indices.to_numpy().astype(np.uint64) * np.uint64(len(batch)) + sources.indices.to_numpy().astype(np.uint64))
            for texts in pieces(batch.column("text")):
                data, starts, ends, owners = _terms(texts, scopes[done : done + len(texts)], known)
                first, documents, count = _counts(range_hashes(data, starts, ends) + groups[owners + done], owners)
                row = pa.array(owners[first] + done)
                columns = [batch.column("lang").take(row), batch.column("source").take(row), _strings(data, starts[first], ends[first])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(documents), pa.array(count)], names=names)
                done += len(texts)

    return run


def _survivors(counts: DataFrame, size: int, min_documents: int) -> Survivors:
    """The filter of prefixes with enough documents; at most ``FILTER_WORDS`` numbers reach the driver."""
    kept = counts.groupBy("key").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
    word = F.shiftrightunsigned("key", 6).bitwiseAND(F.lit(FILTER_WORDS - 1))
    found = kept.groupBy(word.alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_WORDS, np.int64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return Survivors(size, bits.view(np.uint64))


def kept_terms(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, term, total, sources``: terms that enough documents hold, with their count and that of each source."""
    texts = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    texts = texts.select(F.xxhash64("lang").alias("scope"), "lang", "source", "text")
    known = None
    for size in PREFIX_BYTES:
        counts = texts.select("scope", "text").mapInArrow(_count_prefixes(size, known), "key bigint, documents bigint")
        known = _survivors(counts, size, min_documents)
    # Placed by term, the counts need no second shuffle to bring a term's sources together.
    counts = texts.mapInArrow(_count_terms(known), TERM_COUNTS).repartition("lang", "term")
    by_source = counts.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("total"), F.collect_list(F.struct("source", "count")).alias("sources")
    )
    return by_term.where(F.col("documents") >= min_documents).drop("documents")


def _shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Smoothed shares in billionths, three decimal digits at a time, so that no product overflows."""
    whole, rest = np.divmod(counts + 1, sizes)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, sizes)
        whole = whole * 1000 + digits
    return whole + 1


def _compared(groups: dict[str, Sizes], top_terms: int):
    """Per batch of terms: divergence of every two sources of a language, and the terms that each source overuses most."""
    names = [part.split()[0] for part in COMPARED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                mine = batch.filter(pc.equal(batch.column("lang"), lang))
                sources, sizes, lang_size = groups[lang]
                found = mine.column("sources")
                entries, terms = found.flatten(), np.repeat(np.arange(len(found)), pc.list_value_length(found).to_numpy())
                counts = np.zeros((len(found), len(sources)), np.int64)
                counts[terms, pc.index_in(entries.field("source"), value_set=pa.array(sources, pa.string())).to_numpy()] = entries.field("count").to_numpy()
                shares = _shares(counts, sizes)
                in_lang = _shares(mine.column("total").to_numpy(), lang_size)
                for k, source in enumerate(sources):
                    p = shares[:, k]
                    sums = ((p[:, None] - shares) ** 2 // shares).sum(0)
                    over = np.flatnonzero((counts[:, k] > 0) & (p > in_lang))
                    values = (p[over] - in_lang[over]) ** 2 // in_lang[over]
                    if len(over) > top_terms:
                        # Those that tie with the last one go on too.
                        best = values >= np.partition(values, -top_terms)[-top_terms]
                        over, values = over[best], values[best]
                    for part, items, value in (("pair", pa.array(sources, pa.string()), sums), ("term", mine.column("term").take(pa.array(over)), values)):
                        same = [pa.array([text] * len(items), pa.string()) for text in (lang, source, part)]
                        yield pa.RecordBatch.from_arrays([*same, items, pa.array(value, pa.int64())], names=names)

    return run


def compare_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` lists the other sources by their divergence over all kept terms; part
    ``term`` lists the ``top_terms`` terms that the source overuses most against its language.
    As the result has a row for every two sources of a language, sources are few, and one
    number for each is sent to all tasks.
    """
    terms = stored(kept_terms(documents, min_documents), "kept-terms")
    sources = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")]).distinct()
    of_lang = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_size"))
    of_source = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("count").alias("size"))
    sources = stored(sources.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").na.fill(0, ["size", "terms", "lang_size"]), "sources")

    by_lang: dict[str, list] = {}
    for row in sources.where("terms > 0").orderBy("lang", "source").collect():
        by_lang.setdefault(row.lang, []).append((row.source, row.size + row.terms, row.lang_size + row.terms))
    groups = {lang: ([r[0] for r in rows], np.array([r[1] for r in rows], np.int64), rows[0][2]) for lang, rows in by_lang.items()}
    found = stored(terms.mapInArrow(_compared(groups, top_terms), COMPARED), "compared-terms")

    sums = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    two = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = two.join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"]).withColumn("part", F.lit("pair"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    overused = found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(overused).select("lang", "source", "part", "item", "value", "rank")
