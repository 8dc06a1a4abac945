"""Identify the language of whole texts by prediction by partial matching.

Each language has a byte context tree of up to three bytes with escape probabilities.
Once learned its counts stay frozen, so the exact code length of a text under each tree
is a sum of table lookups, and the language that codes the text shortest wins. All byte
values stay apart, so languages that share a script outside ASCII are told apart as well.

Only letters count: A-Z and accented capitals are lower-cased, and runs of other ASCII
characters become one space. Null texts and texts without a letter are ``und`` with score
0, as is everything where no language was learned. Ties go to the first language by name.
Very long texts are coded whole; repeated rows get equal results, and an empty table has none.
Columns other than ``doc_id``, ``text`` and ``lang`` are not used, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurewatch.llm.text_bytes import Texts, folded, pieces, text_column

UNKNOWN = "und"
# Documents to learn each language from.
SAMPLE_DOCUMENTS = 300
SPACE = 0x20
CONTEXT = 3
SLOT_BITS = 20


def contexts(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte but repeated spaces: its text number, and the number formed by the bytes before it and itself.

    Texts begin as if after spaces.
    """
    owners = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    places = np.arange(len(values)) + CONTEXT * (owners + 1)
    padded = np.full(len(values) + CONTEXT * len(offsets), SPACE, np.int64)
    padded[places] = values
    places = places[(padded[places] != SPACE) | (padded[places - 1] != SPACE)]
    codes = np.zeros(len(places), np.int64)
    for back in range(CONTEXT, -1, -1):
        codes = codes << 8 | padded[places - back]
    owner_at = np.searchsorted(offsets[1:] + CONTEXT * np.arange(1, len(offsets)), places, "right")
    return owner_at, codes


class CodeRows:
    """Finds the row of a code in a sorted list, mostly through one hash slot."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        self.slots[self._slot(codes)] = np.arange(len(codes))

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The row of each code, -1 where it is not listed."""
        rows = self.slots[self._slot(codes)]
        rest = np.flatnonzero(self.codes[rows] != codes)
        places = np.minimum(np.searchsorted(self.codes, codes[rest]), len(self.codes) - 1)
        rows[rest] = np.where(self.codes[places] == codes[rest], places, -1)
        return rows


@dataclass(frozen=True)
class ContextTrees:
    """Frozen counts of all languages: for every four bytes seen, their count in each language."""

    languages: list[str]
    seen: np.ndarray
    counts: np.ndarray

    @cached_property
    def levels(self) -> list[tuple[CodeRows, np.ndarray, CodeRows, np.ndarray]]:
        """By context length: the strings seen with their last byte's code lengths, and the contexts with their escapes."""
        found: list[tuple[CodeRows, np.ndarray, CodeRows, np.ndarray]] = []
        for order in range(CONTEXT + 1):
            codes, place = np.unique(self.seen & (1 << 8 * (order + 1)) - 1, return_inverse=True)
            counts = np.zeros((len(codes), len(self.languages)))
            np.add.at(counts, place, self.counts)
            before, owner = np.unique(codes >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(before), len(self.languages)))
            np.add.at(total, owner, counts)
            np.add.at(kinds, owner, counts > 0)
            room = np.maximum(total + kinds, 1)
            escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / room), 0.0)
            shorter = self._lengths(codes & (1 << 8 * order) - 1, found)
            lengths = np.where(counts > 0, -np.log2(np.maximum(counts, 1) / room[owner]), escape[owner] + shorter)
            found.append((CodeRows(codes), lengths.astype(np.float32), CodeRows(before), escape.astype(np.float32)))
        return found

    def _lengths(self, codes: np.ndarray, levels: list[tuple[CodeRows, np.ndarray, CodeRows, np.ndarray]]) -> np.ndarray:
        """Bits per language for the last byte of each code; bytes unseen in their context escape to the next shorter one."""
        if not levels:
            return np.full((len(codes), len(self.languages)), 8, np.float32)
        *shorter, (strings, lengths, before, escape) = levels
        rows = strings.find(codes)
        bits = lengths[rows]
        new = np.flatnonzero(rows < 0)
        if len(new):
            context = before.find(codes[new] >> 8)
            escapes = np.where(context[:, None] < 0, np.float32(0), escape[context])
            bits[new] = escapes + self._lengths(codes[new] & (1 << 8 * len(shorter)) - 1, shorter)
        return bits

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Bits that each language needs for each text."""
        owners, codes = contexts(folded(texts.data, digits=False), texts.offsets)
        bits = self._lengths(codes, self.levels)
        return np.stack([np.bincount(owners, bits[:, k], len(texts)) for k in range(len(self.languages))], 1)


def _string_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct four-byte strings and their counts, with its language."""
    for batch in batches:
        done = 0
        for texts in pieces(batch.column(1)):
            owners, codes = contexts(folded(texts.data, digits=False), texts.offsets)
            found, counts = np.unique(owners << 32 | codes, return_counts=True)
            languages = batch.column(0).take(pa.array(done + (found >> 32)))
            yield pa.RecordBatch.from_arrays([languages, pa.array(found & (1 << 32) - 1), pa.array(counts)], names=["lang", "code", "count"])
            done += len(texts)


def learn(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ContextTrees | None:
    """Context trees from at most ``sample`` documents of each non-null ``lang``, chosen by a hash of their id.

    Spark adds up the counts; one number per language and distinct string reaches the driver.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    named = documents.where("lang is not null and doc_id is not null and text is not null").select("doc_id", "lang")
    chosen = named.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= sample).select("doc_id", "lang").distinct()
    # At most ``sample`` ids a language.
    texts = documents.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")
    strings = texts.mapInArrow(_string_counts, "lang string, code bigint, count bigint")
    found = strings.groupBy("lang", "code").agg(F.sum("count").alias("count")).toArrow()
    if not found.num_rows:
        return None
    languages = sorted(found["lang"].unique().to_pylist())
    owner = pc.index_in(found["lang"], pa.array(languages)).to_numpy()
    seen, place = np.unique(found["code"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(seen), len(languages)), np.float32)
    counts[place, owner] = found["count"].to_numpy()
    return ContextTrees(languages, seen, counts)


def _has_letter(texts: Texts) -> np.ndarray:
    plain = np.zeros(256, bool)
    plain[ord("a") : ord("z") + 1] = plain[ord("A") : ord("Z") + 1] = True
    found = texts.sums(plain[texts.data]) > 0
    for k in np.flatnonzero(~found & (texts.sums(texts.data >= 0x80) > 0)):
        found[k] = any(map(str.isalpha, texts.data[texts.offsets[k] : texts.offsets[k + 1]].tobytes().decode()))
    return found


def identify(text: Column, trees: ContextTrees | None) -> Column:
    """``lang_pred`` and its ``score``, the chance of that language if all are equally likely beforehand."""

    def compute(texts: Texts) -> dict[str, np.ndarray]:
        if trees is None:
            return {"lang_pred": np.full(len(texts), UNKNOWN, object), "score": np.zeros(len(texts))}
        bits = trees.code_lengths(texts)
        chance = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
        known = _has_letter(texts)
        names = np.array([*trees.languages, UNKNOWN], object)
        return {"lang_pred": names[np.where(known, bits.argmin(1), -1)], "score": np.where(known, 1 / chance.sum(1), 0.0)}

    return text_column(text, {"lang_pred": pa.string(), "score": pa.float64()}, compute)


def identify_languages(documents: DataFrame, folds: int = 4, held_fold: int = 2) -> DataFrame:
    """Predict every document's language, learning only from documents outside the held-out fold."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_fold, F.lit(False))
    trees = learn(documents.where(~held))
    found = documents.select("doc_id", held.alias("held_out"), identify(F.col("text"), trees).alias("_found"))
    return found.select("doc_id", "held_out", "_found.*")
