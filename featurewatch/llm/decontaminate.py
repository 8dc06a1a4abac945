"""Find documents that hold benchmark items, even with other numbers, names and units.

Words become a template: numbers, names and units after numbers are replaced by typed slots.
A capitalised word counts as a name, at the start of a sentence too unless it often stands there. Windows of the template are hash-joined with those of the
benchmark. Along one alignment of an item with a document, each name of the item must
always meet the same name of the document, and the other way round; else the likeness is
chance. Numbers and units may differ freely, as other values can be equal by chance.
An item counts as leaked where enough of its windows match.

Items without a window of enough plain words, such as short questions, sums and lists of
names, are compared by their exact words instead: in windows of the same size, or as a
whole where they are shorter.

Null and empty texts match nothing. Repeated rows are
reported once per id. Rows without an id cannot be reported.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewatch.llm.text_bytes import Texts, accented_capitals, folded, range_hashes, scramble, text_column, window_hashes

WINDOW = 8
# Words of a window that must not be slots.
MIN_PLAIN = 4
MIN_SHARE = 0.5
# Size of the filter of known windows, in 64-bit words. It is fixed, whatever the benchmark's size.
FILTER_WORDS = 1 << 18

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds ounce "
    "ounces ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years dollar dollars cent cents euro euros percent degree degrees meter meters metre "
    "metres kilometer kilometers kilometre kilometres mph kmh"
)

# Words that often begin a sentence and are not names.
OPENERS = (
    "a after all although an and another any as at because before both but by calculate choose consider each every explain find "
    "first for from given he her his how however i if in into is it its let many most my no not now of on once one only or our "
    "she so some suppose that the their then there these they this those to two we what when where which while who whose why "
    "will with you your"
)

_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?:\n")] = True
_TYPES = np.array([0x9D39247E33776D41, 0x2AF7398005AAA5C7, 0x44DB015024623547], np.uint64)


def templates(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its text number, template hash, own hash, whether it is a slot, and whether it is a name."""
    raw = texts.data
    data = folded(raw)
    digit = _DIGIT[raw]
    inner = np.flatnonzero(digit[:-2] & digit[2:] & ((raw[1:-1] == 0x2E) | (raw[1:-1] == 0x2C))) + 1
    data[inner] = 0x2E
    starts, ends, owners = Texts(data, texts.offsets).words()
    words = range_hashes(data, starts, ends)
    if not len(words):
        return owners, words, words, np.zeros(0, bool), np.zeros(0, bool)

    number = digit[starts] & digit[ends - 1]
    after_number = np.concatenate([[False], number[:-1] & (owners[1:] == owners[:-1])])
    unit = after_number & np.isin(words, _listed_hashes(UNITS))
    # The last byte of each capital letter, accented ones included.
    capitals = (raw >= 0x41) & (raw <= 0x5A)
    capitals[accented_capitals(raw)] = True
    capital = capitals[starts] | capitals[np.minimum(starts + 1, ends - 1)] & (raw[starts] == 0xC3)
    stops = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[raw])])
    first = np.concatenate([[True], (owners[1:] != owners[:-1]) | (stops[starts[1:]] > stops[ends[:-1]])])
    # Words in capitals throughout are shouted or acronyms, not names. Any word that begins a sentence may be one.
    name = capital & ~capitals[ends - 1] & ~number & ~(first & np.isin(words, _listed_hashes(OPENERS)))
    template = words.copy()
    for kind, of_kind in zip(_TYPES, (number, unit, name), strict=True):
        template[of_kind] = kind
    return owners, template, words, number | unit | name, name


@cache
def _listed_hashes(listed: str) -> np.ndarray:
    data = np.frombuffer(listed.encode(), np.uint8)
    starts, ends, _ = Texts(data, np.array([0, len(data)])).words()
    return range_hashes(data, starts, ends)


def exact_windows(words: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of windows of exact words; the hashes differ from those of templates."""
    at, hashes = window_hashes(words, owners, size)
    return at, scramble(hashes + np.uint64(size))


def template_windows(text: Column, known: np.ndarray | None = None, sizes: Sequence[int] = ()) -> Column:
    """Per text the position, template hash and names of its windows, and their ``total``.

    With a filter of ``known`` windows, all that may be in it are returned, also exact ones
    of the given ``sizes``. Without one, a window that the text repeats is returned where it
    first stands, and counted once; texts without a usable template have exact windows, of
    the size ``exact``, which is 0 for all others.
    """

    def compute(texts: Texts) -> dict[str, np.ndarray]:
        owners, template, words, slot, name = templates(texts)
        at, hashes = window_hashes(template, owners, WINDOW)
        slots = np.concatenate([[0], np.cumsum(slot)])
        plain = WINDOW - (slots[at + WINDOW] - slots[at]) >= MIN_PLAIN
        at, hashes = at[plain], hashes[plain]
        exact = np.minimum(np.bincount(owners, minlength=len(texts)), WINDOW)
        exact[owners[at]] = 0
        found = [(at, hashes)]
        for size in np.unique(exact[exact > 0]).tolist() if known is None else sizes:
            more, of_words = exact_windows(words, owners, size)
            wanted = exact[owners[more]] == size if known is None else np.ones(len(more), bool)
            found.append((more[wanted], of_words[wanted]))
        templated = len(at)
        at, hashes = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.argsort(at, kind="stable")
        at, hashes, named = at[order], hashes[order], order < templated
        if known is None:
            _, first = np.unique(np.stack([owners[at], hashes.view(np.int64)]), axis=1, return_index=True)
            first.sort()
            at, hashes, named = at[first], hashes[first], named[first]
        total = np.bincount(owners[at], minlength=len(texts))
        if known is not None:
            word, bit = _filter_place(hashes)
            may_be = (known[word] >> bit) & np.uint64(1) > 0
            at, hashes, named = at[may_be], hashes[may_be], named[may_be]
        out = {field: np.empty(len(texts), object) for field in ("at", "template", "names")}
        begins = np.searchsorted(owners, np.arange(len(texts)))
        edges = np.searchsorted(owners[at], np.arange(len(texts) + 1))
        for k in range(len(texts)):
            mine = slice(edges[k], edges[k + 1])
            out["at"][k] = at[mine] - begins[k]
            out["template"][k] = hashes[mine].view(np.int64)
            out["names"][k] = [words[p : p + WINDOW][name[p : p + WINDOW] & by_name].view(np.int64) for p, by_name in zip(at[mine], named[mine], strict=True)]
        return out | {"total": total, "exact": exact}

    numbers = pa.list_(pa.int64())
    return text_column(text, {"at": numbers, "template": numbers, "names": pa.list_(numbers), "total": pa.int64(), "exact": pa.int64()}, compute)


def _filter_place(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ((hashes >> np.uint64(6)) & np.uint64(FILTER_WORDS - 1)).astype(np.int64), hashes & np.uint64(63)


def _known_windows(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A bit per known window hash, and the sizes of exact windows; at most ``FILTER_WORDS`` rows reach the driver."""
    place = F.shiftrightunsigned("template", 6).bitwiseAND(F.lit(FILTER_WORDS - 1))
    rows = windows.groupBy(place.alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(template & 63 as int)))").alias("bits"), F.collect_set("exact").alias("sizes")).collect()
    known = np.zeros(FILTER_WORDS, np.int64)
    for row in rows:
        known[row.word] = row.bits
    return known.view(np.uint64), sorted({size for row in rows for size in row.sizes} - {0})


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``doc_id, item_id, matched_windows, share`` for each benchmark item found in a document."""
    listed = F.inline(F.arrays_zip("w.at", "w.template", "w.names"))
    items = benchmark.select("item_id", template_windows(F.col("text")).alias("w")).select("item_id", "w.total", "w.exact", listed).toDF("item_id", "total", "exact", "item_at", "template", "item_names")
    texts = documents.where("doc_id is not null").select("doc_id", template_windows(F.col("text"), *_known_windows(items)).alias("w"))
    texts = texts.where("size(w.at) > 0").select("doc_id", listed).toDF("doc_id", "doc_at", "template", "doc_names")

    names = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_names", "doc_names"))))
    aligned = (
        texts.join(items, "template")
        .groupBy("doc_id", "item_id", "total", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("places"), names.alias("names"))
    )
    consistent = [F.size(F.array_distinct(F.col(f"names.{side}"))) == F.size("names") for side in ("item_names", "doc_names")]
    matched = aligned.where(consistent[0] & consistent[1]).groupBy("doc_id", "item_id", "total").agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("matched_windows"))
    share = F.col("matched_windows") / F.col("total")
    return matched.select("doc_id", "item_id", "matched_windows", share.alias("share")).where(F.col("share") >= min_share)


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns. Rows without an id stay."""
    leaked = find_leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
