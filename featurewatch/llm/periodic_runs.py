"""Find stretches of text that repeat themselves periodically, and collapse them.

A run is a stretch of words in which each word equals the one ``period`` words before it,
that holds ``min_repeats`` periods and ``min_words`` words or more and that no neighbouring
word continues. Its period is the smallest one.

A run of period ``p`` matches itself ``p`` words further on, over a guaranteed number of
words. Periods are taken in classes, each with the longest word string that this overlap
guarantees for all of them. A text's equal strings of that length are enumerated, each with
the next one: as the string is at least as long as the period, no other lies between. Such
a seed is extended along its diagonal in both directions, and a table of how far each lag
is covered keeps later seeds of the same stretch from being extended again. The work grows
with a text's words and the logarithm of their number.

Words are runs of characters other than space and ``\\t\\n\\v\\f\\r``, compared as they are.
Null, empty and short texts have no runs. Repeated rows get equal results; other columns
are ignored. A text is handled whole by one task, in memory that follows its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewatch.llm.text_bytes import Texts, powers, range_hashes, scramble, text_column

MIN_REPEATS = 4
MIN_WORDS = 6

# Inverse, modulo 2**64, of the base that ``powers`` raises.
_UNSTEP = np.uint64(pow(int(powers(2)[1]), -1, 1 << 64))

Run = tuple[int, int, int]


def period_classes(words: int, min_repeats: int, min_words: int) -> Iterator[tuple[int, int]]:
    """``(smallest period, seed length)`` of each class that a text of so many words can hold.

    A class ends where its seed length does; the next one begins above it.
    """
    least = 1
    while max(min_words, min_repeats * least) <= words:
        # Above min_words / min_repeats the overlap only grows.
        seed = min(max(min_words, min_repeats * p) - p for p in range(least, max(least, min_words // min_repeats + 1) + 1))
        yield least, seed
        least = seed + 1


def string_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every string of ``size`` words, whatever the size, from running sums."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(len(words)), out=sums[1:])
    back = np.full(len(words) - size + 1, _UNSTEP, np.uint64)
    back[0] = 1
    return scramble((sums[size:] - sums[:-size]) * np.multiply.accumulate(back))


def next_occurrences(words: np.ndarray, owners: np.ndarray, least: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose string of ``size`` words comes again in the same text ``least`` to ``size`` words on, and that lag."""
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = np.flatnonzero(owners[: len(words) - size + 1] == owners[size - 1 :])
    keys = string_hashes(words, size)[inside] ^ scramble(owners[inside].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    places, lags = inside[order[again]], inside[order[again + 1]] - inside[order[again]]
    near = np.flatnonzero((lags >= least) & (lags <= size) & (owners[places] == owners[np.minimum(places + lags, len(words) - 1)]))
    near = near[np.argsort(places[near], kind="stable")]
    return places[near], lags[near]


def _same_words(words: np.ndarray, at: int, lag: int, limit: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal those ``lag`` words later."""
    count, block = 0, 64
    while count < limit:
        size = min(block, limit - count)
        a = at + count if step > 0 else at - count - size + 1
        same = (words[a : a + size] == words[a + lag : a + lag + size])[::step]
        if not same.all():
            return count + int(same.argmin())
        count, block = count + size, block * 2
    return count


def runs_of(words: np.ndarray, owners: np.ndarray, texts: int, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> list[list[Run]]:
    """``(start, length, period)`` of each text's runs by start, then period, from the hashes of all words."""
    found: list[list[Run]] = [[] for _ in range(texts)]
    begins = np.searchsorted(owners, np.arange(texts + 1))
    sizes = np.diff(begins)
    for least, size in period_classes(int(sizes.max(initial=0)), min_repeats, min_words):
        # Only texts that can hold a run of this class are indexed for it.
        wanted = np.flatnonzero((sizes >= max(min_words, min_repeats * least))[owners])
        places, lags = next_occurrences(words[wanted], owners[wanted], least, size)
        places = wanted[places]
        # Seeds that follow each other on one diagonal are one.
        new = np.ones(len(places), bool)
        new[1:] = (places[1:] != places[:-1] + 1) | (lags[1:] != lags[:-1])
        covered: dict[int, int] = {}
        for at, lag in zip(places[new].tolist(), lags[new].tolist(), strict=True):
            # Places rise over all texts, so one table serves them one after another.
            if at < covered.get(lag, 0):
                continue
            text = int(owners[at])
            begin, end = int(begins[text]), int(begins[text + 1])
            reach = at + _same_words(words, at, lag, end - lag - at, 1)
            start = at - _same_words(words, at - 1, lag, at - begin, -1)
            covered[lag] = reach
            length = reach + lag - start
            if length >= max(min_words, min_repeats * lag):
                found[text].append((start - begin, length, lag))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def periodic_runs(text: Column, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> Column:
    """Per text: the lists ``start``, ``length`` and ``period`` of its runs, and the ``collapsed`` text.

    The collapsed text keeps the first period of each run. Its words are joined by one space.
    """
    if min_repeats < 3:
        raise ValueError("a run must hold at least three periods")

    def compute(texts: Texts) -> dict[str, np.ndarray]:
        starts, ends, owners = texts.words()
        found = runs_of(range_hashes(texts.data, starts, ends), owners, len(texts), min_repeats, min_words)
        begins = np.searchsorted(owners, np.arange(len(texts) + 1))
        out = {name: np.empty(len(texts), object) for name in ("start", "length", "period", "collapsed")}
        raw = texts.data.tobytes()
        for k, runs in enumerate(found):
            for name, values in zip(("start", "length", "period"), zip(*runs, strict=True) if runs else ((), (), ()), strict=True):
                out[name][k] = list(values)
            kept = np.ones(begins[k + 1] - begins[k], bool)
            for start, length, period in runs:
                kept[start + period : start + length] = False
            chosen = begins[k] + np.flatnonzero(kept)
            out["collapsed"][k] = b" ".join([raw[a:b] for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist(), strict=True)]).decode()
        return out

    numbers = pa.list_(pa.int64())
    return text_column(text, {"start": numbers, "length": numbers, "period": numbers, "collapsed": pa.string()}, compute)


def collapse_repetition(documents: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, its ``runs`` as an array of start, length and period in words, and the ``collapsed`` text."""
    found = documents.select("doc_id", periodic_runs(F.col("text"), min_repeats, min_words).alias("_found"))
    return found.select("doc_id", F.arrays_zip("_found.start", "_found.length", "_found.period").alias("runs"), F.col("_found.collapsed").alias("collapsed"))


def run_digests(runs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and SHA-256 digests of all runs and of the collapsed text.

    Among runs of equal length the one that starts first counts, then the one of smaller period.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    best = runs.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("_best"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    start, length, period = -F.col("_best.start"), F.col("_best.length"), -F.col("_best.period")
    exponent = F.expr("1000 * _best.length div -_best.period")
    return best.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"), exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
