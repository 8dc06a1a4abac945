"""Periodic runs against a plain search over all periods. All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest

from featurewatch.llm import periodic_runs
from featurewatch.llm.periodic_runs import collapse_repetition, run_digests, runs_of


def plain_runs(words, min_repeats=4, min_words=6):
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def random_words(rng):
    letters = rng.choice(["ab", "abc", "abcdefgh"])
    words = []
    while len(words) < rng.randrange(1, 150):
        part = rng.choices(letters, k=rng.randint(1, 25))
        words += part * rng.choice([1, 1, 2, 4, 5, 9])
        words = words[: len(words) - rng.randrange(3)]
    return words


@pytest.mark.parametrize(("min_repeats", "min_words"), [(4, 6), (3, 1), (3, 10), (5, 6)])
def test_runs_equal_a_plain_search(min_repeats, min_words):
    rng = random.Random(3)
    for _ in range(150):
        texts = [random_words(rng) if rng.random() < 0.9 else [] for _ in range(4)]
        words = np.array([ord(w) * 0x9E3779B97F4A7C15 % 2**64 for t in texts for w in t], np.uint64)
        owners = np.repeat(np.arange(4), [len(t) for t in texts])
        assert runs_of(words, owners, 4, min_repeats, min_words) == [plain_runs(t, min_repeats, min_words) for t in texts]


def test_long_periods_are_found_once(monkeypatch):
    extended = []
    same = periodic_runs._same_words
    monkeypatch.setattr(periodic_runs, "_same_words", lambda *a: extended.append(a[2]) or same(*a))
    words = np.random.default_rng(1).integers(1, 2**63, 3000, np.uint64)
    looped = np.concatenate([words[:500], np.tile(words[500:], 5)])
    assert runs_of(looped, np.zeros(len(looped), int), 1) == [[(500, 12500, 2500)]]
    assert len(extended) == 2


def test_digests_and_collapsed_texts(spark):
    loop = "to be or not " * 5
    rows = [(1, f"so\t{loop}to  end", 0), (2, None, 0), (3, "", 0), (4, "a a a a a", 0), (5, "é é é é é É a a a a a a a", 0), (None, "x " * 6, 0), (1, "a", 0)]
    rows += [(6, "word " * 200_000, 0)]
    found = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in collapse_repetition(spark.createDataFrame(rows, "doc_id bigint, text string, runs int")).collect()}
    assert found == {
        (1, "so to be or not end"): [(1, 21, 4)], (2, ""): [], (3, ""): [], (4, "a a a a a"): [],
        (5, "é é é é é É a"): [(6, 7, 1)], (None, "x"): [(0, 6, 1)], (1, "a"): [], (6, "word"): [(0, 200_000, 1)],
    }

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    text = "b b b b b b c " + "d d d d d d e " * 4
    runs = plain_runs(re.findall(r"\S+", text))
    rows = [(1, text), (2, None)]
    digests = {r.doc_id: tuple(r)[1:] for r in run_digests(collapse_repetition(spark.createDataFrame(rows, "doc_id bigint, text string"))).collect()}
    assert digests[2] == (0, None, None, None, None, digest(""), digest(""))
    assert digests[1] == (6, 7, 28, 7, 4000, digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)), digest("b c d e"))


def test_an_empty_table_has_no_runs(spark):
    assert run_digests(collapse_repetition(spark.createDataFrame([], "doc_id bigint, text string"))).count() == 0
