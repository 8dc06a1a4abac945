"""Source comparison against a plain version. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from featurewatch.llm.source_divergence import _shares, compare_sources

SCHEMA = "doc_id bigint, text string, lang string, source string, count int, term string"


def plain(rows, min_documents=3, top=200):
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for _, text, lang, source, *_ in rows]
    found = []
    for lang in {t[0] for t in texts}:
        held = Counter(w for name, _, words in texts if name == lang for w in set(words))
        kept = [w for w, n in held.items() if n >= min_documents]
        counts = {source: Counter(w for a, b, words in texts if (a, b) == (lang, source) for w in words if held[w] >= min_documents) for name, source, _ in texts if name == lang}

        def share(count, word, terms=len(kept)):
            return 1 + 10**9 * (count[word] + 1) // (sum(count.values()) + terms)

        everything = sum(counts.values(), Counter())
        for source, mine in counts.items():
            pairs = [(-sum((share(mine, w) - share(other, w)) ** 2 // share(other, w) for w in kept), name.encode(), name) for name, other in counts.items() if name != source]
            over = [(w, share(mine, w), share(everything, w)) for w in kept if mine[w]]
            terms = [(-((p - q) ** 2 // q), w.encode(), w) for w, p, q in over if p > q]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item, -value, k + 1) for k, (value, _, item) in enumerate(ranked)]
    return sorted(found)


def rows_of(seed, count):
    rng = random.Random(seed)
    words = ["The", "the", "été", "ÉTÉ", "naïve", "internationally", "internationality", "x1y", "a-b", "漢字", "o'clock", "Z", "q" * 5000, "zebra", "zebras"]
    words += ["".join(rng.choices("abcdef", k=rng.randint(1, 12))) for _ in range(60)]
    rows = [(k, " ".join(rng.choices(words, k=rng.randrange(60))), rng.choice(["en", "fr", None]), rng.choice(["web", "books", "", None, "é"]), 1, "x") for k in range(count)]
    return [*rows, *rows[:5], (None, None, "en", "silent", 1, "x"), (900, "lonely words", "la", "web", 1, "x"), (901, "more words", "la", "books", 1, "x")]


@pytest.mark.parametrize(("seed", "tasks"), [(1, 5), (2, 1), (4, 1)])
def test_report_equals_a_plain_version(spark, seed, tasks):
    rows = rows_of(seed, 80)
    found = compare_sources(spark.createDataFrame(rows, SCHEMA).repartition(tasks))
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_only_the_top_terms_are_listed(spark):
    rows = rows_of(3, 60)
    assert sorted(map(tuple, compare_sources(spark.createDataFrame(rows, SCHEMA), 2, 3).collect())) == plain(rows, 2, 3)


def test_shares_of_very_large_counts_are_exact():
    counts, sizes = np.array([0, 10**14, 10**15 - 5, 7]), np.array([10**15, 3 * 10**14 + 1, 10**15, 9])
    assert _shares(counts, sizes).tolist() == [1 + 10**9 * (int(c) + 1) // int(s) for c, s in zip(counts, sizes, strict=True)]


def test_an_empty_table_has_no_sources(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0
