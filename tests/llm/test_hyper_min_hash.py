"""Near duplicates by HyperMinHash against all pairs. All texts are made up."""

import random
import re

import numpy as np
import pytest

from featurewatch.llm import hyper_min_hash
from featurewatch.llm.hyper_min_hash import BUCKETS, estimated, near_duplicate_sets, registers

SCHEMA = "doc_id bigint, text string, size int, node string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def plain_groups(rows, percent=85):
    sets = [(doc, shingles(text)) for doc, text, *_ in rows if doc is not None]
    group = {doc: doc for doc, _ in sets}
    links = [(a, b) for k, (a, x) in enumerate(sets) for b, y in sets[:k] if x and y and (a == b or 100 * len(x & y) >= percent * len(x | y))]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def near_copies(rng, base, count, changes):
    for _ in range(count):
        words = base.split()
        for place in rng.sample(range(len(words)), changes):
            words[place] = f"new{rng.randrange(10**6)}"
        yield " ".join(words)


@pytest.mark.parametrize("crowded", [2, 64])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(hyper_min_hash, "CROWDED", crowded)
    rng = random.Random(4)
    texts = []
    for size in (5, 12, 40, 60, 64, 90, 150, 600):
        base = " ".join(f"Word{rng.randrange(3000)}" for _ in range(size))
        texts += [base, base.upper(), base + " end", *near_copies(rng, base, 12, max(size // 60, 1)), *near_copies(rng, base, 4, max(size // 20, 1))]
    texts += ["", None, " \n", "one", "ONE", "one two", "two one", "é é é é é é", "word " * 500, "word " * 5]
    rng.shuffle(texts)
    rows = [(k * 3 % 1009, text, 1, "x") for k, text in enumerate(texts)]
    rows += [*rows[:4], (None, texts[5], 1, "x"), (None, "only here", 1, "x"), (None, None, 1, "x")]
    found = near_duplicate_sets(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == plain_groups(rows)
    sizes = {r.doc_id: r.n_shingles for r in found if r.doc_id is not None}
    assert sizes == {doc: len(shingles(text)) for doc, text, *_ in rows if doc is not None}


def test_copies_that_differ_too_much_are_not_paired_with_each_other(spark, monkeypatch):
    compared, confirm = [], hyper_min_hash._confirmed
    monkeypatch.setattr(hyper_min_hash, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirm(pairs, *rest))
    rng = random.Random(7)
    base = " ".join(f"word{rng.randrange(3000)}" for _ in range(400))
    rows = [(k, text, 1, "x") for k, text in enumerate([base, *near_copies(rng, base, 60, 9)])]
    found = {r.doc_id: r.component_id for r in near_duplicate_sets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == plain_groups(rows)
    assert compared[1] <= hyper_min_hash.CROWDED * len(rows)


def test_texts_in_crowded_bands_are_read_once(spark, monkeypatch):
    plans = []
    for name in ("stored", "held"):
        write = getattr(hyper_min_hash, name)
        noted = lambda df, table, write=write: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, table)
        monkeypatch.setattr(hyper_min_hash, name, noted)
    rng = random.Random(9)
    base = " ".join(f"word{rng.randrange(3000)}" for _ in range(400))
    near_duplicate_sets(spark.createDataFrame([(k, text, 1, "x") for k, text in enumerate(near_copies(rng, base, 30, 9))], SCHEMA))
    assert sum("_listed_sets" in plan for plan in plans) == 1


def test_texts_of_one_id_are_linked(spark):
    rows = [(5, "a b c d e f", 1, "x"), (3, "u v w x y z", 1, "x"), (5, "u v w x y z", 1, "x"), (4, "a b c d e f", 1, "x")]
    assert {tuple(r) for r in near_duplicate_sets(spark.createDataFrame(rows, SCHEMA)).collect()} == {(d, 2, 3) for d in (3, 4, 5)}


def test_an_empty_table_has_no_groups(spark):
    assert near_duplicate_sets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_estimates_are_near_the_true_similarity():
    rng, errors = np.random.default_rng(1), []
    for share in [0.0, 0.3, 0.7, 0.9] * 40:
        size = int(rng.integers(500, 5000))
        common = rng.integers(1, 2**63, int(size * share), np.uint64)
        sides = [np.concatenate([common, rng.integers(1, 2**63, size - len(common), np.uint64)]) for _ in "ab"]
        a, b = (registers(x, np.array([0, len(x)])) for x in sides)
        likeness, used = estimated(a, b, np.array([size]), np.array([size]))
        assert used > BUCKETS - 8
        errors.append(likeness[0] - len(common) / (2 * size - len(common)))
    assert abs(np.mean(errors)) < 0.01 and np.abs(errors).max() < 0.2
