"""Every operator on tables with nulls, repeated rows, odd texts and clashing columns, and on empty ones. All rows are made up."""

import pytest
from featurewatch.llm.hyper_min_hash import near_duplicate_sets
from featurewatch.llm.language_id import identify_languages
from featurewatch.llm.periodic_runs import collapse_repetition, run_digests
from featurewatch.llm.quality_rules import keep_good, quality_verdicts
from featurewatch.llm.rule_ensemble import score_quality
from featurewatch.llm.secret_scan import find_secrets, redact_secrets
from featurewatch.llm.simhash import near_duplicates
from featurewatch.llm.source_divergence import compare_sources
from featurewatch.llm.source_mix import mix_sources
from featurewatch.llm.substring_dedup import remove_repeats
from featurewatch.llm.url_filter import judge_urls

# Columns a table may carry besides those an operator needs, under names that operators give their results.
EXTRA = [
    "n_words", "kept", "score", "fingerprint", "component", "component_id", "size", "taken", "target", "spans", "seed", "at", "quality", "good", "held_out",
    "other_id", "begin", "item_id", "host", "path", "rule", "verdict", "node", "key", "value", "count", "words", "hash", "page_id", "url", "a.b",
]
LONG = "the quick clerk counted every sheet of paper in the tall green cabinet " * 3000
TEXTS = ["", " \n\t", "one", "é ü 漢字 　 \U0001f600", "\x00\x01", "12 !?", LONG, "password=hunter22 " * 30, None]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(k, text, ["en", None][k % 2], ["web", None][k % 2]) for k, text in enumerate(TEXTS * 2)]
    rows += [*rows[:5], (3, "another text under an id that is taken", "en", "web"), (None, LONG, None, None), (None, None, None, None)]
    extra = ", ".join(f"`{name}` string" for name in EXTRA)
    documents = spark.createDataFrame([(*row, *[None if k % 2 else "x" for k in range(len(EXTRA))]) for row in rows], f"doc_id bigint, text string, lang string, source string, {extra}")
    labels = spark.createDataFrame([(k, k % 2, None, "x") for k in range(12)] + [(None, 1, 1, "x"), (3, None, 1, "x"), (4, 0, 1, "x")], "doc_id bigint, quality int, toxic int, text string")
    benchmark = spark.createDataFrame([(1, LONG, 1), (1, LONG, 1), (None, "one", 2), (2, None, 3), (3, "", 4)], "item_id bigint, text string, doc_id int")
    return documents, labels, benchmark


@pytest.fixture(scope="module")
def pages(spark):
    urls = ["", None, "http://", "://", "http://a.b/c", "HTTP://A.B/c?d#e", "http://a.b/c", "http://" + "x" * 50000]
    return spark.createDataFrame([(k if k else None, url, "x", "y", "z") for k, url in enumerate(urls * 2)], "page_id bigint, url string, host string, rule string, html string")


PER_DOCUMENT = {
    "substrings": lambda d, labels, b: remove_repeats(d),
    "near duplicates": lambda d, labels, b: near_duplicates(d, 3, 2),
    "secrets": lambda d, labels, b: find_secrets(d),
    "rule ensemble": lambda d, labels, b: score_quality(d, labels),
    "languages": lambda d, labels, b: identify_languages(d),
    "mix": lambda d, labels, b: mix_sources(d),
    "quality rules": lambda d, labels, b: quality_verdicts(d, labels),
    "periodic runs": lambda d, labels, b: run_digests(collapse_repetition(d)),
    "near duplicate sets": lambda d, labels, b: near_duplicate_sets(d),
    "redaction": lambda d, labels, b: redact_secrets(d),
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_each_row_has_one_result(tables, name):
    documents = tables[0]
    found = PER_DOCUMENT[name](*tables).collect()
    assert sorted(repr(r.doc_id) for r in found) == sorted(repr(r.doc_id) for r in documents.select("doc_id").collect())
    assert len(set(found[0].asDict())) == len(found[0])


def test_every_page_has_one_verdict(pages):
    found = judge_urls(pages, pages.select("url", "host"), []).collect()
    assert len(found) == pages.count() and {r.verdict for r in found} <= {"allow", "block"}
    assert judge_urls(pages.limit(0), pages.limit(0), []).count() == 0


def test_sources_of_odd_texts_are_compared(tables):
    found = compare_sources(tables[0]).collect()
    # Each language has one source here, so no two are compared, and none overuses a term against its language.
    assert found == []
    assert compare_sources(tables[0].limit(0)).count() == 0
