"""Quality, language, secrets, benchmark leaks, URLs and source mix. Texts, addresses and credentials are made up."""

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from featurewatch.llm import language_id, quality_rules, rule_ensemble
from featurewatch.llm.decontaminate import drop_leaks, find_leaks
from featurewatch.llm.secret_scan import find_secrets, redact_secrets
from featurewatch.llm.source_mix import mix_sources
from featurewatch.llm.text_bytes import folded, pieces
from featurewatch.llm.url_filter import Rule, judge_urls


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return [spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels")]


def test_quality_verdicts_follow_labels_and_limits(tables):
    documents, labels = tables
    rows = quality_rules.quality_verdicts(documents, labels).join(labels, "doc_id").collect()
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in rows)
    judged = [r for r in rows if not r.base_failed]
    assert np.mean([r.kept == (r.quality == 1) for r in judged]) > 0.97
    kept = quality_rules.keep_good(documents, labels)
    assert kept.columns == documents.columns


def test_quality_without_labels_applies_limits_only(spark, tables):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, " ".join(map(str, range(30)))), (3, "a " * 50)], "doc_id bigint, text string")
    found = quality_rules.quality_verdicts(rows, tables[1].limit(0)).collect()
    assert [r.kept for r in found] == [False, False, True, False]


def test_rule_scores_hold_on_unseen_documents(tables):
    documents, labels = tables
    scored = rule_ensemble.score_quality(documents, labels)
    assert scored.count() == documents.count()
    held = scored.join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in held]) > 0.95
    assert {r.score for r in rule_ensemble.score_quality(documents.limit(5), labels.limit(0)).collect()} == {0.5}


def test_languages_hold_on_unseen_documents(tables):
    documents, _ = tables
    found = language_id.identify_languages(documents).join(documents, "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.97


def test_languages_of_one_script_outside_ascii_are_told_apart(spark):
    # Made-up texts from everyday words of Russian and Bulgarian, and of Greek.
    words = {
        "ru": "и это был только один день когда мы пошли домой чтобы найти старые книги что ещё они сказали",
        "bg": "и това беше само един ден когато ние отидохме вкъщи за да намерим старите книги какво още те казаха",
        "el": "και αυτό ήταν μόνο μια μέρα όταν πήγαμε σπίτι για να βρούμε τα παλιά βιβλία τι άλλο είπαν",
    }
    rng = random.Random(3)
    rows = [(len(words) * k + n, " ".join(rng.choices(text.split(), k=12)), lang) for k in range(60) for n, (lang, text) in enumerate(words.items())]
    found = language_id.identify_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    expected = {doc: lang for doc, _, lang in rows}
    held = [r for r in found.collect() if r.held_out]
    assert len(held) > 20 and all(r.lang_pred == expected[r.doc_id] for r in held)


def test_code_lengths_equal_those_of_a_plain_context_tree(spark):
    rows = [(k, text, lang) for k, (text, lang) in enumerate([("abab abba.", "x"), ("bcb cab", "y"), ("aab", "x"), ("ccc bcc", "y")])]
    trees = language_id.learn(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    text = "abcab zca"

    def symbol(t):
        return folded(np.frombuffer(t.encode(), np.uint8), digits=False).tolist()

    space = ord(" ")
    expected = []
    for language in trees.languages:
        counts = {}
        for _, learned, lang in rows:
            before = [space] * 3
            for s in symbol(learned) if lang == language else ():
                if s != space or before[-1] != space:
                    for order in range(4):
                        context = counts.setdefault(tuple(before[3 - order :]), {})
                        context[s] = context.get(s, 0) + 1
                before = [*before[1:], s]
        bits, before = 0.0, [space] * 3
        for s in symbol(text):
            for order in range(3, -1, -1):
                context = counts.get(tuple(before[3 - order :]), {})
                total = sum(context.values()) + len(context)
                if s in context:
                    bits -= math.log2(context[s] / total)
                    break
                bits -= math.log2(len(context) / total) if context else 0
            else:
                bits += 8
            before = [*before[1:], s]
        expected.append(bits)
    assert trees.code_lengths(next(pieces(pa.array([text]))))[0] == pytest.approx(expected, rel=1e-5)


def test_texts_without_letters_have_no_language(spark, tables):
    rows = spark.createDataFrame([(2, None), (7, ""), (9, "12 !?"), (10, "«…»")], "doc_id bigint, text string")
    trees = language_id.learn(tables[0])
    found = rows.select(language_id.identify(rows.text, trees).alias("f")).select("f.*").collect()
    assert {tuple(r) for r in found} == {("und", 0.0)}


def test_secret_spans(spark):
    key, digest = "AKIA" + "Q7" * 8, "0a1b" * 7
    texts = ["é token = 'abc123x' and secret: token: abcdef1", f"x{key} {digest}", "session 9fKq2LxZ7vTnB4mWcR8yJ3pD", None, "", "session configuration_default_value_1"]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assign = re.search(r"token = 'abc123x", texts[0])
    assert found[0].spans == f"assign:{assign.start()}:{assign.end()}"
    assert found[1].spans == f"access:1:{1 + len(key)},hex:{2 + len(key)}:{2 + len(key) + len(digest)}"
    assert found[1].base_sha256 == hashlib.sha256(found[1].spans.encode()).hexdigest()
    assert found[2].spans == "novel:8:32" and (found[2].n_assign, found[2].n_access, found[2].n_hex) == (0, 0, 0)
    assert [r.spans for r in found[3:]] == ["", "", ""]


def test_redaction_keeps_rows_and_columns(spark):
    rows = spark.createDataFrame([(1, "a password=hunter22 b", 5), (2, None, 6), (3, "plain", 7)], "doc_id bigint, text string, spans int")
    assert [tuple(r) for r in redact_secrets(rows).collect()] == [(1, "a [secret] b", 5), (2, None, 6), (3, "plain", 7)]


def test_reparameterised_questions_are_found(spark):
    question = "A baker named {0} sells 3 loaves for 12 dollars each morning before {0} walks the 4 km home to feed seven old hens."
    other = question.format("Mara").replace("3", "15").replace("12", "9.5").replace("4 km", "8 miles")
    mixed = question.replace("{0}", "Lena", 1).format("Otto")
    texts = [f"Some talk first. {other} And more.", question.format("Tom").upper(), f"So it was. {mixed}", "Nothing of the kind is said in this one at all, it is only talk.", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, question.format("Tom")), (8, "too short"), (9, None)], "item_id bigint, text string")
    found = {r.doc_id: r.item_id for r in find_leaks(documents, benchmark).collect()}
    assert found.get(0) == 7 and 2 not in found and 3 not in found
    assert {r.doc_id for r in drop_leaks(documents, benchmark).collect()} >= {2, 3, 4}


def test_numbers_of_a_question_may_become_equal_or_different(spark):
    question = "A grocer puts {} apples and {} pears in a box, then takes {} apples out again and asks how many are left."
    values = [(4, 4, 4), (9, 5, 2), (5, 3, 3)]
    documents = spark.createDataFrame([(k, f"Here it is. {question.format(*v)}") for k, v in enumerate(values)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, question.format(3, 5, 3))], "item_id bigint, text string")
    assert {(r.doc_id, r.share) for r in find_leaks(documents, benchmark).collect()} == {(0, 1.0), (1, 1.0), (2, 1.0)}


def test_items_without_a_usable_window_are_found(spark):
    items = ["What is the capital of France?", "12 + 7 * 3 - 4 + 18 * 2 - 5 + 9 + 31 =", "So Anna Bert Carl Dora Emil Fritz Gina Hans Ida", "Name seven hills"]
    texts = [f"Now then. {item} Next one." for item in items[:3]] + ["What is the capital of Spain?", "12 + 7 * 4 - 3 + 19 * 1 - 6 + 8 + 30 =", "Name seven", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, ""), (10, None)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id, r.share) for r in find_leaks(documents, benchmark).collect()} == {(0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0)}


def test_urls(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]
    urls = {
        "http://A.Example.com/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "http://www.bad.org/p/?utm_source=x#y": ("www.bad.org", "/p/", None, "block"),
        "http://bad.org/p?id=2": ("bad.org", "/p", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    listed = spark.createDataFrame([("https://bad.org/p",), ("https://bad.org/p/",), (None,)], "url string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, listed, rules).collect()}
    assert [found[k] for k in range(len(urls))] == list(urls.values())


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(k, "w " * min(int(rng.paretovariate(1.2) * 5), 900), f"s{k % 3}" if k % 7 else None) for k in range(900)]
    rows += [(900, None, "s0"), (901, "a b", "tiny")]
    found = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    sizes = {k: len((text or "").split()) for k, text, _ in rows}
    assert {r.doc_id: r.size for r in found} == sizes
    assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in found)
    source = {k: s for k, _, s in rows}
    targets = {source[r.doc_id]: r.target for r in found}
    assert targets["tiny"] == 6.0 and sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for name, target in targets.items():
        assert sum(r.taken for r in found if source[r.doc_id] == name) == pytest.approx(target, rel=0.02)
