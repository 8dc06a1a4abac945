"""Recall of benchmark leaks with other names and values, and secrets in long texts. All texts and credentials are made up."""

import random
import re
import time

import pytest

from featurewatch.llm.decontaminate import find_leaks
from featurewatch.llm.secret_scan import Scanner


def leaks(spark, texts, items):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {(r.doc_id, r.item_id) for r in find_leaks(documents, spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")).collect()}


def test_names_that_only_begin_sentences_may_change(spark):
    question = "{0} has {2} apples. {1} has {3} apples. {1} gives {0} {4} apples. {0} then eats one of them. How many apples does {0} have now?"
    texts = [f"Here it comes. {question.format('Ben', 'Lucy', 7, 9, 3)} Think.", question.replace("{1} gives {0}", "{1} gives {5}").format("Ben", "Lucy", 7, 9, 3, "Max")]
    assert (0, 0) in leaks(spark, texts, [question.format("Tom", "Anna", 3, 5, 2)])


def test_most_questions_are_found_with_other_names_numbers_and_units(spark):
    rng = random.Random(8)
    names, units = "Tom Anna Ben Lucy Max Eva Paul Nina Otto Mara".split(), "km miles kg pounds hours minutes".split()
    verbs, things = "carries sells moves paints stacks counts".split(), "crates barrels ladders carpets lanterns bricks".split()
    items, texts = [], []
    for _ in range(120):
        parts = [
            f"{{{rng.randrange(2)}}} {rng.choice(verbs)} {{n}} {rng.choice(things)} {rng.choice(['before noon', 'after lunch', 'at night', 'in the yard'])} over {{n}} {{u}}."
            for _ in range(rng.randint(3, 5))
        ]
        for into in (items, texts):
            who, said = rng.sample(names, 2), " ".join(parts)
            for slot, values in (("{n}", range(2, 99)), ("{u}", units)):
                while slot in said:
                    said = said.replace(slot, str(rng.choice(values)), 1)
            into.append(f"{said.format(*who)} How much is that in all?")
    found = leaks(spark, texts, items)
    assert sum((k, k) in found for k in range(120)) >= 0.9 * 120


def plain_base(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A) if len(m[2]) >= 6]
    for kind, pattern, least in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if m.end() - m.start() >= least]
    return sorted(found)


def test_base_spans_equal_plain_patterns():
    rng, scanner = random.Random(2), Scanner()
    parts = ["token", "API_KEY", "Secret", "password", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIAQ7", "Z9" * 8, "0af3" * 5, "0af3", "é", "\n", "hunter22", "ſecret", "K", "."]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert scanner.base(text) == plain_base(text)


@pytest.mark.parametrize("text", ["the token was plain and the text goes on ", "token=abcdef12 session 9fKq2LxZ7vTnB4mWcR8yJ3pD\n", "token_", "secret"])
def test_long_texts_take_linear_time(text):
    scanner, took = Scanner(), []
    for size in (1 << 17, 1 << 19):
        long = text * (size // len(text))
        begin = time.process_time()
        scanner.novel(long, scanner.base(long))
        took.append(time.process_time() - begin)
    assert took[1] < 12 * took[0] + 0.5
