"""All stages of the corpus pipeline on odd and on empty tables. All rows are made up."""

import pytest

import corpus_pipeline

LONG = "the quick clerk counted every sheet of paper in the tall green cabinet and then wrote a short note about it "


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = [None, "", " \n", "one", LONG * 2000, "the token was plain and the text goes on " * 500]
    texts += [f"{LONG}number {k} has its own words: {' '.join(f'w{k}x{j}' for j in range(40))}" for k in range(40)]
    rows = [(k, text, ["en", None][k % 2], ["web", "books", None][k % 3], 1, "x") for k, text in enumerate(texts)]
    rows += [rows[8], (100, texts[8], "en", "web", 1, "x"), (None, texts[9], None, None, None, None)]
    tables = {
        "documents": (rows, "doc_id bigint, text string, lang string, source string, n_chars int, taken string"),
        "labels": ([(k, k % 2, 0) for k in range(40)] + [(None, 1, 0), (3, None, 0)], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(1, "a question that no document holds, about 7 hens and 9 eggs in a barn by the sea"), (2, None)], "item_id bigint, text string"),
    }
    for name, (found, schema) in tables.items():
        spark.createDataFrame(found, schema).write.parquet(f"{root}/full/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{root}/empty/{name}.parquet")
    return root


def test_the_pipeline_handles_odd_rows(spark, folder):
    found = corpus_pipeline.run(spark, f"{folder}/full").collect()
    ids = {r.doc_id for r in found}
    assert len(set(found[0].asDict())) == len(found[0])
    # Of two documents with one text the first stays; texts of fewer than 20 words go.
    assert 100 not in ids and not ids & {0, 1, 2, 3}


def test_the_pipeline_handles_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0
