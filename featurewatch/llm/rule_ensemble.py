"""Quality scores from a sparse ensemble of rules over text statistics.

Shallow trees fitted to labelled documents supply the rules: each path from a root is a
conjunction of limits. A lasso logistic regression then keeps the few rules that matter,
and those are compiled into one Spark column expression.

Null and empty texts have statistics of zero and are scored like any other. Repeated
rows get equal scores. Where the labels hold fewer than two classes, every score is the
only label's value, or one half without labels.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewatch.llm.text_bytes import text_column
from featurewatch.llm.text_statistics import COUNTS, SHAPES, all_counts
from featurewatch.workspace import stored

# Labelled documents to learn from, and the size of the trees.
TRAIN_ROWS = 20_000
TREES = 12
DEPTH = 3
LASSO = 0.002
GOOD_FROM = 0.3

# A limit is (statistic, is at most, value); a rule is the set of limits that must all hold.
Limit = tuple[str, bool, float]
Rule = frozenset[Limit]


# Each statistic is a count over another, which counts as one where it is zero.
STATISTICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "capitals": ("n_upper", "n_letters"),
    "digits": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
}


def _statistic(count: str, whole: str | None) -> Column:
    return F.col(count) / (F.greatest(F.col(whole), F.lit(1)) if whole else F.lit(1))


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of every whole text."""
    counts = text_column(F.col("text"), dict.fromkeys(COUNTS + SHAPES, pa.int64()), all_counts)
    counted = documents.select("doc_id", counts.alias("_counts")).select("doc_id", "_counts.*")
    return counted.select("doc_id", *[_statistic(*counts).alias(name) for name, counts in STATISTICS.items()])


def tree_rules(node: JavaObject, names: list[str], path: Rule = frozenset()) -> set[Rule]:
    """The conjunction of limits on the way to every node below ``node``."""
    found = {path} if path else set()
    if node.subtreeDepth() == 0:
        return found
    split = node.split()
    for child, at_most in ((node.leftChild(), True), (node.rightChild(), False)):
        found |= tree_rules(child, names, path | {(names[split.featureIndex()], at_most, split.threshold())})
    return found


def holds(rule: Rule) -> Column:
    """Whether all limits of the rule hold."""
    return reduce(Column.__and__, [F.col(name) <= value if at_most else F.col(name) > value for name, at_most, value in sorted(rule)])


def fit_rules(rows: DataFrame) -> Column:
    """A score from 0 to 1 as a column over the ``STATISTICS``, fitted to rows with a ``label``."""
    classes = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(classes) < 2:
        return F.lit(float(next(iter(classes), 0.5)))
    names = list(STATISTICS)
    weight = F.when(F.col("label") == 1, 0.5 / classes[1.0]).otherwise(0.5 / classes[0.0]) * sum(classes.values())
    rows = stored(rows.withColumn("weight", weight).withColumn("features", array_to_vector(F.array(*names))), "labelled")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, weightCol="weight", seed=7, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted(set().union(*(tree_rules(tree._java_obj.rootNode(), names) for tree in forest.trees)), key=sorted)
    if not rules:
        return F.lit(classes[1.0] / sum(classes.values()))
    fired = rows.select("label", array_to_vector(F.array(*[holds(rule).cast("double") for rule in rules])).alias("features"))
    lasso = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, maxIter=60).fit(fired)
    terms = [F.when(holds(rule), float(w)).otherwise(0.0) for rule, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]
    return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(float(lasso.intercept)))))


def score_quality(documents: DataFrame, labels: DataFrame, folds: int = 5, held_fold: int = 0) -> DataFrame:
    """Score every document, learning only from labelled ones outside the held-out fold."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_fold, F.lit(False))
    statistics = stored(text_statistics(documents), "statistics")
    known = labels.where(~held & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS)
    score = fit_rules(statistics.join(known, "doc_id"))
    scored = statistics.select("doc_id", held.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
