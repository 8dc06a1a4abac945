"""Quality rules: fixed count limits, then a calibrated n-gram classifier.

The classifier is a logistic regression over hashed word and character n-grams,
trained on a bounded sample of rows labelled for quality and calibrated on rows it
was not fitted on. Whole texts are scored in Arrow batches against a fixed limit.

Null and empty texts have no words and fail the rules. Repeated rows get equal
verdicts. Without labels of both kinds only the count limits apply.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewatch.llm.logistic import calibrate, fit_sparse, sigmoid
from featurewatch.llm.text_bytes import Texts, range_hashes, text_column, window_hashes
from featurewatch.llm.text_statistics import COUNTS, base_counts

# Hash buckets of the model: the lower half for words, the upper half for characters.
BUCKETS = 1 << 16
CHARACTERS = 4
# Labelled rows to learn from, per label.
SAMPLE_ROWS = 1500
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A document is kept while its probability of being good is at least this.
KEEP_FROM = 0.5

_MODEL = {"weights": pa.binary(), "intercept": pa.float64(), "slope": pa.float64(), "shift": pa.float64()}


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    intercept: float
    slope: float
    shift: float

    def probability(self, means: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * (means + self.intercept) + self.shift)


def word_buckets(words: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and text numbers of single words and word pairs."""
    at, pairs = window_hashes(words, owners, 2)
    shift = np.uint64(64 - 15)
    return np.concatenate([words >> shift, pairs >> shift]).astype(np.int64), np.concatenate([owners, owners[at]])


def character_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at each byte, and how many n-grams each text has."""
    padded = np.concatenate([texts.data, np.zeros(CHARACTERS - 1, np.uint8)]).astype(np.uint32)
    size = len(texts.data)
    grams = sum(padded[k : k + size] << np.uint32(8 * k) for k in range(CHARACTERS))
    buckets = (grams * np.uint32(2654435761) >> np.uint32(32 - 15)).astype(np.int64) + BUCKETS // 2
    return buckets, np.maximum(np.diff(texts.offsets) - CHARACTERS + 1, 0)


def _means(texts: Texts, words: np.ndarray, owners: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean weight of a text's word n-grams plus that of its character n-grams."""
    buckets, texts_of = word_buckets(words, owners)
    count = np.bincount(texts_of, minlength=len(texts))
    total = np.bincount(texts_of, weights[buckets], len(texts)) / np.maximum(count, 1)
    buckets, count = character_buckets(texts)
    running = np.concatenate([[0.0], np.cumsum(weights[buckets])])
    begins = texts.offsets[:-1]
    return total + (running[begins + count] - running[begins]) / np.maximum(count, 1)


def _sparse_row(texts: Texts) -> dict[str, np.ndarray]:
    """Each text's n-gram shares as packed bucket numbers and values."""
    starts, ends, owners = texts.words()
    words, of_words = word_buckets(range_hashes(texts.data, starts, ends), owners)
    characters, count = character_buckets(texts)
    order = np.argsort(of_words, kind="stable")
    words, edges = words[order], np.searchsorted(of_words[order], np.arange(len(texts) + 1))
    columns, values = [], []
    for k, (begin, grams) in enumerate(zip(texts.offsets, count, strict=False)):
        parts = [words[edges[k] : edges[k + 1]], characters[begin : begin + grams]]
        found = [np.unique(x, return_counts=True) for x in parts]
        columns.append(np.concatenate([x for x, _ in found]).astype(np.uint32).tobytes())
        values.append(np.concatenate([n / max(n.sum(), 1) for _, n in found]).astype(np.float32).tobytes())
    return {"columns": np.array(columns, object), "shares": np.array(values, object)}


def _fit(rows: pa.Table) -> pa.Table:
    """Fit and calibrate a model on packed rows; every fifth, by id, is kept for calibration. No row if a label is missing."""
    rows = rows.sort_by([("doc_id", "ascending"), ("columns", "ascending")])
    good = rows.column("good").to_numpy().astype(float)
    held = np.arange(len(good)) % 5 == 0
    fitted = pa.table({name: pa.array([], kind) for name, kind in _MODEL.items()})
    if len(good) == 0 or min(good[held].sum(), (1 - good[held]).sum(), good[~held].sum(), (1 - good[~held]).sum()) < 1:
        return fitted
    packed = rows.column("columns").to_pylist()
    numbers = np.repeat(np.arange(len(good)), [len(x) // 4 for x in packed])
    columns = np.frombuffer(b"".join(packed), np.uint32).astype(np.int64)
    shares = np.frombuffer(b"".join(rows.column("shares").to_pylist()), np.float32).astype(float)
    fit = ~held[numbers]
    renumbered = np.cumsum(~held) - 1
    weights, intercept = fit_sparse(renumbered[numbers[fit]], columns[fit], shares[fit], good[~held], BUCKETS)
    margins = np.bincount(numbers, shares * weights[columns], len(good)) + intercept
    slope, shift = calibrate(margins[held], good[held])
    return pa.table({"weights": [weights.tobytes()], "intercept": [intercept], "slope": [slope], "shift": [shift]}, schema=fitted.schema)


def train(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on at most ``rows`` documents of each quality label, chosen by a hash of their id.

    This bounded sample is fitted in one task; only the model reaches the driver. Returns
    nothing if a label is missing.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("good"))
    sample = [known.where(F.col("good") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for k in (0, 1)]
    sample = F.broadcast(sample[0].unionByName(sample[1]))
    features = text_column(F.col("text"), {"columns": pa.binary(), "shares": pa.binary()}, _sparse_row)
    found = documents.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "good", features.alias("_x")).select("doc_id", "good", "_x.*")
    model = found.groupBy().applyInArrow(_fit, "weights binary, intercept double, slope double, shift double").first()
    return QualityModel(np.frombuffer(model.weights), model.intercept, model.slope, model.shift) if model else None


def judge(text: Column, model: QualityModel | None) -> Column:
    """Per text: the base counts, ``base_failed``, ``probability`` and ``kept``."""

    def compute(texts: Texts) -> dict[str, np.ndarray]:
        counts, (words, owners) = base_counts(texts)
        failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
        chance = model.probability(_means(texts, words, owners, model.weights)) if model else np.ones(len(texts))
        return counts | {"base_failed": failed, "probability": chance, "kept": ~failed & (chance >= KEEP_FROM)}

    kinds = dict.fromkeys(COUNTS, pa.int64()) | {"base_failed": pa.bool_(), "probability": pa.float64(), "kept": pa.bool_()}
    return text_column(text, kinds, compute)


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's id, base counts and verdict."""
    verdict = judge(F.col("text"), train(documents, labels)).alias("_verdict")
    return documents.select("doc_id", verdict).select("doc_id", "_verdict.*")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    columns = documents.columns
    marked = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), judge(F.col("text"), train(documents, labels)).alias("_verdict"))
    return marked.where("_verdict.kept").select("_row.*")
