"""Multivariate drift: how well a model tells rows of the latest version from the previous one.

Each row's monitored cells become category text (nulls as ``(null)``), hashed
into a fixed-size sparse vector, and a logistic regression is trained to predict
the side. The area under the ROC curve on held-out rows measures joint drift:
0.5 means the versions are indistinguishable, 1.0 means fully separable. The
model trains with Spark ML on the whole pair; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewatch.functions.text import category, qcol


def separability(
    rows: DataFrame,
    latest: int,
    previous: int,
    columns: Sequence[str],
    key: str = "customer_id",
    version_col: str = "version",
    holdout: float = 0.2,
    features: int = 1 << 18,
    max_iter: int = 50,
) -> DataFrame:
    """One row: the pair, training and held-out row counts, held-out AUC and ``drift_score``.

    Entities are held out whole (both versions' rows of a key fall on the same
    side, chosen by a hash of the key), so a model cannot score well by
    remembering an entity's unchanged row. ``drift_score`` is ``2 * |auc - 0.5|``:
    0 for no joint drift, 1 for versions a model separates perfectly.
    """
    v = qcol(version_col)
    # Keys whose 64-bit hash falls in the lowest ``holdout`` share of the range are held out.
    cut = int(-(2**63) + holdout * 2**64)
    data = rows.where(v.isin(latest, previous)).select(
        (v == F.lit(latest)).cast("double").alias("label"),
        (F.xxhash64(qcol(key)) < F.lit(cut)).alias("_test"),
        *[category(c).alias(f"_f{i}") for i, c in enumerate(columns)],
    )
    hasher = FeatureHasher(inputCols=[f"_f{i}" for i in range(len(columns))], outputCol="features", numFeatures=features)
    hashed = hasher.transform(data).select("label", "_test", "features")
    train, test = hashed.where(~F.col("_test")), hashed.where(F.col("_test"))
    train = train.persist()
    try:
        model = LogisticRegression(maxIter=max_iter, regParam=0.01).fit(train)
        scored = model.transform(test)
        auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
        train_rows = train.count()
    finally:
        train.unpersist()
    return test.agg(F.count(F.lit(1)).alias("test_rows")).select(
        F.lit(latest).cast("bigint").alias("latest_version"),
        F.lit(previous).cast("bigint").alias("previous_version"),
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("test_rows").cast("bigint"),
        F.lit(float(auc)).alias("auc"),
        F.lit(2.0 * abs(float(auc) - 0.5)).alias("drift_score"),
    )
