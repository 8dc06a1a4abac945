"""The drift classifier separates shifted versions and not identical ones (held-out AUC)."""

from __future__ import annotations

import random

from featurewatch.operators.separability import separability
from tests.builders import feature_table, mondays


def made_up_rows(rng, shift: bool):
    """Made-up feature rows; with ``shift`` one column's values move to new codes."""
    out = []
    for i in range(600):
        a = rng.choice(["x", "y", "z"])
        b = rng.choice(["p", "q"])
        if shift and rng.random() < 0.8:
            a = a.upper()
        out.append((i, a, b))
    return out


def test_shift_is_separable_and_identical_is_not(spark):
    rng = random.Random(5)
    base = made_up_rows(rng, shift=False)
    shifted = made_up_rows(rng, shift=True)
    schema = "customer_id bigint, ind_a string, ind_b string"
    table = feature_table(spark, schema, {1: base, 2: shifted, 3: base}, mondays(1, 2, 3))
    (drifted,) = separability(table.snapshots, 2, 1, ["ind_a", "ind_b"]).collect()
    (same,) = separability(table.snapshots, 3, 1, ["ind_a", "ind_b"]).collect()
    assert drifted.auc > 0.85
    assert same.auc < 0.6
    assert drifted.train_rows + drifted.test_rows == 1200
