"""How far a category's share change could differ by chance.

Chance is judged by customer: had other customers of the same kind been drawn, each with all
their rows of both versions, how much would the change vary? For endless draws with
replacement the answer is a sum over customers of their squared pull on the change. It
needs only sums of products of row counts, so nothing is drawn and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewatch.functions.text import category, qcol, share
from featurewatch.operators.drift import DriftSpec

# Standard errors on each side of a change that hold 95 % of what chance gives.
WIDTH = 1.96


def _cells(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column of ``rows``, with its category."""
    names = F.array(*map(F.lit, columns)).alias("variable")
    kept = [c for c in rows.columns if c != "_texts"]
    return rows.select(*kept, F.inline(F.arrays_zip(names, F.col("_texts").alias("category"))))


def drift_intervals(rows: DataFrame, spec: DriftSpec, threshold: float, key: str, version_col: str = "version") -> DataFrame:
    """Share change, standard error, 95 % interval and verdict of every category of the spec's columns.

    ``drifted`` if the whole interval is beyond the threshold, ``stable`` if none of it is,
    else ``unsure``. A row without a key is a customer of its own.
    """
    pair, columns = spec.pair, list(spec.variables)
    version = qcol(version_col)
    texts = F.array(*map(category, columns)).alias("_texts")
    data = rows.where(version.isin(pair.latest_version, pair.previous_version)).select(qcol(key).alias("_key"), (version == pair.latest_version).alias("_new"), texts)
    # l and p are a customer's rows on the latest and previous side; a and b those of one category.
    l, p = F.count_if("_new"), F.count_if(~F.col("_new"))
    keyed = data.where(F.col("_key").isNotNull())
    sizes = keyed.groupBy("_key").agg(l.alias("l"), p.alias("p"))
    known = _cells(keyed.join(sizes, "_key"), columns).groupBy("_key", "variable", "category").agg(l.alias("a"), p.alias("b"), F.first("l").alias("l"), F.first("p").alias("p"))
    one = [F.col("_new").cast("bigint").alias(c) for c in "al"] + [(~F.col("_new")).cast("bigint").alias(c) for c in "bp"]
    alone = data.where(F.col("_key").isNull())
    every = known.drop("_key").unionByName(_cells(alone, columns).select("variable", "category", *one))

    def products(*pairs: str) -> list[Column]:
        return [F.sum(F.col(x).cast("double") * F.col(y)).alias(x + y) for x, y in pairs]

    sums = every.groupBy("variable", "category").agg(F.sum("a").alias("freq_latest"), F.sum("b").alias("freq_previous"), *products("aa", "bb", "ab", "al", "ap", "bl", "bp"))
    people = sizes.select("l", "p").unionByName(alone.select(*one).select("l", "p")).agg(*products("ll", "pp", "lp")).first()

    n, m = float(spec.latest_rows), float(spec.previous_rows)
    x, y = F.col("freq_latest") / n, F.col("freq_previous") / m
    own = F.expr(f"aa / {n * n!r} - 2 * ab / {n * m!r} + bb / {m * m!r}")
    cross = x * F.expr(f"al / {n * n!r} - bl / {n * m!r}") - y * F.expr(f"ap / {n * m!r} - bp / {m * m!r}")
    rest = x * x * (people["ll"] / n / n) - 2 * x * y * (people["lp"] / n / m) + y * y * (people["pp"] / m / m)
    error = F.lit(100.0) * F.sqrt(F.greatest(own - 2 * cross + rest, F.lit(0.0)))
    change = F.round(share(F.col("freq_latest"), F.lit(spec.latest_rows), 4) - share(F.col("freq_previous"), F.lit(spec.previous_rows), 4), 4)
    found = sums.select("variable", "category", change.alias("pct_diff"), error.alias("std_error"))
    found = found.withColumns({"low": F.col("pct_diff") - WIDTH * F.col("std_error"), "high": F.col("pct_diff") + WIDTH * F.col("std_error")})
    drifted = (F.col("low") > threshold) | (F.col("high") < -threshold)
    stable = (F.col("low") >= -threshold) & (F.col("high") <= threshold)
    return found.withColumn("verdict", F.when(drifted, "drifted").when(stable, "stable").otherwise("unsure"))
