"""Customers who came back under another id, recognised by their other values.

Customers found only in the previous version are compared with those found only in the
latest one. Pairs to compare come from blocks that share rare values: one, or two or three
together where a single value is too common, so no block pairs many with many. A pair is
described by the columns in which both agree.

How often the values of one customer agree from one version to the next is known from those
who kept their id. How often those of two different people in one block agree, and how many
pairs are matches, is fitted by expectation maximisation. A pair's chance then also counts
its rivals: customers that match several others equally well are matched with none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewatch.functions.text import as_text, qcol
from featurewatch.sources.versions import SnapshotPair
from featurewatch.workspace import stored

# Rarest values of a customer that blocks are formed of, and the most pairs a block may hold.
RARE_VALUES = 6
BLOCK_PAIRS = 100
MAX_ROUNDS = 50
DIFFERENT, SAME = "1", "2"


def _people(rows: DataFrame, pair: SnapshotPair, key: str, columns: Sequence[str], version_col: str) -> DataFrame:
    """``id, previous, latest``: each customer's texts on both sides, null where absent. One of repeated rows counts."""
    texts = F.array(*[F.lower(F.trim(as_text(c))) for c in columns])
    version = qcol(version_col)
    sides = [F.max(F.when(version == v, texts)).alias(name) for v, name in ((pair.previous_version, "previous"), (pair.latest_version, "latest"))]
    kept = rows.where(version.isin(pair.previous_version, pair.latest_version) & qcol(key).isNotNull())
    return kept.groupBy(qcol(key).alias("id")).agg(*sides)


def _blocked_pairs(gone: DataFrame, come: DataFrame) -> DataFrame:
    """Distinct ``(previous_id, latest_id)`` of customers that share a small block."""
    both = gone.select("id", F.lit(True).alias("was"), "texts").unionByName(come.select("id", F.lit(False).alias("was"), "texts"))
    cells = both.select("id", "was", F.posexplode("texts").alias("place", "value")).where(F.col("value").isNotNull())
    cells = cells.select("id", "was", F.xxhash64("place", "value").alias("cell"))
    met = F.count_if("was") * F.count_if(~F.col("was"))
    common = cells.groupBy("cell").agg(met.alias("pairs")).where("pairs > 0")
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("pairs", "cell"))), 1, RARE_VALUES)["cell"]
    rare = cells.join(common, "cell").groupBy("id", "was").agg(rarest.alias("cells"))
    together = [places for size in (1, 2, 3) for places in combinations(range(RARE_VALUES), size)]
    # Cells are put in order, so that both sides name a block alike.
    ordered = rare.withColumn("cells", F.array_sort("cells"))
    names = F.array(*[F.when(F.size("cells") > places[-1], F.xxhash64(*[F.get("cells", F.lit(k)) for k in places])) for places in together])
    blocks = stored(ordered.select("id", "was", F.explode(F.array_distinct(F.array_compact(names))).alias("block")), "customer-blocks")
    small = blocks.groupBy("block").agg(met.alias("pairs")).where(f"pairs between 1 and {BLOCK_PAIRS}").select("block")
    sides = [blocks.where(F.col("was") == was).select("block", F.col("id").alias(name)) for was, name in ((True, "previous_id"), (False, "latest_id"))]
    return sides[0].join(small, "block").join(sides[1], "block").select("previous_id", "latest_id").distinct()


def agreement(previous: Column, latest: Column) -> Column:
    """A digit per column: whether both texts are equal or differ, or 0 where one is missing."""
    return F.array_join(F.zip_with(previous, latest, lambda p, q: F.when(p.isNull() | q.isNull(), "0").when(p == q, SAME).otherwise(DIFFERENT)), "")


def _weights(matches: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What agreeing and differing in each column adds to the log odds of a match."""
    return np.log(matches / others), np.log((1 - matches) / (1 - others))


def _expected(matches: np.ndarray, others: np.ndarray, share: float):
    """Sums over agreement patterns, each weighed by its pairs and the chance that they are matches."""
    same_weight, different_weight = _weights(matches, others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            digits = np.frombuffer("".join(batch.column("pattern").to_pylist()).encode(), np.uint8).reshape(len(batch), -1) - ord("0")
            same, different = digits == int(SAME), digits == int(DIFFERENT)
            odds = np.log(share / (1 - share)) + same @ same_weight + different @ different_weight
            chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            pairs = batch.column("pairs").to_numpy()
            no = pairs * (1 - chance)
            sums = np.concatenate([[pairs @ chance, pairs.sum()], no @ same, no @ (same | different)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums)), pa.int32()), pa.array(sums, pa.float64())], names=["place", "total"])

    return run


def fit_weights(patterns: DataFrame, matches: np.ndarray) -> tuple[np.ndarray, float]:
    """How often pairs that are no match agree in each column, and the share of matches, from ``pattern, pairs``."""
    others, share = np.full(len(matches), 0.3), 0.2
    for _ in range(MAX_ROUNDS):
        sums = patterns.mapInArrow(_expected(matches, others, share), "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
        if not sums:
            break
        totals = np.array([r.total for r in sorted(sums, key=lambda r: r.place)])
        same, seen = np.split(totals[2:], 2)
        before, others = others, np.clip((same + 0.5) / (seen + 1), 0.001, 0.999)
        share = float(np.clip(totals[0] / totals[1], 1e-9, 1 - 1e-6))
        if np.abs(others - before).max() < 1e-4:
            break
    return others, share


def match_reissued(rows: DataFrame, pair: SnapshotPair, key: str, columns: Sequence[str], version_col: str = "version") -> DataFrame:
    """``previous_<key>, latest_<key>, probability`` of customers recognised under a new id; no id is in two matches.

    ``columns`` are compared as text, without regard to case and outer spaces. Rows without an
    id are left out.
    """
    people = stored(_people(rows, pair, key, columns, version_col), "customers")
    stayed = people.where("previous is not null and latest is not null").select(agreement(F.col("previous"), F.col("latest")).alias("pattern"))
    counted = [F.count_if(F.substring("pattern", k + 1, 1) == digit) for k in range(len(columns)) for digit in (SAME, DIFFERENT)]
    same, different = np.array(stayed.agg(*[c.alias(f"_{k}") for k, c in enumerate(counted)]).first(), float).reshape(-1, 2).T
    matches = np.clip((same + 0.9) / (same + different + 1), 0.001, 0.999)

    gone = people.where("latest is null").select("id", F.col("previous").alias("texts"))
    come = people.where("previous is null").select("id", F.col("latest").alias("texts"))
    compared = _blocked_pairs(gone, come).join(gone.toDF("previous_id", "previous"), "previous_id").join(come.toDF("latest_id", "latest"), "latest_id")
    compared = stored(compared.select("previous_id", "latest_id", agreement(F.col("previous"), F.col("latest")).alias("pattern")), "compared-customers")
    patterns = stored(compared.groupBy("pattern").agg(F.count(F.lit(1)).alias("pairs")), "agreement-patterns")
    others, share = fit_weights(patterns, matches)

    odds = F.lit(float(np.log(share / (1 - share))))
    for k, (agree, differ) in enumerate(zip(*_weights(matches, others), strict=True), 1):
        digit = F.substring("pattern", k, 1)
        odds = odds + F.when(digit == SAME, float(agree)).when(digit == DIFFERENT, float(differ)).otherwise(0.0)
    # Unlikely pairs are no one's rivals.
    likely = compared.select("previous_id", "latest_id", F.exp(F.least(odds, F.lit(300.0))).alias("odds")).where("odds > 1e-6")
    rivals = [likely.groupBy(side).agg(F.sum("odds").alias(f"all_{side}")) for side in ("previous_id", "latest_id")]
    chance = F.expr("odds / (1 + all_previous_id + all_latest_id - odds)")
    found = likely.join(rivals[0], "previous_id").join(rivals[1], "latest_id").withColumn("probability", chance).where("probability > 0.5")
    return found.select(F.col("previous_id").alias(f"previous_{key}"), F.col("latest_id").alias(f"latest_{key}"), "probability")


def with_first_ids(rows: DataFrame, matched: DataFrame, pair: SnapshotPair, key: str, version_col: str = "version") -> DataFrame:
    """The rows, those of the latest version under the id that a matched customer had before."""
    names = matched.select(F.col(f"latest_{key}").alias("_new"), F.col(f"previous_{key}").alias("_old"))
    joined = rows.join(names, (qcol(key) == F.col("_new")) & (qcol(version_col) == pair.latest_version), "left")
    return joined.select(*[F.coalesce(F.col("_old"), qcol(c)).alias(c) if c == key else qcol(c) for c in rows.columns])
