"""Mix documents so that each source supplies its target share of words.

Document rates come from entropy balancing: among all rates between zero and
``MOST`` they are the closest to one, in relative entropy, that meet each source's
word target. They have the form of an exponential tilt by document size, and
Newton's method finds each source's tilt from size counts spread over the cluster.
Rates are then rounded into whole copies. All of it is DataFrame work.

Null texts have no words and are never taken. A null source is a source of its own,
ordered last. Repeated rows are separate documents, and reruns take the same words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurewatch.workspace import stored

WEIGHTS = (5.0, 2.0, 1.0)
# The most copies of a document, and of a source's words, that the mix takes.
MOST = 3.0
# Newton's method stops when every source is this near its target.
TOLERANCE = 1e-4
# Documents of one source and size are ranked in parts of about this many.
PART_ROWS = 4096
STARTS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: all words shared by repeating weights, up to ``MOST`` times a source.

    What capped sources cannot supply is shared among the rest by weight. Sources
    sorted by how early they reach their cap show where that ends. There is one row per
    source, ranked in one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights))).withColumn("cap", MOST * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spent = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - spent) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", level).withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    final = F.first(F.when(~F.col("capped"), F.col("level")), ignorenulls=True).over(everything)
    return levels.select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(final * F.col("weight")).alias("target"))


def _rate(size: Column) -> Column:
    """Rate of a document under its source's ``tilt``: one without a tilt, and never above ``MOST``."""
    tilted = MOST / (1 + (MOST - 1) * F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), -F.col("tilt") * size / F.col("mean_size")))))
    return F.when(F.col("target") >= MOST * F.col("source_size"), F.lit(MOST)).otherwise(tilted)


def balance(counts: DataFrame, targets: DataFrame, most_steps: int = 60) -> DataFrame:
    """Add each source's ``tilt`` to ``targets``, given ``(source, size, documents)``.

    The dual is convex with one variable per source. A Newton step that leaves the
    interval known to hold the solution is replaced by that interval's middle.
    """
    same = F.col("c.source").eqNullSafe(F.col("s.source"))
    mean = counts.groupBy("source").agg((F.sum(F.col("size") * F.col("documents")) / F.sum("documents")).alias("mean_size"))
    state = targets.alias("c").join(mean.alias("s"), same).select("c.*", F.greatest("mean_size", F.lit(1.0)).alias("mean_size"))
    state = stored(state.withColumns({"tilt": F.lit(0.0), "low": F.lit(-1e5), "high": F.lit(1e5)}), "tilts")
    keys = state.columns
    for _ in range(most_steps):
        rate, words = _rate(F.col("size")), F.col("size") * F.col("documents")
        sums = counts.alias("c").join(state.alias("s"), same).select("s.*", (words * rate).alias("_taken"), (words * rate * (1 - rate / MOST) * F.col("size") / F.col("mean_size")).alias("_slope"))
        off = F.col("_taken") - F.col("target")
        low, high = F.when(off < 0, F.col("tilt")).otherwise(F.col("low")), F.when(off > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(off, F.col("_slope"))
        done = (F.abs(off) <= TOLERANCE * F.col("target")) | (F.col("target") >= MOST * F.col("source_size"))
        moved = (
            sums.groupBy(*keys).agg(F.sum("_taken").alias("_taken"), F.sum("_slope").alias("_slope"))
            .select("source", "source_size", "target", "mean_size", "tilt", low.alias("low"), high.alias("high"), step.alias("_step"), done.alias("_done"))
            .withColumn("tilt", F.when(F.col("_done"), F.col("tilt")).when((F.col("_step") > F.col("low")) & (F.col("_step") < F.col("high")), F.col("_step")).otherwise((F.col("low") + F.col("high")) / 2))
        )
        moved = stored(moved.select(*keys, "_done"), "tilts")
        state = moved.select(*keys)
        if moved.where("not _done").isEmpty():
            break
    return state


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document, sizes in words.

    Rates are summed along each source by falling size, and a document gets a copy
    for every whole number that the running sum passes in it, so early roundings are
    made up for later. Of several starting points of the sum, each source uses the one
    that comes nearest its target.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    counts = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents"))
    targets = source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size")), weights)
    tilts = balance(counts, targets)

    same = F.col("c.source").eqNullSafe(F.col("s.source"))
    rated = counts.alias("c").join(tilts.alias("s"), same).select("s.source", "size", "documents", "source_size", "target", _rate(F.col("size")).alias("rate"))
    earlier = Window.partitionBy("source").orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rated = rated.withColumn("begin", F.coalesce(F.sum(F.col("documents") * F.col("rate")).over(earlier), F.lit(0.0)))

    both = same & (F.col("c.size") == F.col("s.size"))
    dealt = sized.alias("c").join(rated.alias("s"), both).select("c.doc_id", "s.*")
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / PART_ROWS))
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    dealt = dealt.withColumn("part", part).withColumn("until", F.col("begin") + rank * F.col("rate"))
    dealt = stored(dealt.drop("part", "documents", "begin"), "rates")

    def taken(start: Column) -> Column:
        copies = F.floor(F.col("until") + start) - F.floor(F.col("until") - F.col("rate") + start)
        return (F.col("size") * F.least(copies, F.lit(int(MOST)))).cast("long")

    sums = dealt.groupBy("source", "target").agg(*[F.sum(taken(F.lit(k / STARTS))).alias(f"_{k}") for k in range(STARTS)])
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{k}") - F.col("target")), F.lit(k / STARTS).alias("start")) for k in range(STARTS)]))
    starts = sums.select("source", best["start"].alias("start"))
    mixed = dealt.alias("c").join(starts.alias("s"), same)
    return mixed.select("doc_id", "size", "source_size", "target", taken(F.col("start")).alias("taken"))
