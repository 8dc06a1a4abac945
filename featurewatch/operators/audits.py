"""Data-quality audits of snapshot rows and the commit log.

Counts of distinct keys or rows are written as two explicit aggregations
(first by the full grouping, then a count per group), so partial aggregation
runs before each shuffle and a hot key or a group of repeated rows costs a few
rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurewatch.functions.text import as_text, qcol, utc_date
from featurewatch.operators.cardinality import sketch_bound
from featurewatch.operators.history import bounded_broadcast
from featurewatch.operators.reshape import to_long


def version_population(rows: DataFrame, key: str, version_col: str = "version") -> DataFrame:
    """``(version, rows, customers, null_keys)``: all rows, distinct non-null keys, keyless rows."""
    k = qcol(key)
    per_key = rows.groupBy(version_col, key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(version_col).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(k).cast("bigint").alias("customers"),
        F.sum(F.when(k.isNull(), F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("null_keys"),
    )


def approx_distinct_keys(
    rows: DataFrame, key: str, version_col: str = "version", rsd: float = 0.015, exact_below: int = 100
) -> DataFrame:
    """``(version, customers, rows)`` with sketch-estimated distinct keys.

    Versions whose estimate could come from fewer than ``exact_below`` keys are
    recounted exactly, so small versions are always exact.
    """
    est = rows.groupBy(version_col).agg(
        F.approx_count_distinct(qcol(key), rsd).cast("bigint").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
    bound = round(sketch_bound(rsd, exact_below))
    small = [int(r[0]) for r in est.where(F.col("customers") <= bound).select(version_col).collect()]
    if not small:
        return est
    exact = (
        rows.where(qcol(version_col).isin(small))
        .groupBy(version_col)
        .agg(F.count_distinct(qcol(key)).cast("bigint").alias("_exact"))
    )
    return est.join(exact, version_col, "left").select(
        version_col, F.coalesce("_exact", "customers").alias("customers"), "rows"
    )


def repeated_keys(rows: DataFrame, key: str, version_col: str = "version") -> DataFrame:
    """``(version, key, rows)`` for non-null keys with two or more rows in a version.

    Only keys are shuffled, and partial aggregation keeps a hot key to one row per
    map task.
    """
    per_key = rows.where(qcol(key).isNotNull()).groupBy(version_col, key).agg(F.count(F.lit(1)).alias("rows"))
    return per_key.where(F.col("rows") >= 2)


def rows_of_repeated_keys(rows: DataFrame, key: str, version_col: str = "version") -> DataFrame:
    """The rows whose non-null key repeats within its version.

    Repeated keys are few in a healthy table: adaptive execution measures the key
    set and broadcasts it, so whole rows are not shuffled to find them; a large
    key set falls back to a shuffled semi join whose skewed partitions are split.
    """
    keys = repeated_keys(rows, key, version_col).select(version_col, key)
    return rows.join(keys, [version_col, key], "left_semi")


def duplicate_keys(rows: DataFrame, key: str, version_col: str = "version") -> DataFrame:
    """``(version, key, rows, distinct_rows)`` for non-null keys with two or more rows.

    Rows compare on all columns, nulls equal, arrays element by element. Only
    rows of repeated keys are compared whole.
    """
    candidates = rows_of_repeated_keys(rows, key, version_col)
    per_row = candidates.groupBy(*[qcol(c) for c in rows.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(version_col, key).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )


def without_repeats(rows: DataFrame, version_col: str = "version") -> DataFrame:
    """Every version's distinct rows, with the rows of a version side by side.

    Whole rows are shuffled once, by ranges of version and row hash: copies meet in one task,
    and a version of any size is spread over as many tasks as it needs.
    """
    hashed = rows.withColumn("_row", F.xxhash64(*map(qcol, rows.columns)))
    return hashed.repartitionByRange(qcol(version_col), "_row").distinct().drop("_row")


def entity_turnover(rows: DataFrame, key: str, latest: int, previous: int, version_col: str = "version") -> DataFrame:
    """``(status, customers)``: keys in both versions, only one of them, and keyless rows."""
    v = qcol(version_col)
    k = qcol(key)
    per_key = rows.where(v.isin(latest, previous)).groupBy(key).agg(
        F.count_if(v == latest).alias("_l"), F.count_if(v == previous).alias("_p")
    )
    keyed = k.isNotNull()
    wide = per_key.agg(
        F.count_if(keyed & (F.col("_l") > 0) & (F.col("_p") > 0)).alias("both"),
        F.count_if(keyed & (F.col("_l") > 0) & (F.col("_p") == 0)).alias("latest_only"),
        F.count_if(keyed & (F.col("_l") == 0) & (F.col("_p") > 0)).alias("previous_only"),
        F.coalesce(F.sum(F.when(~keyed, F.col("_l"))), F.lit(0)).alias("null_key_latest"),
        F.coalesce(F.sum(F.when(~keyed, F.col("_p"))), F.lit(0)).alias("null_key_previous"),
    )
    names = ["both", "latest_only", "previous_only", "null_key_latest", "null_key_previous"]
    return wide.unpivot([], [F.col(n).cast("bigint").alias(n) for n in names], "status", "customers")


def version_turnover(rows: DataFrame, key: str, bases: dict[int, int], version_col: str = "version") -> DataFrame:
    """``(version, base_version, joined, left, kept)`` for each version against its base.

    ``bases`` maps a version to the version it is compared with. In one scan, each
    row counts as "current" for its version and as "base" for every version that
    uses it as base; one aggregation by key then tells which keys have both.
    """
    if not bases:
        return rows.sparkSession.createDataFrame([], "version bigint, base_version bigint, joined bigint, left bigint, kept bigint")
    roles: dict[int, list[tuple[int, bool]]] = {}
    for ver, base in bases.items():
        roles.setdefault(ver, []).append((ver, True))
        roles.setdefault(base, []).append((ver, False))
    played = F.lit(None)
    for stored_version, parts in roles.items():
        listed = F.array(*[F.struct(F.lit(v).alias("version"), F.lit(current).alias("_current")) for v, current in parts])
        played = F.when(qcol(version_col) == stored_version, listed).otherwise(played)
    tagged = rows.where(qcol(key).isNotNull()).select(qcol(key).alias("_k"), F.inline(played))
    per_key = tagged.groupBy("version", "_k").agg(F.max("_current").alias("_cur"), F.max(~F.col("_current")).alias("_base"))
    base_of = F.element_at(F.create_map(*[x for v, b in bases.items() for x in (F.lit(v), F.lit(b))]), F.col("version"))
    return per_key.groupBy("version").agg(
        F.count_if(F.col("_cur") & ~F.col("_base")).cast("bigint").alias("joined"),
        F.count_if(~F.col("_cur") & F.col("_base")).cast("bigint").alias("left"),
        F.count_if(F.col("_cur") & F.col("_base")).cast("bigint").alias("kept"),
    ).select("version", base_of.cast("bigint").alias("base_version"), "joined", "left", "kept")


def late_rows(rows: DataFrame, commits: DataFrame, version_col: str = "version") -> DataFrame:
    """Per logged version with rows: rows changed after the commit, rows without a change time."""
    log = bounded_broadcast(commits.select(F.col("version").alias(version_col), "committed_at"))
    joined = rows.select(version_col, "updated_at").join(log, version_col)
    delay = (F.unix_micros("updated_at") - F.unix_micros("committed_at")) / F.lit(3_600_000_000.0)
    late = F.col("updated_at") > F.col("committed_at")
    return joined.groupBy(version_col).agg(
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.count_if(F.col("updated_at").isNull()).cast("bigint").alias("null_updated"),
        F.max(F.when(late, delay)).alias("max_delay_hours"),
    )


def attribute_conflicts(rows: DataFrame, group: str, member: str, columns: Sequence[str]) -> DataFrame:
    """``(group, variable, distinct_values, members)`` where a group's rows disagree on a column.

    Null groups and null values are ignored. One pass reshapes the columns to
    text (distinct stored values of these types have distinct text), and two
    aggregations count distinct values: the first spreads a hot group (such as a
    placeholder id) over tasks by value, the second counts with partial
    aggregation.
    """
    keyed = rows.where(qcol(group).isNotNull())
    long = to_long(keyed, [group], {c: as_text(c) for c in columns}).where(F.col("value").isNotNull())
    counts = long.distinct().groupBy(group, "variable").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
    conflicts = counts.where(F.col("distinct_values") >= 2)
    members = keyed.where(qcol(member).isNotNull()).select(qcol(group), qcol(member)).distinct().groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("members")
    )
    return conflicts.join(members, group, "left").withColumn("members", F.coalesce("members", F.lit(0).cast("bigint")))


def key_problems(rows: DataFrame, key: str, version_col: str = "version") -> DataFrame:
    """``(version, rows, null_key, duplicate_key_rows, repeated_rows)`` per version.

    ``repeated_rows`` is rows minus distinct rows; exact repeats can only be among
    rows with a repeated or null key, so only those are compared whole.
    """
    k = qcol(key)
    per_key = rows.groupBy(version_col, key).agg(F.count(F.lit(1)).alias("_n"))
    by_key = per_key.groupBy(version_col).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum(F.when(k.isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("null_key"),
        F.sum(F.when(k.isNotNull() & (F.col("_n") >= 2), F.col("_n")).otherwise(0)).cast("bigint").alias("duplicate_key_rows"),
    )
    candidates = rows_of_repeated_keys(rows, key, version_col).unionByName(rows.where(k.isNull()))
    per_row = candidates.groupBy(*[qcol(c) for c in rows.columns]).agg(F.count(F.lit(1)).alias("_n"))
    repeats = per_row.groupBy(version_col).agg(F.sum(F.col("_n") - 1).cast("bigint").alias("_repeats"))
    return by_key.join(repeats, version_col, "left").select(
        version_col, "rows", "null_key", "duplicate_key_rows",
        F.coalesce("_repeats", F.lit(0).cast("bigint")).alias("repeated_rows"),
    )


def key_quarantine(rows: DataFrame, key: str, version_col: str = "version") -> DataFrame:
    """Rows with a null key or a key repeated within its version, with a ``reason``."""
    nulls = rows.where(qcol(key).isNull()).withColumn("reason", F.lit("null_key"))
    dups = rows_of_repeated_keys(rows, key, version_col).withColumn("reason", F.lit("duplicate_key"))
    return nulls.unionByName(dups)


def same_rows(rows: DataFrame, version: int, base: int, columns: Sequence[str], version_col: str = "version") -> Column:
    """Whether two versions hold the same rows with the same multiplicities over ``columns``.

    Grouping treats nulls as equal and NaN as equal to NaN.
    """
    v = qcol(version_col)
    diff = (
        rows.where(v.isin(version, base))
        .groupBy(*[qcol(c) for c in columns])
        .agg((F.count_if(v == version) - F.count_if(v == base)).alias("_d"))
    )
    return diff.agg(F.coalesce(F.max(F.abs("_d")), F.lit(0)) == 0)


def commit_issues(commits: DataFrame, retained: DataFrame, version_col: str = "version") -> DataFrame:
    """``(version, issue, detail)`` for clocks going back, schema changes, empty and unlogged versions.

    The commit log has one row per commit, so an ordered window over it is cheap.
    """
    w = Window.orderBy("version")
    log = commits.select(
        "version",
        "committed_at",
        "schema_columns",
        F.lag("version").over(w).alias("_pv"),
        F.lag("committed_at").over(w).alias("_pt"),
        F.lag("schema_columns").over(w).alias("_ps"),
    )
    back = log.where(F.col("committed_at") < F.col("_pt")).select(
        "version", F.lit("time_goes_back").alias("issue"),
        F.concat(F.lit("committed before version "), F.col("_pv").cast("string")).alias("detail"),
    )
    schema = log.where(F.col("_pv").isNotNull() & (F.col("schema_columns") != F.col("_ps"))).select(
        "version", F.lit("schema_changed").alias("issue"),
        F.concat_ws(" ", F.lit("added"), F.array_join(F.array_except("schema_columns", "_ps"), ","),
                    F.lit("dropped"), F.array_join(F.array_except("_ps", "schema_columns"), ",")).alias("detail"),
    )
    data = retained.select(F.col(version_col).alias("version")).distinct()
    empty = commits.select("version").join(data, "version", "left_anti").select(
        "version", F.lit("no_rows").alias("issue"), F.lit("logged version without rows").alias("detail")
    )
    unlogged = data.join(commits.select("version"), "version", "left_anti").select(
        "version", F.lit("unlogged").alias("issue"), F.lit("rows of a version missing from the log").alias("detail")
    )
    return back.unionByName(schema).unionByName(empty).unionByName(unlogged)


def missing_weeks(commits: DataFrame, weekday: int = 0) -> DataFrame:
    """Weeks (starting on the refresh weekday) whose refresh day has no commit."""
    dated = commits.select("committed_at", utc_date(F.col("committed_at")).alias("date"))
    start = F.date_sub(F.col("date"), F.pmod(F.weekday("date") - F.lit(weekday), F.lit(7)))
    dated = dated.withColumn("week_start", start)
    bounds = dated.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    weeks = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    per_week = dated.groupBy("week_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("commits"),
        F.min("committed_at").alias("first_commit"),
        F.max(F.col("date") == F.col("week_start")).alias("_has_day"),
    )
    return (
        weeks.join(per_week, "week_start", "left")
        .where(~F.coalesce(F.col("_has_day"), F.lit(False)))
        .select("week_start", F.coalesce("commits", F.lit(0).cast("bigint")).alias("commits"), "first_commit")
    )


def schema_changes(commits: DataFrame) -> DataFrame:
    """``(version, column_name, change, operation, committed_at)`` against the version just below."""
    w = Window.orderBy("version")
    log = commits.select("version", "operation", "committed_at", "schema_columns",
                         F.lag("schema_columns").over(w).alias("_ps"))
    log = log.where(F.col("_ps").isNotNull())
    added = log.select("version", F.explode(F.array_except("schema_columns", "_ps")).alias("column_name"),
                       F.lit("added").alias("change"), "operation", "committed_at")
    dropped = log.select("version", F.explode(F.array_except("_ps", "schema_columns")).alias("column_name"),
                         F.lit("dropped").alias("change"), "operation", "committed_at")
    return added.unionByName(dropped)
