"""A versioned feature table: snapshot rows tagged with a version, plus a commit log.

The commit log has one row per version (``version``, ``committed_at``,
``operation``, ``schema_columns``, ...). Snapshot rows carry their ``version``;
a column absent from a version's ``schema_columns`` does not exist in that
version even if the stored rows hold nulls for it. Vacuumed versions are logged
but have no rows.

Version choice works on the commit log, which is metadata: one row per commit.
Only the few descriptors a plan needs (two versions, or one per Monday) are
brought to the driver; snapshot rows never are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurewatch.functions.text import qcol, utc_date
from featurewatch.settings import DEFAULT, MonitorSettings


@dataclass(frozen=True)
class SnapshotPair:
    """The two versions a report compares, with the dates stamped on its rows."""

    latest_version: int
    previous_version: int
    latest_week: dt.date
    previous_week: dt.date


class FeatureTable:
    """Snapshot rows and commit log of one feature table."""

    def __init__(self, snapshots: DataFrame, commits: DataFrame, settings: MonitorSettings = DEFAULT):
        self.snapshots = snapshots
        self.commits = commits
        self.settings = settings
        self._schemas: dict[int, list[str]] = {}
        self._dates: dict[int, dt.date] = {}
        self._rows: dict[int, int] = {}

    @property
    def spark(self):
        return self.snapshots.sparkSession

    @property
    def version_col(self) -> str:
        return self.settings.version_column

    # -- commit log -----------------------------------------------------------------

    def commit_dates(self) -> DataFrame:
        """``version, committed_at, date`` with the UTC calendar date of each commit."""
        return self.commits.select("version", "committed_at", utc_date(F.col("committed_at")).alias("date"))

    def calendar(self, weekday: int | None = None, as_of: dt.date | None = None) -> DataFrame:
        """One row per refresh-day date with a commit: ``date, version, rank``.

        The version is the highest committed that date, so a later same-day commit
        supersedes an earlier one whatever the clocks say. Rank 1 is the newest
        date; days without a commit take no rank. With ``as_of`` only dates on or
        before it count.
        """
        weekday = self.settings.weekday if weekday is None else weekday
        days = self.commit_dates().where(F.weekday("date") == weekday)
        if as_of is not None:
            days = days.where(F.col("date") <= F.lit(as_of))
        per_day = days.groupBy("date").agg(F.max("version").alias("version"))
        # The calendar holds one row per week of the commit log, so a single ordered
        # window over it is cheap.
        rank = F.row_number().over(Window.orderBy(F.col("date").desc()))
        return per_day.select("date", "version", rank.alias("rank"))

    def pair(self, latest_rank: int = 1, previous_rank: int = 2, as_of: dt.date | None = None) -> SnapshotPair:
        """Resolve two calendar ranks to versions; a missing rank raises ``ValueError``."""
        return self.pairs([(latest_rank, previous_rank)], as_of)[0]

    def pairs(self, ranks: Sequence[tuple[int, int]], as_of: dt.date | None = None) -> list[SnapshotPair]:
        """Resolve several ``(latest_rank, previous_rank)`` pairs in one job."""
        wanted = sorted({r for pair in ranks for r in pair})
        picked = self.calendar(as_of=as_of).where(F.col("rank").isin(wanted))
        # One job resolves the ranks and fetches their schema lists.
        with_schema = picked.join(self.commits.select("version", "schema_columns"), "version")
        rows = {}
        for r in with_schema.collect():
            rows[r["rank"]] = r
            self._schemas[int(r["version"])] = list(r["schema_columns"] or [])
            self._dates.setdefault(int(r["version"]), r["date"])
        for rank in wanted:
            if rank not in rows:
                raise ValueError(f"no refresh date of rank {rank} in the commit log")
        return [
            SnapshotPair(int(rows[lr]["version"]), int(rows[pr]["version"]), rows[lr]["date"], rows[pr]["date"])
            for lr, pr in ranks
        ]

    def version_pair(self, latest_version: int, previous_version: int) -> SnapshotPair:
        """A pair of explicit versions, stamped with their UTC commit dates."""
        self.require_rows([latest_version, previous_version])
        return SnapshotPair(
            latest_version, previous_version, self.commit_date(latest_version), self.commit_date(previous_version)
        )

    def consecutive_pairs(self, as_of: dt.date | None = None) -> list[SnapshotPair]:
        """Each refresh date paired with the one before it, oldest first, where both versions have rows."""
        days = self.calendar(as_of=as_of).orderBy("date").collect()
        self._load_commits([int(r["version"]) for r in days])
        retained = self.retained_versions([int(r["version"]) for r in days])
        pairs = []
        for prev, latest in zip(days, days[1:]):
            if prev["version"] in retained and latest["version"] in retained:
                pairs.append(SnapshotPair(int(latest["version"]), int(prev["version"]), latest["date"], prev["date"]))
        return pairs

    def _load_commits(self, versions: Iterable[int]) -> None:
        wanted = [v for v in set(versions) if v not in self._schemas]
        if not wanted:
            return
        for r in (
            self.commit_dates()
            .join(self.commits.select("version", "schema_columns"), "version")
            .where(F.col("version").isin(wanted))
            .collect()
        ):
            self._schemas[int(r["version"])] = list(r["schema_columns"] or [])
            self._dates[int(r["version"])] = r["date"]

    def schema_columns(self, version: int) -> list[str]:
        """The columns a version has, in table order; ``ValueError`` if it is not logged."""
        self._load_commits([version])
        if version not in self._schemas:
            raise ValueError(f"version {version} is not in the commit log")
        return self._schemas[version]

    def commit_date(self, version: int) -> dt.date:
        """UTC date of the version's commit."""
        self._load_commits([version])
        if version not in self._schemas:
            raise ValueError(f"version {version} is not in the commit log")
        return self._dates[version]

    # -- snapshot rows ------------------------------------------------------------

    def rows(self, versions: Sequence[int]) -> DataFrame:
        """All stored rows of the given versions; the filter reaches the Parquet scan."""
        return self.snapshots.where(qcol(self.version_col).isin(list(versions)))

    def row_counts(self, versions: Sequence[int]) -> dict[int, int]:
        """Row count of each version that has rows. Reads only the version column."""
        counts = self.rows(versions).groupBy(self.version_col).count().collect()
        return {int(r[0]): int(r[1]) for r in counts}

    def retained_versions(self, candidates: Sequence[int] | None = None) -> set[int]:
        """Versions with rows, optionally among ``candidates``."""
        rows = self.snapshots if candidates is None else self.rows(candidates)
        return {int(r[0]) for r in rows.select(self.version_col).distinct().collect()}

    def require_rows(self, versions: Sequence[int]) -> dict[int, int]:
        """Row counts of logged versions with rows; ``ValueError`` otherwise.

        Counts are remembered, so the reports of one run count each version once.
        """
        self._load_commits(versions)
        for v in versions:
            self.schema_columns(v)
        missing = [v for v in versions if v not in self._rows]
        if missing:
            self._rows.update(self.row_counts(missing))
        counts = {v: self._rows[v] for v in versions if v in self._rows}
        for v in versions:
            if v not in counts:
                raise ValueError(f"version {v} has no rows (vacuumed or never written)")
        return counts

    def read(self, version: int) -> DataFrame:
        """One version with exactly the columns it had, in its order; never falls back."""
        columns = self.schema_columns(version)
        self.require_rows([version])
        return self.rows([version]).select(*[qcol(c) for c in columns])
