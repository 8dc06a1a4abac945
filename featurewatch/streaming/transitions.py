"""Transition matrices kept current while feature rows stream in.

Rows may arrive in any order and in any batches. A row whose customer is not yet known on
the other side counts as an entrant or leaver; when the partner arrives, that count must be
taken back. So each batch looks up what is stored of its customers in the versions it
touches and their neighbours, counts their transitions without and with the new rows, and
stores the difference. The sum of all differences is the matrix of all rows so far.

A column belongs to a matrix while it has few distinct values on both sides. These numbers
only grow, so a column that once has too many is never looked at again for that version,
and one that qualifies in the end was counted from the start.

Everything a batch writes stands under its own id, and it reads only what earlier batches
wrote. A batch replayed after a stop therefore writes the same again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewatch.functions.naming import shared_names
from featurewatch.functions.text import as_text, qcol
from featurewatch.operators import cardinality, transitions
from featurewatch.operators.drift import run_time_now
from featurewatch.operators.reshape import text_long
from featurewatch.operators.transitions import TRANSITION_COLUMNS, TRANSITION_SCHEMA, TransitionSpec
from featurewatch.sinks.tables import upsert_groups
from featurewatch.sources.tables import load_tables
from featurewatch.sources.versions import FeatureTable, SnapshotPair
from featurewatch.streaming.jobs import SNAPSHOT_FILES, calendar_pairs, path_status, run_to_end, snapshot_stream
from featurewatch.workspace import new_folder

CHANGES = "latest_version bigint, variable string, previous_value string, latest_value string, count bigint, batch_id bigint"
VALUES = "version bigint, variable string, value string, too_many boolean, batch_id bigint"


@dataclass
class TransitionState:
    """The stored rows, distinct values and count changes of one stream, each under its batch id."""

    spark: SparkSession
    table: FeatureTable
    pairs: list[SnapshotPair]
    path: str

    def _stored(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        path = f"{self.path}/{name}"
        if not path_status(self.spark, path):
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).parquet(path)
        return found if before is None else found.where(F.col("batch_id") < before)

    def candidates(self, pair: SnapshotPair) -> list[str]:
        return shared_names(self.table.schema_columns(pair.latest_version), self.table.schema_columns(pair.previous_version), self.table.settings)

    def distinct_values(self, up_to: int | None = None) -> dict[tuple[int, str], int]:
        """Distinct values per version and column; those with too many have ``max_cardinality``."""
        found = self._stored("values", VALUES, None if up_to is None else up_to + 1)
        counts = found.groupBy("version", "variable").agg(F.count_distinct("value").alias("n"), F.max("too_many").alias("too_many"))
        return {(r.version, r.variable): self.table.settings.max_cardinality if r.too_many else r.n for r in counts.collect()}

    def specs(self, values: dict[tuple[int, str], int], least: int) -> list[TransitionSpec]:
        """The pairs with the columns that have at least ``least`` and not too many values."""
        specs = []
        for pair in self.pairs:
            larger = {c: max(values.get((v, c), 0) for v in (pair.latest_version, pair.previous_version)) for c in self.candidates(pair)}
            specs.append(TransitionSpec(pair, tuple(c for c, n in larger.items() if least <= n < self.table.settings.max_cardinality)))
        return [s for s in specs if s.variables]

    def _store_values(self, batch: DataFrame, versions: list[int], batch_id: int) -> dict[tuple[int, str], int]:
        """Add the batch's distinct values of every column that can still qualify."""
        limit = self.table.settings.max_cardinality
        known = self.distinct_values(batch_id - 1)
        columns = sorted({c for p in self.pairs for c in self.candidates(p)})
        open_ = [c for c in columns if any(known.get((v, c), 0) < limit for v in versions)]
        if not open_:
            return known
        # A sketch rules out most columns; only the others' values are listed.
        estimates = cardinality.collect_counts(cardinality.distinct_counts(batch, open_, "version", exact=False, rsd=cardinality.PROOF_RSD))
        bound = round(min(cardinality.sketch_bound(cardinality.PROOF_RSD, limit), 2**62))
        large = [key for key, n in estimates.items() if n > bound]
        few = [c for c in open_ if any((v, c) not in large for v in versions)]
        # A nameless column marks each version that has rows.
        marks = [(v, c, None, True) for v, c in large] + [(v, "", None, False) for v in versions]
        found = self.spark.createDataFrame(marks, "version bigint, variable string, value string, too_many boolean")
        if few:
            skipped = F.array(*[F.lit(f"{v} {c}") for v, c in large]).cast("array<string>")
            listed = text_long(batch, ["version"], few).where(F.col("value").isNotNull())
            listed = listed.where(~F.array_contains(skipped, F.concat_ws(" ", "version", "variable"))).distinct()
            found = found.unionByName(listed.withColumn("too_many", F.lit(False)))
        upsert_groups(found.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{self.path}/values", keys=("batch_id",))
        return self.distinct_values(batch_id)

    def _row_schema(self, rows: DataFrame, columns: list[str]) -> str:
        key = self.table.settings.key
        return ", ".join([f"version bigint, `{key}` {dict(rows.dtypes)[key]}", *(f"`{c}` string" for c in columns), "batch_id bigint"])

    def _store_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's key and the text of all columns that may qualify, stored and read back.

        Each later step then reads only the columns it needs, and no batch has to fit in memory.
        """
        key = self.table.settings.key
        columns = sorted({c for p in self.pairs for c in self.candidates(p)})
        texts = batch.select("version", qcol(key), *[as_text(c).alias(c) for c in columns], F.lit(batch_id).cast("bigint").alias("batch_id"))
        upsert_groups(texts, f"{self.path}/rows", keys=("batch_id", "version"))
        return self._stored("rows", self._row_schema(batch, columns)).where(F.col("batch_id") == batch_id).drop("batch_id")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one batch of feature rows into the stored counts."""
        key = self.table.settings.key
        wanted = sorted({v for p in self.pairs for v in (p.latest_version, p.previous_version)})
        batch = self._store_rows(batch.where(F.col("version").isin(wanted)), batch_id)
        versions = sorted(r[0] for r in batch.select("version").distinct().collect())
        if not versions:
            return
        values = self._store_values(batch, versions, batch_id)
        specs = [s for s in self.specs(values, 0) if {s.pair.latest_version, s.pair.previous_version} & set(versions)]
        if not specs:
            return
        columns = transitions.spec_variables(specs)
        texts = batch.select("version", qcol(key), *map(qcol, columns))
        schema = self._row_schema(batch, columns)
        # Rows without a key have no partner to come, so earlier ones never change.
        near = sorted({v for s in specs for v in (s.pair.latest_version, s.pair.previous_version)})
        earlier = self._stored("rows", schema, batch_id).where(F.col("version").isin(near)).drop("batch_id")
        earlier = earlier.join(texts.select(qcol(key)).distinct(), key, "left_semi").select(*texts.columns)
        before = transitions.transition_counts(earlier, specs, key)
        after = transitions.transition_counts(earlier.unionByName(texts), specs, key)
        cells = ["pair", "variable", "previous_value", "latest_value"]
        changed = after.unionByName(before.withColumn("count", -F.col("count"))).groupBy(*cells).agg(F.sum("count").alias("count"))
        latest = F.element_at(F.array(*[F.lit(s.pair.latest_version).cast("bigint") for s in specs]), F.col("pair") + 1)
        changed = changed.where("count != 0").withColumn("latest_version", latest).withColumn("batch_id", F.lit(batch_id).cast("bigint")).drop("pair")
        upsert_groups(changed, f"{self.path}/changes", keys=("batch_id",))

    def matrix(self) -> DataFrame:
        """The transition report of all rows so far, for pairs with rows on both sides."""
        values = self.distinct_values()
        arrived = {version for version, _ in values}
        specs = [s for s in self.specs(values, self.table.settings.min_cardinality) if {s.pair.latest_version, s.pair.previous_version} <= arrived]
        if not specs:
            return self.spark.createDataFrame([], TRANSITION_SCHEMA)
        reported = self.spark.createDataFrame([(s.pair.latest_version, c, k) for k, s in enumerate(specs) for c in s.variables], "latest_version bigint, variable string, pair int")
        counts = self._stored("changes", CHANGES).join(reported, ["latest_version", "variable"])
        counts = counts.groupBy("pair", "variable", "previous_value", "latest_value").agg(F.sum("count").alias("count")).where("count > 0")
        return transitions.transition_matrix(counts, specs, run_time_now()).select(*TRANSITION_COLUMNS)


def streaming_transition_matrix(spark: SparkSession, folder: str, pattern: str = SNAPSHOT_FILES,
                                work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Transition matrices of every consecutive Monday pair, corrected as late rows arrive."""
    work = work or new_folder(spark, "stream-transitions")
    stream = snapshot_stream(spark, folder, pattern, max_files_per_trigger)
    # Only the commit log is consulted through this table: pairs and schema lists.
    table = FeatureTable(stream, load_tables(spark, folder).commits)
    state = TransitionState(spark, table, calendar_pairs(table), work)

    run_to_end(stream, f"{work}/checkpoint", state.add, mode="append")
    return state.matrix()
