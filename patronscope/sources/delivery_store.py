"""Versioned input tables that are loaded incrementally from deliveries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.concurrency import map_concurrently, run_concurrently
from patronscope.operators.joins import broadcast_if_small
from patronscope.operators.ordering import latest_per_key
from patronscope.operators.profiling import replace_non_finite_with_null
from patronscope.sources import deliveries, schemas
from patronscope.sources.deliveries import LINE_KEY
from patronscope.sources.inputs import Inputs
from patronscope.sources.schemas import SNAPSHOT_KEY, TableSpec
from patronscope.sources.scratch import materialize
from patronscope.sources.stores import TableGroup, VersionedTable


@dataclass(frozen=True)
class MergeRule:
    """Merge configuration for a table.

    Incoming rows replace all existing rows with the same ``key``. By default they are deduplicated
    to one row per key.
    """

    key: list[str]
    month: str | None
    one_per_key: bool = True


# Holdings are not deduplicated by key because a pooled account has many rows per month.
MERGE_RULES = {
    schemas.ACTIVITY: MergeRule(SNAPSHOT_KEY, "pk_partition"),
    schemas.DEMOGRAPHICS: MergeRule(SNAPSHOT_KEY, "pk_partition"),
    schemas.HOLDINGS: MergeRule(SNAPSHOT_KEY, "pk_partition", one_per_key=False),
    schemas.CATALOG: MergeRule(["pk_product_id"], None),
    schemas.SALES: MergeRule(["pk_sale"], "month_sale"),
}


@dataclass(frozen=True)
class MergeResult:
    """The rows added to and removed from a table by a merge."""

    added: DataFrame
    removed: DataFrame


class DeliveryStore(TableGroup):
    """Stored input tables, each with a quarantine table and a log of ingested files.

    Ingestion is idempotent: a file is identified by its name and content hash and is ingested only
    once. Replaying a delivery is a no-op, even after a newer delivery has been merged.
    """

    def rows(self, table: TableSpec) -> VersionedTable:
        return self.table(table.name, MERGE_RULES[table].month)

    def quarantine(self, table: TableSpec) -> VersionedTable:
        return self.table(f"{table.name}_quarantine")

    def inputs(self) -> Inputs:
        """Expose the stored tables as job inputs, using a key hash where ``row_no`` is missing."""

        def load(table: TableSpec) -> DataFrame:
            df = self.rows(table).read()
            missing_cols = [
                name for name in table.schema.names if name not in df.columns
            ]
            return df.withColumns(
                dict.fromkeys(missing_cols, F.xxhash64(*MERGE_RULES[table].key))
            )

        return Inputs(load)

    def create(self, history: Inputs, tables: Sequence[TableSpec]) -> None:
        """Backfill any of ``tables`` that don't exist yet, reading only those from ``history``."""

        def backfill(table: TableSpec) -> None:
            df, rule = history.load(table), MERGE_RULES[table]
            if rule.one_per_key and "row_no" in df.columns:
                df = latest_per_key(df, rule.key, ["row_no"])
            self.rows(table).replace(replace_non_finite_with_null(df))

        with self.change():
            map_concurrently(
                self.spark, backfill, [t for t in tables if not self.rows(t).exists()]
            )

    def merge(
        self, feeds: Mapping[TableSpec, DataFrame]
    ) -> dict[TableSpec, MergeResult]:
        """Merge each feed's parsed lines into its table, committing all tables atomically."""

        def merge_feed(table: TableSpec) -> MergeResult:
            rule = MERGE_RULES[table]
            target = self.rows(table)
            if (lines := self.take(table, feeds[table])) is None:
                return MergeResult(target.read().limit(0), target.read().limit(0))
            if rule.one_per_key:
                lines = materialize(
                    latest_per_key(lines.drop("row_no"), rule.key, LINE_KEY)
                )
            added = lines.drop(*LINE_KEY)
            return MergeResult(added, target.replace_keys(added, rule.key))

        with self.change():
            return dict(
                zip(feeds, map_concurrently(self.spark, merge_feed, feeds), strict=True)
            )

    def take(self, table: TableSpec, parsed: DataFrame) -> DataFrame | None:
        """Return the valid rows from a feed's new files, or None if there are no new files.

        Records the files as ingested and quarantines their rejected lines. Must be called inside a
        ``change()`` block.
        """
        file_log = self.table(f"{table.name}_files")
        line_hash = F.xxhash64(F.to_json(F.struct(*parsed.columns)))
        hashes = parsed.groupBy("file_name").agg(F.bit_xor(line_hash).alias("content"))
        seen = file_log.read() if file_log.exists() else hashes.limit(0)
        hashes = materialize(
            hashes.join(seen.withColumn("known", F.lit(True)), hashes.columns, "left")
        )
        n_files, n_seen = hashes.agg(F.count("*"), F.count("known")).first()
        if n_seen == n_files:
            return None
        new_files = hashes.filter(F.isnull("known")).drop("known")
        lines = parsed.filter(F.isnotnull("file_name"))
        # Every downstream action recomputes this join, so skip it when all files are new.
        if n_seen:
            lines = lines.join(broadcast_if_small(new_files), "file_name", "semi")
        run_concurrently(
            self.spark,
            lambda: file_log.append(new_files),
            lambda: self.quarantine(table).append(deliveries.rejected_lines(lines)),
        )
        return deliveries.accepted_rows(lines)
