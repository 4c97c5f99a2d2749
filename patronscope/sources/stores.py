"""Versioned Parquet tables with atomic commits, which stay readable after an interrupted write."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from patronscope.operators.ordering import latest_per_key
from patronscope.sources import files
from patronscope.sources.scratch import materialize
from patronscope.sources.small import collect_at_most

MAX_MONTHS = 100_000
MAX_BROADCAST_KEYS = 1_000_000

# Tiered compaction: this many deltas at one level are compacted into one at the next level.
FAN_IN = 4

_NO_VERSION = -1


def months_of(rows: DataFrame, month: str) -> list[str]:
    """Collect the distinct values of the ``month`` column, formatted as in partition paths."""
    months_df = rows.select(month).distinct().select(F.col(month).cast("string"))
    return [
        row[0] for row in collect_at_most(months_df, MAX_MONTHS, f"values of {month}")
    ]


def month_partition_filter(month: str, months: Sequence[str]) -> Column:
    """Build a predicate that selects ``months`` and allows partition pruning."""
    return F.col(month).cast("string").isin(list(months))


def _last_committed_version(spark: SparkSession, path: str) -> int:
    markers = files.glob(spark, f"{path}/version=*/_committed")
    return max(
        (int(name.split("/")[-2].split("=")[1]) for name in markers),
        default=_NO_VERSION,
    )


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version.

    ``folders`` lists its data directories, and ``levels`` maps each delta to its compaction level.
    """

    schema: dict | None = None
    folders: Sequence[str] = ()
    key: Sequence[str] = ()
    levels: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A Parquet table that writes each change to a new ``version=N`` subdirectory.

    A version's manifest lists the directories that make up the table, including those from earlier
    versions. It becomes visible only once its ``_committed`` marker exists. Committed files are
    never modified or deleted, so readers always see a consistent snapshot. If ``month`` names a
    date column, the table is partitioned by it.

    An instance reads the table at version ``as_of`` (by default the latest at construction) and
    sees its own writes. Concurrent writers are not supported. Streams pass their batch ID as
    ``version``, which makes batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        month: str | None = None,
        as_of: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.month = month
        self._latest = _last_committed_version(spark, path)
        self.version = self._latest if as_of is None else as_of
        manifest_json = files.read_text(
            spark, f"{path}/version={self.version}/_table.json"
        )
        self._manifest = _Manifest(**json.loads(manifest_json or "{}"))

    def exists(self) -> bool:
        return self.version != _NO_VERSION

    def months(self) -> list[str]:
        """Return the ``month`` partition values from the manifest, without scanning any data."""
        return sorted({name.rpartition("=")[2] for name in self._manifest.folders})

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        if not self.exists():
            raise FileNotFoundError(f"No version of {self.path} has been committed")
        return _resolve_current_rows(
            self._read(self._manifest.folders), self._manifest.key
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, _Manifest(), version)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` to the table."""
        self.upsert(rows, (), version)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], version: int | None = None
    ) -> None:
        """Upsert ``rows`` using merge-on-read: readers select the latest row for each key.

        Use this when keys are spread across the table and copy-on-write would rewrite all of it.
        Recent deltas are compacted as they accumulate, so after n writes a reader opens O(log n)
        directories, and each row has been written O(log n) times.
        """
        levels, level = dict(self._manifest.levels), 0
        while list(levels.values())[1 - FAN_IN :] == [level] * (FAN_IN - 1):
            levels = dict(list(levels.items())[: 1 - FAN_IN])
            level = level + 1
        to_compact = self._manifest.levels.keys() - levels.keys()
        folders = self._manifest.folders
        folders_to_compact = [
            folder for folder in folders if folder.split("/")[0] in to_compact
        ]
        if folders_to_compact:
            new_rows = rows.withColumn("version", F.lit(self._latest + 1))
            rows = _resolve_current_rows(
                self._read(folders_to_compact).unionByName(new_rows), key
            )
        retained = sorted(set(folders) - set(folders_to_compact))
        self._write(
            rows, _Manifest(folders=retained, key=key, levels=levels), version, level
        )

    def replace_keys(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``rows`` using copy-on-write and return all existing rows that they replace.

        Only month partitions that gain or lose rows are rewritten. Their remaining rows are not
        shuffled unless there are too many keys to broadcast. If ``key`` includes the month, keys in
        new months don't count toward that limit. ``rows`` should already be materialized.
        """
        keys, target = rows.select(*key), self.read()
        if self.month in key:
            keys = keys.filter(month_partition_filter(self.month, self.months()))
        keys = materialize(keys.distinct())
        can_broadcast = keys.count() <= MAX_BROADCAST_KEYS
        lookup = F.broadcast(keys) if can_broadcast else keys
        retained = []
        if self.month:
            if self.month in key:
                affected = keys
            else:
                matched_rows = target.join(lookup, list(key), "semi")
                affected = rows.select(self.month).union(
                    matched_rows.select(self.month)
                )
            months = months_of(affected, self.month)
            target = target.filter(month_partition_filter(self.month, months))
            rewritten = tuple(f"/{self.month}={month}" for month in months)
            retained = [
                name for name in self._manifest.folders if not name.endswith(rewritten)
            ]
        source = self._by_month(rows) if can_broadcast else rows
        merged = (
            target.join(lookup, list(key), "anti")
            .unionByName(source)
            .select(*target.columns)
        )
        self._write(merged, _Manifest(folders=retained), laid_out=can_broadcast)
        return target.join(lookup, list(key), "semi")

    def superseded_folders(self) -> list[str]:
        """List the data directories not referenced by the current version, for external cleanup."""
        pattern = f"version=*/{self.month}=*" if self.month else "version=*"
        in_use = tuple(f"/{folder}" for folder in self._manifest.folders)
        all_folders = files.glob(self.spark, f"{self.path}/{pattern}")
        return [folder for folder in all_folders if not folder.endswith(in_use)]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._manifest.schema).add("version", LongType())
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in folders)).select(
            *schema.names
        )

    def _by_month(self, rows: DataFrame) -> DataFrame:
        # Without the rebalance hint, every task would write a small file to every month partition.
        return rows.hint("rebalance", self.month) if self.month else rows

    def _write(
        self,
        rows: DataFrame,
        base: _Manifest,
        version: int | None = None,
        level: int | None = None,
        laid_out: bool = False,
    ) -> None:
        version = self._latest + 1 if version is None else version
        if version <= self._latest:
            return
        subdir = f"version={version}"
        output_df = rows if laid_out else self._by_month(rows)
        # Overwrite any uncommitted files left behind by an interrupted attempt.
        output_df.write.parquet(
            f"{self.path}/{subdir}", mode="overwrite", partitionBy=self.month
        )
        new_folders = [subdir]
        if self.month:
            partition_paths = files.glob(
                self.spark, f"{self.path}/{subdir}/{self.month}=*"
            )
            new_folders = [
                f"{subdir}/{folder.rpartition('/')[2]}" for folder in partition_paths
            ]
        manifest = replace(
            base,
            schema=rows.schema.jsonValue(),
            folders=[*base.folders, *new_folders],
            levels=base.levels if level is None else base.levels | {subdir: level},
        )
        files.write_text(
            self.spark,
            f"{self.path}/{subdir}/_table.json",
            json.dumps(asdict(manifest)),
        )
        self._commit(version)
        self._manifest, self.version, self._latest = manifest, version, version

    def _commit(self, version: int) -> None:
        files.write_text(self.spark, f"{self.path}/version={version}/_committed", "")


def _resolve_current_rows(versioned: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        latest_per_key(versioned, key, ["version"])
        if key
        else versioned.drop("version")
    )


class TableGroup:
    """Versioned tables in one directory whose changes are committed together atomically.

    Each group version references one version of each table. Writes from an aborted transaction are
    never referenced, so they are invisible to readers and to subsequent transactions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._version = _last_committed_version(spark, path)
        versions_json = files.read_text(
            spark, f"{path}/version={self._version}/_tables.json"
        )
        self._committed: dict[str, int] = json.loads(versions_json or "{}")
        self._open: dict[str, VersionedTable] = {}

    def table(self, name: str, month: str | None = None) -> VersionedTable:
        if name not in self._open:
            as_of = self._committed.get(name, _NO_VERSION)
            self._open[name] = VersionedTable(
                self.spark, f"{self.path}/{name}", month, as_of
            )
        return self._open[name]

    @contextmanager
    def change(self) -> Iterator[None]:
        """Open a transaction that commits writes to the group's tables if the block succeeds."""
        try:
            yield
            versions = self._committed | {
                name: t.version for name, t in self._open.items()
            }
            if versions != self._committed:
                self._commit(versions)
        finally:
            self._open = {}

    def _commit(self, versions: dict[str, int]) -> None:
        folder = f"{self.path}/version={self._version + 1}"
        files.write_text(self.spark, f"{folder}/_tables.json", json.dumps(versions))
        files.write_text(self.spark, f"{folder}/_committed", "")
        self._version, self._committed = self._version + 1, versions
