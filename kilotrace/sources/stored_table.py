"""Partitioned Parquet tables with atomic, incremental updates."""

import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, to_date, when, xxhash64
from pyspark.sql.types import StructType

from kilotrace.errors import InputError
from kilotrace.functions.clock import week_start
from kilotrace.functions.columns import ColumnOrName
from kilotrace.operators.joins import (
    anti_join,
    lookup_join,
    adaptive_semi_join,
    split_by_bloom_filter,
)
from kilotrace.operators.ranking import top_n_per_key
from kilotrace.sources.files import Folder, Journal

DEFAULT_BUCKETS = 16
_MAX_FOLDERS_PER_PARTITION = 16


class Partitioning(NamedTuple):
    """A table's partitioning scheme. The ``value`` expression must have bounded cardinality."""

    name: str
    value: Column


def by_date(column: str) -> Partitioning:
    return Partitioning(column, to_date(column))


def by_week(time_column: str) -> Partitioning:
    return Partitioning(f"week of {time_column}", week_start(time_column))


def by_hash(keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> Partitioning:
    return Partitioning(
        f"{buckets} buckets of {', '.join(keys)}", pmod(xxhash64(*keys), lit(buckets))
    )


class VersionedTable:
    """A partitioned table that supports a single writer at a time.

    Each commit writes its rows to a new folder under ``data``, then publishes a manifest of the current folders
    under ``_versions``. A job that fails in between leaves the table unchanged. After compacting small folders,
    a writer eventually deletes those it wrote itself; :meth:`unused_folders` lists the other deletable folders.

    Methods evaluate ``rows`` more than once, so checkpoint it first if it is expensive to compute.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partitioning: Partitioning
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._partitioning = partitioning.name
        self._partition = coalesce(partitioning.value.cast("string"), lit("null"))
        self._data = Folder(spark, f"{path}/data")
        self._versions = Journal(spark, f"{path}/_versions")
        self._own_writes: set[str] = set()
        stored_partitioning = self._versions.latest.get(
            "partitioning", partitioning.name
        )
        if stored_partitioning != partitioning.name:
            raise InputError(
                f"{path} is partitioned by {stored_partitioning}, not by {partitioning.name}"
            )

    @property
    def exists(self) -> bool:
        return bool(self._versions.latest)

    @property
    def partitions(self) -> list[str]:
        return list(self._folders)

    @property
    def _folders(self) -> dict[str, list[str]]:
        return self._versions.latest.get("folders", {})

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed. A restarted stream replays its last batch."""
        return batch_id <= self._versions.latest.get("batch_id", -1)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        return self._current(
            self._scan(
                self._folders_of(self.partitions if partitions is None else partitions)
            )
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions that any of ``rows`` map to."""
        if not self._folders:
            return []
        return [
            name
            for (name,) in rows.select(self._partition).distinct().collect()
            if name in self._folders
        ]

    def matching(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Return the stored rows that match ``rows`` on ``keys``. ``partitions`` defaults to those of ``rows``.

        Other partitions are pruned, and non-matching stored rows are only shuffled if ``rows`` is large.
        """
        folders = self._folders_of(
            self.partitions_of(rows) if partitions is None else partitions
        )
        return self._current(
            adaptive_semi_join(self._scan(folders), rows, keys)
            if folders
            else self._scan([])
        )

    def commit(self, rows: DataFrame, replacing: Iterable[str] = ()) -> None:
        """Atomically truncate the partitions in ``replacing`` and append ``rows``."""
        self._publish(rows, self._folders_of(replacing))

    def add_new(self, rows: DataFrame) -> None:
        """Append the rows that are not in the table yet. ``rows`` must already be deduplicated."""
        columns = self._schema.names
        self._publish(
            anti_join(rows.select(*columns), self.matching(rows, columns), columns)
        )
        self._compact()

    def unused_folders(self) -> list[str]:
        """List folders that the current version does not reference. Delete them only while no job uses the table."""
        referenced = set(self._folders_of(self.partitions))
        all_folders = [
            f"{write_id}/{name}"
            for write_id in self._data.names("*")
            for name in self._data.names(f"{write_id}/part=*")
        ]
        return [
            self._data.child(folder)
            for folder in all_folders
            if folder not in referenced
        ]

    def _folders_of(self, partitions: Iterable[str]) -> list[str]:
        return [folder for name in partitions for folder in self._folders[name]]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *map(self._data.child, folders)
        )

    def _current(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows that are visible to readers."""
        return stored

    def _condensed(self, stored: DataFrame, fully_compacted: list[str]) -> DataFrame:
        """Return the rows to retain in a compaction, which covers all folders only for ``fully_compacted`` partitions."""
        return stored

    def _publish(
        self,
        rows: DataFrame,
        replaced_folders: Sequence[str] = (),
        spread_by: Sequence[str] = (),
        **metadata: int | list[str],
    ) -> None:
        write_id = uuid.uuid4().hex
        partitioned = rows.select(*self._schema.names, self._partition.alias("part"))
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        partitioned = (
            partitioned.sortWithinPartitions("part", *spread_by)
            if spread_by
            else partitioned.hint("rebalance", "part")
        )
        partitioned.write.partitionBy("part").parquet(self._data.child(write_id))
        self._own_writes.add(write_id)

        dropped, folders = set(replaced_folders), {}
        new_folders = [
            f"{write_id}/{name}" for name in self._data.names(f"{write_id}/part=*")
        ]
        for folder in self._folders_of(self.partitions) + new_folders:
            if folder not in dropped:
                folders.setdefault(folder.partition("/part=")[2], []).append(folder)
        manifest = {"partitioning": self._partitioning, "folders": folders}
        self._versions.append({**self._versions.latest, **metadata, **manifest})

    def _compact(self) -> None:
        """Compact the newest folders of partitions that appends have fragmented."""
        fragmented = [
            name
            for name, folders in self._folders.items()
            if len(folders) > _MAX_FOLDERS_PER_PARTITION
        ]
        if not fragmented:
            return
        # Folders replaced by the previous compaction were retained until now for in-flight readers.
        obsolete_writes = self._own_writes - {
            folder.partition("/")[0] for folder in self._folders_of(self.partitions)
        }
        for write_id in obsolete_writes:
            Folder(self._spark, self._data.child(write_id)).remove()
        self._own_writes -= obsolete_writes

        compaction_plan = {
            name: self._worth_merging(self._folders[name]) for name in fragmented
        }
        input_folders = [
            folder for selected in compaction_plan.values() for folder in selected
        ]
        fully_compacted = [
            name
            for name, selected in compaction_plan.items()
            if selected == self._folders[name]
        ]
        self._publish(
            self._condensed(self._scan(input_folders), fully_compacted), input_folders
        )

    def _worth_merging(self, folders: list[str]) -> list[str]:
        """Select the newest folders to compact, at least two.

        To limit write amplification, an older folder is only included once the newer ones add up to its size.
        """
        sizes = [self._data.size(folder) for folder in folders]
        eligible_indices = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return folders[next(eligible_indices, -2) :]


class KeyedTable(VersionedTable):
    """A merge-on-read table with upserts by key, whose cost scales with the change rather than the table.

    Changes are appended with a higher ``_revision``, and readers see the latest revision of each key. The
    initial load and fully compacted partitions are at revision 0. A key may have several rows, which must
    all be in the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partitioning: Partitioning,
    ):
        keyed_partitioning = partitioning._replace(
            name=f"{partitioning.name}, keyed by {', '.join(keys)}"
        )
        super().__init__(
            spark,
            path,
            f"{schema}, _revision bigint, _removed boolean",
            keyed_partitioning,
        )
        self._keys, self._columns = keys, self._schema.names[:-2]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the current rows. Keys that a Bloom filter shows were never revised skip the shuffle."""
        stored = self._scan(
            self._folders_of(self.partitions if partitions is None else partitions)
        )
        if not self._versions.latest.get("revision"):
            return self._current(stored)
        revised = stored.filter("_revision > 0")
        maybe_revised, definitely_unrevised = split_by_bloom_filter(
            stored.filter("_revision = 0 AND NOT _removed"), revised, self._keys
        )
        unrevised = definitely_unrevised.union(
            anti_join(maybe_revised, revised, self._keys)
        )
        return unrevised.select(*self._columns).union(self._current(revised))

    def fill(self, rows: DataFrame, order_by: Sequence[ColumnOrName]) -> None:
        """Initialize the table with the first row per key by ``order_by``. Do nothing if the table exists.

        The rows are written by the tasks that deduplicated them, which avoids a second shuffle.
        """
        if not self.exists:
            deduplicated = top_n_per_key(rows, self._keys, order_by).selectExpr(
                "*", "0L AS _revision", "false AS _removed"
            )
            self._publish(deduplicated, spread_by=self._keys, revision=0)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        removing: DataFrame | None = None,
    ) -> None:
        """Replace all stored rows of each key in ``rows``, and delete the keys that appear only in ``removing``."""
        changes = rows.select(*self._columns, lit(False).alias("_removed"))
        if removing is not None:
            changes = changes.union(removing.select(*self._columns, lit(True)))
        revision = self._versions.latest.get("revision", -1) + 1
        metadata = {} if batch_id is None else {"batch_id": batch_id}
        self._publish(
            changes.withColumn("_revision", lit(revision).cast("long")),
            revision=revision,
            **metadata,
        )
        self._compact()

    def merge(self, rows: DataFrame, order_by: Sequence[ColumnOrName]) -> None:
        """For each key in ``rows``, keep the first row by ``order_by`` among its stored and incoming rows.

        Merging is idempotent and does not depend on the order in which rows arrive.
        """
        candidates = self.matching(rows, self._keys).unionByName(
            rows.select(*self._columns)
        )
        self.upsert(top_n_per_key(candidates, self._keys, order_by))

    def _newest(self, stored: DataFrame) -> DataFrame:
        if not self._versions.latest.get("revision"):
            return stored
        latest_revisions = (
            stored.filter("_revision > 0")
            .groupBy(*self._keys)
            .agg(F.max("_revision").alias("_newest"))
        )
        return lookup_join(stored, latest_revisions, self._keys, "left").filter(
            "_revision = coalesce(_newest, 0)"
        )

    def _current(self, stored: DataFrame) -> DataFrame:
        return self._newest(stored).filter("NOT _removed").select(*self._columns)

    def _condensed(self, stored: DataFrame, fully_compacted: list[str]) -> DataFrame:
        is_fully_compacted = self._partition.isin(fully_compacted)
        retained = self._newest(stored).filter(~(is_fully_compacted & col("_removed")))
        return retained.withColumn(
            "_revision", when(is_fully_compacted, 0).otherwise(col("_revision"))
        )
