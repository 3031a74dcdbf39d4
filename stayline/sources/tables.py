"""Parquet tables with atomic commits, and the warehouse that holds them."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayline.functions.sql import parquet_relation
from stayline.operators.pruning import RowFilter, BloomFilter
from stayline.sources.files import Folder
from stayline.sources.scratch import materialise, new_scratch_folder
from stayline.sources.versions import VersionLog

# At this many patches, an upsert first merges the newest ones, or merges all into the base data.
MAX_PATCHES = 16
# This many folders in the same tier and partition are merged into one folder in the next tier, so
# appended rows are rewritten once each time their partition grows by this factor.
MERGE_FACTOR = 16
MAX_ROWS_PER_FILE = 5_000_000

_DATA_FOLDER_PATTERN = re.compile(r"(data|tier\d+|rows\d+)-[0-9a-f]{32}")


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers must increase for each writer."""

    writer: str
    number: int


class StagedWrite(NamedTuple):
    """Rows that are written and readable, but not committed until ``publish`` is called."""

    rows: DataFrame
    publish: Callable[[], None]


class Partitioning(NamedTuple):
    """Partition spec for ``name=value`` folders; ``value`` is a SQL expression over the rows."""

    name: str
    value: str

    def values_in(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        values_df = df.selectExpr(f"string({self.value})").distinct()
        return [value for (value,) in values_df.collect()]


def by_month(name: str, column: str) -> Partitioning:
    """Partition by the month of a timestamp column."""
    return Partitioning(name, f"trunc({column}, 'month')")


def by_day(name: str, column: str) -> Partitioning:
    """Partition by the date of a timestamp column."""
    return Partitioning(name, f"date({column})")


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


def _parse_folder_kind(folder: str) -> str:
    """Return the prefix: ``data`` (as written), ``tier<n>`` (merged) or ``rows<n>`` (compacted)."""
    return folder.partition("-")[0]


def _group_by_partition(folders: Sequence[str]) -> list[list[str]]:
    grouped = defaultdict(list)
    for folder in folders:
        grouped[_parse_partition_value(folder)].append(folder)
    return list(grouped.values())


def _drop_superseded_rows(
    df: DataFrame, patches: DataFrame, key: Sequence[str]
) -> DataFrame:
    key_condition = " AND ".join(f"older.`{name}` = newer.`{name}`" for name in key)
    is_superseded = F.expr(f"{key_condition} AND older._patch < newer._patch")
    latest_patch_df = patches.groupBy(*key).agg(F.max("_patch").alias("_patch"))
    return df.alias("older").join(
        latest_patch_df.alias("newer"), is_superseded, "left_anti"
    )


def _get_partitioning(version: dict[str, Any] | None) -> Partitioning | None:
    return (
        Partitioning(*version["partitioning"])
        if version and version["partitioning"]
        else None
    )


class Table:
    """A table stored as a list of Parquet folders, committed atomically through ``VersionLog``.

    The schema and partitioning are stored in the version metadata. A write with a ``batch`` is a
    no-op if that batch has already been committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        view: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._view = view
        self._folder = Folder(spark, path)
        self._versions = VersionLog(spark, path)
        self.partitioning = partitioning or _get_partitioning(self._versions.latest())

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._versions.latest() is not None

    def next_batch(self, writer: str) -> BatchId:
        """Return the batch ID that follows the writer's last committed batch."""
        committed = (self._versions.latest() or {}).get("batches", {})
        return BatchId(writer, committed.get(writer, -1) + 1)

    def has_taken(self, batch: BatchId) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        committed = (self._versions.latest() or {}).get("batches", {})
        return batch.writer in committed and committed[batch.writer] >= batch.number

    def read(
        self,
        partitions: Collection[str] | None = None,
        narrow: RowFilter = lambda df: df,
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes.

        ``narrow`` is a row filter applied before the join with any patches.
        """
        version = self._versions.current()
        schema = StructType.fromJson(version["schema"])
        folders = version["folders"]
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        base_df = self._scan(folders, schema)
        if not version["patches"]:
            return narrow(base_df)

        patches = self._scan_patches(version["patches"], schema)
        combined_df = base_df.withColumn("_patch", F.lit(0)).unionByName(
            patches.filter("NOT _removed").drop("_removed")
        )
        if isinstance(narrow, BloomFilter) and set(narrow.keys) <= set(version["key"]):
            patches = narrow(patches)
        return _drop_superseded_rows(
            narrow(combined_df), patches, version["key"]
        ).select(*schema.names)

    def history(self) -> DataFrame:
        """Return the current rows and any superseded rows still in storage, without a join."""
        version = self._versions.current()
        schema = StructType.fromJson(version["schema"])
        stored_df = self._scan_patches(version["folders"] + version["patches"], schema)
        return stored_df.filter("_removed IS NOT TRUE").select(*schema.names)

    def create(self, schema: StructType) -> None:
        """Create an empty table. If it already exists, only refresh its catalog view."""
        if self.exists():
            self._refresh_view()
        else:
            self._publish(None, schema, folders=[])

    def replace(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Overwrite the entire table."""
        if not (batch and self.has_taken(batch)):
            previous = self._versions.latest()
            self._publish(previous, df.schema, self._write(df), batch=batch)

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage a ``replace`` so the rows can be validated before readers see them."""
        previous = self._versions.latest()
        folders = self._write(df)
        staged_df = self._scan(folders, df.schema)
        return StagedWrite(
            staged_df, lambda: self._publish(previous, df.schema, folders)
        )

    def append(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        replacing: Collection[str] = (),
    ) -> None:
        """Append rows, overwriting the partitions in ``replacing`` in the same commit."""
        if batch and self.has_taken(batch):
            return
        previous = self._extendable_by(df)
        if previous["patches"]:
            raise ValueError(f"{self.path} is kept by key; upsert or replace its rows")
        retained = [
            name
            for name in previous["folders"]
            if _parse_partition_value(name) not in replacing
        ]
        folders = self._merge_tiers(retained + self._write(df), df.schema)
        self._publish(previous, df.schema, folders, batch=batch)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        removing: DataFrame | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Delete existing rows whose key is in ``df`` or ``removing``, then insert ``df``.

        This is merge-on-read: only the changes are written, as a patch that ``read`` applies.
        """
        if batch and self.has_taken(batch):
            return
        if self.partitioning:
            raise ValueError(
                f"{self.path} is partitioned; append to it, replacing partitions"
            )
        previous = self._extendable_by(df)
        if not previous["folders"]:
            self.replace(df, batch)
            return
        if previous["key"] not in ([], list(key)):
            self.replace(self.read())
        elif len(previous["patches"]) >= MAX_PATCHES:
            self._merge_patches(previous, df.schema)
        previous = self._versions.current()
        patch_df = df.withColumn("_removed", F.lit(False))
        if removing is not None:
            tombstones_df = removing.select(*key, F.lit(True).alias("_removed"))
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        patch_df = patch_df.withColumn("_patch", F.lit(len(previous["patches"]) + 1))
        patches = previous["patches"] + self._write(patch_df)
        self._publish(previous, df.schema, previous["folders"], patches, key, batch)

    def compact(self, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> None:
        """Apply all patches and compact each partition into files of up to ``max_rows_per_file``.

        Each partition gets at most twice the minimum number of files. Already compacted partitions
        are skipped. A table opened with a different partitioning is rewritten to use it.
        """
        version = self._versions.current()
        kind = f"rows{max_rows_per_file}"
        schema, compacted = StructType.fromJson(version["schema"]), []
        if version["patches"] or _get_partitioning(version) != self.partitioning:
            df = self.read()
        else:
            partitions = _group_by_partition(version["folders"])
            compacted = [
                first
                for first, *rest in partitions
                if not rest and _parse_folder_kind(first) == kind
            ]
            if len(compacted) == len(version["folders"]):
                return
            df = self._scan(
                [name for name in version["folders"] if name not in compacted], schema
            )
        repartitioned_df = self._deal_into_files(df, max_rows_per_file)
        self._publish(
            version,
            schema,
            compacted + self._save(repartitioned_df, kind, max_rows_per_file),
        )

    def retain(self, states: int = 1) -> list[str]:
        """Vacuum files that the latest ``states`` versions do not reference.

        Must not run concurrently with a write. Only files written by this instance are deleted.
        Returns the paths of all other superseded or uncommitted data, for external cleanup.
        """
        if states < 1:
            raise ValueError("At least the current state must be kept")
        retained, stale_paths = self._versions.retain(states)
        referenced = {
            name
            for version in retained
            for name in version["folders"] + version["patches"]
        }
        partitioned = {name.partition("/")[0] for name in referenced if "/" in name}
        existing = (
            set(filter(_DATA_FOLDER_PATTERN.fullmatch, self._folder.names()))
            - partitioned
        )
        existing |= {
            f"{name}/{child}"
            for name in partitioned
            for child in self._folder.names(name)
        }
        orphaned = sorted(existing - referenced)
        return stale_paths + [
            f"{self.path}/{name}" for name in orphaned if not self._folder.discard(name)
        ]

    def _deal_into_files(self, df: DataFrame, max_rows: int) -> DataFrame:
        """Repartition to one task per output file, because a task sorts everything it writes."""
        row_hash = F.xxhash64(*df.columns)
        if self.partitioning is None:
            return df.repartition(max(1, math.ceil(df.count() / max_rows)), row_hash)
        name, expression = self.partitioning
        df = df.withColumn(name, F.expr(expression))
        grouped = df.groupBy(F.col(name).alias("_partition"))
        file_counts_df = materialise(
            grouped.agg(F.ceil(F.count("*") / max_rows).alias("_files")).withColumn(
                "_first",
                F.sum("_files").over(Window.orderBy("_partition")) - F.col("_files"),
            )
        )
        num_tasks = file_counts_df.agg(F.sum("_files")).first()[0] or 1
        joined_df = df.join(
            F.broadcast(file_counts_df), F.col(name).eqNullSafe(F.col("_partition"))
        )
        task_id = (F.col("_first") + F.pmod(row_hash, "_files")).cast("int")
        return joined_df.repartitionById(num_tasks, task_id).drop(
            *file_counts_df.columns
        )

    def _merge_patches(self, version: dict[str, Any], schema: StructType) -> None:
        """Merge layers, starting from the oldest that is no larger than all newer layers combined.

        This limits write amplification: a row is rewritten only when its layer at least doubles.
        """
        layers = [version["folders"], *([name] for name in version["patches"])]
        sizes = [sum(map(self._folder.size, layer)) for layer in layers]
        candidates = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        start = next(candidates, len(layers) - 2)
        if start == 0:
            self.replace(self.read())
            return
        retained = version["patches"][: start - 1]
        to_merge = version["patches"][start - 1 :]
        patches = self._scan_patches(to_merge, schema)
        merged_df = _drop_superseded_rows(patches, patches, version["key"])
        retained += self._write(merged_df.withColumn("_patch", F.lit(start)))
        self._publish(version, schema, version["folders"], retained, version["key"])

    def _merge_tiers(
        self, folders: list[str], schema: StructType, tier: int = 0
    ) -> list[str]:
        kind = f"tier{tier}" if tier else "data"
        partitions = _group_by_partition(
            [name for name in folders if _parse_folder_kind(name) == kind]
        )
        to_merge = [
            name for group in partitions if len(group) >= MERGE_FACTOR for name in group
        ]
        if not to_merge:
            return folders
        merged = self._write(self._scan(to_merge, schema), f"tier{tier + 1}")
        retained = [name for name in folders if name not in to_merge]
        return self._merge_tiers(retained + merged, schema, tier + 1)

    def _extendable_by(self, df: DataFrame) -> dict[str, Any]:
        """Validate schema and partitioning and return the current version, creating it if needed."""
        if not self.exists():
            self.create(df.schema)
        version = self._versions.current()
        stored_schema = StructType.fromJson(version["schema"]).simpleString()
        if stored_schema != df.schema.simpleString():
            raise ValueError(
                f"{self.path} holds {stored_schema}, not {df.schema.simpleString()}"
            )
        if _get_partitioning(version) != self.partitioning:
            raise ValueError(
                f"{self.path} is partitioned differently; replace its rows first"
            )
        return version

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.sql(_empty_select_sql(schema))
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _scan_patches(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        patch_schema = (
            StructType([*schema]).add("_patch", "integer").add("_removed", "boolean")
        )
        return self._scan(folders, patch_schema)

    def _write(self, df: DataFrame, kind: str = "data") -> list[str]:
        if self.partitioning:
            # Rebalance to avoid small files while still splitting large partitions.
            name, expression = self.partitioning
            df = df.withColumn(name, F.expr(expression)).hint("rebalance", name)
        return self._save(df, kind)

    def _save(self, df: DataFrame, kind: str, max_rows_per_file: int = 0) -> list[str]:
        folder = self._folder.new_name(kind)
        writer = df.write.option("maxRecordsPerFile", max_rows_per_file)
        if self.partitioning is None:
            writer.parquet(f"{self.path}/{folder}")
            return [folder]
        writer.partitionBy(self.partitioning.name).parquet(f"{self.path}/{folder}")
        return [f"{folder}/{child}" for child in self._folder.names(folder)]

    def _publish(
        self,
        previous: dict[str, Any] | None,
        schema: StructType,
        folders: Sequence[str],
        patches: Sequence[str] = (),
        key: Sequence[str] = (),
        batch: BatchId | None = None,
    ) -> None:
        batches = dict(previous["batches"]) if previous else {}
        if batch:
            batches[batch.writer] = batch.number
        self._versions.publish(
            previous,
            schema=schema.jsonValue(),
            partitioning=self.partitioning,
            folders=folders,
            patches=patches,
            key=key,
            batches=batches,
        )
        self._refresh_view()

    def _refresh_view(self) -> None:
        """Point the table's catalog view, if it has one, at the current version."""
        if self._view is None:
            return
        version = self._versions.current()
        schema = StructType.fromJson(version["schema"])
        columns = ", ".join(f"`{name}`" for name in schema.names)
        key = ", ".join(f"`{name}`" for name in version["key"])
        root = self._folder.uri()
        relations = (parquet_relation(f"{root}/{name}") for name in version["folders"])
        selects = [f"SELECT {columns} FROM {relation}" for relation in relations]
        query = " UNION ALL ".join(selects) or _empty_select_sql(schema)
        for folder in version["patches"]:
            patch = parquet_relation(f"{root}/{folder}")
            query = f"""
                SELECT {columns} FROM ({query}) ANTI JOIN {patch} USING ({key})
                UNION ALL SELECT {columns} FROM {patch} WHERE NOT _removed"""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._view} AS {query}")


def _empty_select_sql(schema: StructType) -> str:
    null_columns = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return f"SELECT {null_columns} WHERE false"


class Warehouse:
    """A folder of tables. With a ``namespace``, each is also a view in that catalog database."""

    def __init__(
        self, spark: SparkSession, path: str, namespace: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.namespace = namespace
        if namespace is not None:
            if not namespace.isidentifier():
                raise ValueError(f"Not a valid namespace: {namespace!r}")
            location = Folder(spark, self.folder("_catalog")).uri()
            create_sql = f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION :path"
            spark.sql(create_sql, {"path": location})

    @classmethod
    def scratch(cls, spark: SparkSession, namespace: str | None = None) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_folder(spark), namespace)

    def folder(self, name: str) -> str:
        """Return the path of the named table, export, model or stream checkpoint."""
        return f"{self.path}/{name}"

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        view = self.namespace and f"`{self.namespace}`.`{name}`"
        return Table(self.spark, self.folder(name), partitioning, view)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()
