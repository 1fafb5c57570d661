"""Idempotent appends and upserts on plain Parquet, for clusters without a transactional format.

Each write goes to a new folder and is committed once Spark adds the `_SUCCESS` marker, so an
interrupted write leaves the table unchanged. Rewriting the latest version is a no-op, so a stream
can use its batch id as the version and retry safely. This module never deletes table files and
does not support concurrent writers.

A write adds a layer to each affected partition and compacts those with too many layers. Other
partitions are neither read nor written, so the cost scales with the size of the change.
"""

import uuid
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide.storage import glob, scratch

TOMBSTONE_COLUMN = "_deleted"
UNPARTITIONED = "'all'"


class _Layer(NamedTuple):
    partition: str
    is_merged: bool
    path: str


class _VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str = UNPARTITIONED,
        max_layers: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, _version BIGINT, {TOMBSTONE_COLUMN} BOOLEAN"
        self._partition_by = partition_by
        self._partition = F.expr(f"coalesce(string({partition_by}), 'null')")
        self._max_layers = max_layers
        # Committed writes are immutable, so their folder listings can be cached.
        self._finished: dict[str, list[_Layer]] = {}

    def read(
        self, before: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to `partitions` and to versions less than `before`."""
        return self._overlay(*self._load(before, partitions)).select(self._schema.names)

    def partitions(self) -> set[str]:
        """Return the partitions that have committed writes."""
        return set(self._layers())

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        return {name for (name,) in df.select(self._partition).distinct().collect()}

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return self._last_version() < 0

    def has_version(self, version: int) -> bool:
        """Return whether `version` is the latest commit. Raise `ValueError` if it is older."""
        latest = self._last_version()
        if version < latest:
            raise ValueError(
                f"{self._path} is at version {latest}, past version {version}"
            )
        return version == latest

    def superseded_folders(self) -> list[str]:
        """List the folders no longer needed by new readers or by a retry of the latest version."""
        latest = self._last_version()
        active = {
            path.rsplit("/", 2)[0]
            for paths in self._layers(latest).values()
            for path in paths
        }
        candidates = [
            folder for folder in self._attempts() if _parse_version(folder) < latest
        ]
        return sorted(set(candidates) - active, reverse=True)

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame | None) -> DataFrame:
        return base_df if changes_df is None else base_df.unionByName(changes_df)

    def _commit(self, df: DataFrame, version: int) -> None:
        if self.has_version(version):
            return
        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema),
            F.lit(version).cast("long").alias("_version"),
            (
                F.col(TOMBSTONE_COLUMN)
                if TOMBSTONE_COLUMN in df.columns
                else F.lit(False)
            ).alias(TOMBSTONE_COLUMN),
        )
        to_compact = {
            name
            for name, paths in self._layers().items()
            if len(paths) >= self._max_layers
        }
        with scratch(self._spark) as materialize:
            if to_compact:
                df = materialize(df)
                to_compact &= self.partitions_of(df)
            should_compact = self._partition.isin(sorted(to_compact))
            if to_compact:
                base_df, changes_df = self._load(None, to_compact)
                changes_df = df.filter(should_compact).unionByName(
                    changes_df or base_df.limit(0)
                )
                # Keep tombstones so a partition still gets a layer when all its rows are deleted.
                passthrough_df = df.filter(~should_compact | F.col(TOMBSTONE_COLUMN))
                df = self._overlay(base_df, changes_df).unionByName(passthrough_df)
            df = df.withColumns(
                {"_merged": should_compact, "_partition": self._partition}
            )
            if self._partition_by != UNPARTITIONED:
                df = df.hint("rebalance", "_partition")
            folder = f"{self._path}/{version:010d}-{uuid.uuid4().hex[:8]}"
            df.write.parquet(folder, partitionBy=["_merged", "_partition"])

    def _load(
        self, before: int | None, partitions: Collection[str] | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Read the partitions' base layers and their delta layers (None if there are no deltas)."""
        layers = self._layers(before)
        selected = [
            layers[name] for name in layers if partitions is None or name in partitions
        ]
        delta_paths = [path for paths in selected for path in paths[1:]]
        read = self._spark.read.schema(self._stored_schema).parquet
        return read(*(paths[0] for paths in selected)), (
            read(*delta_paths) if delta_paths else None
        )

    def _layers(self, before: int | None = None) -> dict[str, list[str]]:
        """Map each partition to the paths of its active layers, oldest first."""
        layers: dict[str, list[str]] = {}
        for version, commit_layers in self._commits().items():
            for layer in commit_layers if before is None or version < before else ():
                previous_paths = (
                    [] if layer.is_merged else layers.get(layer.partition, [])
                )
                layers[layer.partition] = [*previous_paths, layer.path]
        return layers

    def _last_version(self) -> int:
        return max(self._commits(), default=-1)

    def _commits(self) -> dict[int, list[_Layer]]:
        """Map each committed version to its layers, using only one attempt if several succeeded."""
        attempts = self._attempts()
        for folder in attempts - self._finished.keys():
            if glob(self._spark, f"{folder}/_SUCCESS"):
                self._finished[folder] = [
                    _Layer(path.rpartition("=")[2], "/_merged=true/" in path, path)
                    for path in glob(self._spark, f"{folder}/_merged=*/_partition=*")
                ]
        committed = sorted(attempts & self._finished.keys())
        return {_parse_version(folder): self._finished[folder] for folder in committed}

    def _attempts(self) -> set[str]:
        return set(glob(self._spark, f"{self._path}/[0-9]*-*"))


class AppendOnlyTable(_VersionedTable):
    """An append-only versioned table stored at `path`.

    `partition_by` is a SQL expression that evaluates to dates or integers of bounded cardinality.
    """

    def append(self, df: DataFrame, version: int) -> None:
        """Append the rows, unless this version is already committed."""
        self._commit(df, version)


class KeyedTable(_VersionedTable):
    """A versioned table stored at `path` that is unique on `keys`. Null keys compare as equal.

    `partition_by` works as in `AppendOnlyTable` and must map equal keys to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: str = UNPARTITIONED,
        max_layers: int = 16,
    ):
        super().__init__(spark, path, schema, partition_by, max_layers)
        self._keys = list(keys)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert rows by key. Rows whose optional `_deleted` column is true are deleted."""
        self._commit(df, self._last_version() + 1 if version is None else version)

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame | None) -> DataFrame:
        """Apply changes to the base. An anti join avoids shuffling it when changes are small."""
        if changes_df is not None:
            keys_df = changes_df.select(F.struct(*self._keys).alias("_key"))
            unchanged_df = base_df.join(
                keys_df, F.struct(*self._keys) == F.col("_key"), "left_anti"
            )
            max_version = F.max("_version").over(Window.partitionBy(*self._keys))
            latest_df = (
                changes_df.withColumn("_last", max_version)
                .filter("_version = _last")
                .drop("_last")
            )
            base_df = unchanged_df.unionByName(latest_df)
        return base_df.filter(~F.col(TOMBSTONE_COLUMN))


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("/")[2].partition("-")[0])
