"""Parquet tables with atomic updates.

Overwriting Parquet in place deletes the old rows before the new ones are fully written. Instead,
each write goes to a new ``commit-...`` folder, and a small journal entry then lists the folders
that make up the table. If a job fails before that commit, the previous version remains readable.

A long-running job deletes its own superseded folders after a retention period. Folders from other
runs are never deleted; ``unused_folders`` lists them.
"""

import time
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod
from pyspark.sql.types import StructType

from meterline.errors import InputError
from meterline.functions.values import quoted
from meterline.session import get_superseded_retention_seconds
from meterline.sources import files
from meterline.sources.frames import create_small_df
from meterline.sources.partitioned import write_partitioned

# Not a valid partition name, so a plain Parquet read fails instead of including superseded commits.
_COMMIT_PREFIX = "commit-"

# Tiered compaction: this many same-tier folders in a partition merge into one in the next tier.
_MAX_FOLDERS = 16

# Most updates touch one or two partitions, so without salting only one or two tasks would write.
_WRITERS_PER_PARTITION = 8
_HASHED_COLUMNS = 3


class StoredTable:
    """A Parquet table with atomic overwrite, partition overwrite and append.

    Partitions are identified by the string value of the first ``partition_by`` column, which must
    be non-null and low-cardinality, such as a date. ``properties`` are saved with each commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition_by = tuple(partition_by)
        self._journal = files.Journal(spark, f"{path}/_journal")
        entry = self._journal.latest() or {}
        self._schema: dict[str, Any] | None = entry.get("schema")
        self._folders: dict[str, list[str]] = entry.get("folders", {})
        self._merges: dict[str, int] = entry.get("merges", {})
        self.properties: dict[str, Any] = entry.get("properties", {})
        self._own_in_use: set[str] = set()
        self._own_superseded_at: dict[str, float] = {}

    @property
    def exists(self) -> bool:
        """Whether the table has a committed write."""
        return self._schema is not None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        if self._schema is None:
            raise InputError(f"No completed table at {self.path}")
        selected = [
            name for name in self._folders if partitions is None or name in partitions
        ]
        return self._read_folders(
            [folder for name in selected for folder in self._folders[name]]
        )

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Return the row count for each partition value in ``df``."""
        column = col(self._partition_by[0])
        return dict(
            df.groupBy(column).count().select(column.cast("string"), "count").collect()
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by partition to avoid small files, salting to split large partitions.

        Use this on shuffle output, where every task holds rows from every table partition.
        """
        hash_columns = map(
            quoted, df.drop(*self._partition_by).columns[:_HASHED_COLUMNS]
        )
        salt = pmod(F.hash(*hash_columns), _WRITERS_PER_PARTITION)
        salted_df = df.withColumn("_writer", salt)
        return salted_df.hint("rebalance", *self._partition_by, "_writer").drop(
            "_writer"
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._publish(self._write(df), df.schema)

    def replace_partitions(self, df: DataFrame, emptied: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``df``.

        Partitions listed in ``emptied`` are cleared even if ``df`` has no rows for them.
        """
        self._publish(self._folders_without(emptied) | self._write(df), df.schema)

    def append(
        self,
        df: DataFrame,
        emptied: Collection[str] = (),
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``df`` and drop the partitions in ``emptied`` in a single commit.

        New rows are periodically compacted with earlier appends of similar age, applying
        ``compact`` if given. Each row is thus rewritten once per 16x growth in the append count.
        """
        retained = self._folders_without(emptied)
        full_tiers = {
            name: self._due_for_merging(paths) for name, paths in retained.items()
        }
        to_compact = {
            folder for tiers in full_tiers.values() for tier in tiers for folder in tier
        }
        if to_compact:
            df = df.unionByName(self._read_folders(sorted(to_compact)))
            df = compact(df) if compact else df
        folders = {
            name: [folder for folder in paths if folder not in to_compact]
            for name, paths in retained.items()
        }
        for partition, new_folders in self._write(df).items():
            folders[partition] = folders.get(partition, []) + new_folders
            self._merges |= dict.fromkeys(
                new_folders, len(full_tiers.get(partition, ()))
            )
        self._publish(folders, df.schema)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted writes, for a retention job to delete."""
        active_commits = self._commits_in_use()
        return [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if name.startswith(_COMMIT_PREFIX) and name not in active_commits
        ]

    def _due_for_merging(self, folders: Sequence[str]) -> list[list[str]]:
        """Return the folders to compact by tier, from tier 0 until a tier is not full."""
        tiers: list[list[str]] = []
        while True:
            tier = [
                folder
                for folder in folders
                if self._merges.get(folder, 0) == len(tiers)
            ]
            if len(tier) < _MAX_FOLDERS:
                return tiers
            tiers.append(tier)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._schema)
        if not folders:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        )
        df = reader.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )
        return df.selectExpr(*map(quoted, schema.names))

    def _commits_in_use(self) -> set[str]:
        return {
            folder.split("/")[0]
            for folders in self._folders.values()
            for folder in folders
        }

    def _folders_without(self, partitions: Collection[str]) -> dict[str, list[str]]:
        return {
            name: folders
            for name, folders in self._folders.items()
            if name not in partitions
        }

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        """Write ``df`` to a new commit folder and return the relative paths by partition."""
        commit = f"{_COMMIT_PREFIX}{uuid.uuid4()}"
        if self._partition_by:
            write_partitioned(df, f"{self.path}/{commit}", self._partition_by)
        else:
            df.write.parquet(f"{self.path}/{commit}")
        self._own_in_use.add(commit)
        if not self._partition_by:
            return {"": [commit]}
        prefix = f"{self._partition_by[0]}="
        return {
            unquote(name.removeprefix(prefix)): [f"{commit}/{name}"]
            for name in files.list_names(self.spark, f"{self.path}/{commit}")
            if name.startswith(prefix)
        }

    def _publish(self, folders: dict[str, list[str]], schema: StructType) -> None:
        in_use = {folder for paths in folders.values() for folder in paths}
        merge_counts = {
            folder: count for folder, count in self._merges.items() if folder in in_use
        }
        entry = {
            "folders": folders,
            "merges": merge_counts,
            "schema": schema.jsonValue(),
        }
        self._journal.append(entry | {"properties": self.properties})
        self._folders, self._merges, self._schema = (
            folders,
            merge_counts,
            entry["schema"],
        )
        self._remove_own_superseded()

    def _remove_own_superseded(self) -> None:
        """Delete this instance's superseded commits after a retention period for active readers."""
        now = time.monotonic()
        superseded = self._own_in_use - self._commits_in_use()
        self._own_in_use -= superseded
        self._own_superseded_at |= dict.fromkeys(superseded, now)
        cutoff = now - get_superseded_retention_seconds(self.spark)
        for commit in [
            name for name, ts in self._own_superseded_at.items() if ts <= cutoff
        ]:
            files.remove_temp_folder(self.spark, f"{self.path}/{commit}")
            del self._own_superseded_at[commit]


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the stored table at ``path``."""
    return StoredTable(spark, path).read()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored table at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
