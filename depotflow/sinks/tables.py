"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failed job loses the table, and a merge cannot
read the table it replaces. Instead, each write goes to a new folder and then commits a manifest
listing the active folders. Data is never deleted; a retention job can find unreferenced folders
with `Manifest.superseded_folders`. Each table supports only one writer at a time.
"""

import itertools
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from depotflow import folders
from depotflow.session import new_scratch_path

PARTS_PER_MERGE = 8
_MERGED_PREFIX = "merged-"


class Manifest:
    """Versioned state of an output: a `parts` mapping of names to folders, plus other metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        manifest_files = folders.list_names(spark, f"{path}/_manifests")
        self.version = (
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )
        self.state: dict[str, Any] = {"parts": {}}
        if manifest_files:
            self.state = json.loads(folders.read_text(spark, self._file(self.version)))

    def new_folder(self) -> str:
        """Return a unique folder name for the next version's data."""
        return f"{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, **state: Any) -> None:
        """Commit `state` as the next version. Fails if another writer has already committed it."""
        state_json = json.dumps(state, ensure_ascii=False, indent=1)
        folders.write_text_atomically(
            self._spark, self._file(self.version + 1), state_json
        )
        self.version, self.state = self.version + 1, state

    def superseded_folders(self) -> list[str]:
        """Return unreferenced data folders left by earlier versions and failed writes."""
        active_folders = {
            folder.partition("/")[0] for folder in self.state["parts"].values()
        }
        folder_names = folders.list_names(self._spark, self._path)
        next_version_prefix = f"{self.version + 1:08d}"
        older_folders = [name for name in folder_names if name < next_version_prefix]
        return [
            f"{self._path}/{name}"
            for name in older_folders
            if name not in active_folders
        ]

    def _file(self, version: int) -> str:
        return f"{self._path}/_manifests/{version:08d}.json"


class StoredTable:
    """A Parquet table made of named parts tracked in a manifest.

    Extra keyword arguments to a write are committed as `progress` atomically with the data, so a
    job that records its position there can be safely restarted at any point.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.manifest = Manifest(spark, path)

    @property
    def exists(self) -> bool:
        """Whether any version has been committed, even an empty one."""
        return self.manifest.version > 0

    @property
    def parts(self) -> list[str]:
        """The names of the parts, oldest first."""
        return list(self.manifest.state["parts"])

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata committed by previous writes."""
        return self.manifest.state.get("progress", {})

    @property
    def last_batch(self) -> int:
        """The ID of the last appended batch, or -1 if there is none."""
        return self.progress.get("batch_id", -1)

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `parts`. Missing parts are ignored."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        part_folders = self.manifest.state["parts"]
        selected_parts = (
            part_folders
            if parts is None
            else [name for name in parts if name in part_folders]
        )
        reader = self.spark.read.schema(
            StructType.fromJson(self.manifest.state["schema"])
        )
        return reader.parquet(
            *[f"{self.path}/{part_folders[name]}" for name in selected_parts]
        )

    def replace(self, df: DataFrame, **progress: Any) -> DataFrame:
        """Overwrite the table with `df` and return the data read back from storage."""
        self._commit(df, {"all": self._write(df)}, progress)
        return self.read()

    def put(self, part: str, df: DataFrame, **progress: Any) -> None:
        """Add or overwrite one part. Idempotent: retrying does not duplicate rows."""
        self._commit(
            df, self.manifest.state["parts"] | {part: self._write(df)}, progress
        )

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df.hint("rebalance"),
    ) -> None:
        """Append a batch, using the next batch ID by default. The last batch can be replayed.

        Uses tiered compaction: once `PARTS_PER_MERGE` earlier parts are at the same level, they are
        compacted into one with `merge`. The part count and write amplification therefore grow only
        logarithmically with the number of batches.
        """
        batch_id = self.last_batch + 1 if batch_id is None else batch_id
        if batch_id > self.last_batch:
            self._merge_parts(merge)
        self.put(f"batch-{batch_id}", df, batch_id=batch_id)

    def read_last_batch(self) -> DataFrame:
        """Read the most recently appended batch."""
        return self.read([f"batch-{self.last_batch}"])

    def put_partitioned(self, part: Column, df: DataFrame, **progress: Any) -> None:
        """Add or overwrite one part for each value of `part`, a date or numeric expression."""
        folder = self.manifest.new_folder()
        partitioned_df = df.withColumn("part", part).hint("rebalance", "part")
        partitioned_df.write.parquet(f"{self.path}/{folder}", partitionBy="part")
        partition_dirs = folders.list_names(self.spark, f"{self.path}/{folder}")
        new_parts = {
            name.removeprefix("part="): f"{folder}/{name}" for name in partition_dirs
        }
        self._commit(df, self.manifest.state["parts"] | new_parts, progress)

    def _merge_parts(self, merge: Callable[[DataFrame], DataFrame]) -> None:
        for level in itertools.count():
            level_parts = [
                name for name in self.parts if name.count(_MERGED_PREFIX) == level
            ]
            if len(level_parts) < PARTS_PER_MERGE:
                return
            merged_df, part_folders = (
                merge(self.read(level_parts)),
                self.manifest.state["parts"],
            )
            other_parts = {
                name: folder
                for name, folder in part_folders.items()
                if name not in level_parts
            }
            self._commit(
                merged_df,
                other_parts
                | {_MERGED_PREFIX + level_parts[-1]: self._write(merged_df)},
                {},
            )

    def _write(self, df: DataFrame) -> str:
        folder = self.manifest.new_folder()
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def _commit(
        self, df: DataFrame, parts: dict[str, str], progress: dict[str, Any]
    ) -> None:
        schema = df.schema.jsonValue()
        self.manifest.commit(
            parts=parts, progress=self.progress | progress, schema=schema
        )


class Store:
    """An output folder whose tables are opened by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Store":
        """Create an empty scratch store in the shared directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    @classmethod
    @contextmanager
    def publishing(cls, spark: SparkSession, folder: str) -> Iterator["Store"]:
        """Yield a new store under `folder` that replaces the previous one only on success."""
        manifest = Manifest(spark, folder)
        version_folder = manifest.new_folder()
        yield cls(spark, f"{folder}/{version_folder}")
        manifest.commit(parts={"all": version_folder})

    @classmethod
    def published(cls, spark: SparkSession, folder: str) -> "Store":
        """Open the most recently published store under `folder`."""
        manifest = Manifest(spark, folder)
        if not manifest.version:
            raise FileNotFoundError(f"nothing has been published at {folder}")
        return cls(spark, f"{folder}/{manifest.state['parts']['all']}")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> StoredTable:
        """Return the named table, which may not exist yet."""
        return StoredTable(self.spark, self.path(name))

    def quarantine(self, name: str) -> StoredTable:
        """Return the quarantine table for the named dataset's rejected rows."""
        return self.table(f"quarantine/{name}")
