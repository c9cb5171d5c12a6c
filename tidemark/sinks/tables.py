"""File-backed tables with atomic, idempotent writes.

A write's *label*, such as a micro-batch ID, is its idempotency key. The label is part of the directory name,
so the rename that commits the rows also marks the write as complete.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, pmod
from pyspark.sql.types import StructType

from tidemark.distributed.staging import materialize_with_metrics
from tidemark.functions.frames import create_empty_df
from tidemark.sinks.folders import Draft, Folder

_SHARD_MANIFEST_FILE = "_shards.json"
_METADATA_FILE = "_note.json"


class StoredTable:
    """A directory of data files with an explicit schema."""

    def __init__(
        self, folder: Folder, schema: str, file_format: str = "parquet"
    ) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.file_format = file_format

    def _load(self, *folders: Folder) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return create_empty_df(spark, self.schema)
        reader = spark.read.format(self.file_format).schema(self.schema)
        return reader.load([folder.path for folder in folders]).to(self.schema)


class AppendTable(StoredTable):
    """An append-only table with one ``part=LABEL`` directory per write, usable by any reader of its file format."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        file_format: str = "parquet",
        *,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(folder, schema, file_format)
        self.partition_by = partition_by

    def append(self, df: DataFrame, label: str, note: Any = None) -> None:
        """Append ``df`` unless this label is already committed. Empty input commits nothing.

        ``note`` is optional JSON metadata that is committed atomically with the rows.
        """
        part_dir = self.folder / f"part={label}"
        if part_dir.exists():
            return
        df = df.to(self.schema)
        if self.partition_by:
            # Rebalance so each task writes to few partition directories and Spark splits skewed partitions.
            df = df.hint("rebalance", *map(col, self.partition_by))
        with self.folder.drafting() as staging_dir:
            observation = Observation()
            writer = df.observe(observation, count("*").alias("rows")).write.format(
                self.file_format
            )
            writer.partitionBy(*self.partition_by).mode("append").save(staging_dir.path)
            if note is not None:
                staging_dir.write_json(_METADATA_FILE, note)
            if observation.get["rows"]:
                staging_dir.move_to(part_dir)
            else:
                staging_dir.remove()

    def labels(self) -> list[str]:
        return [name.removeprefix("part=") for name in self.folder.names()]

    def note(self, label: str) -> Any:
        return (self.folder / f"part={label}").read_json(_METADATA_FILE)

    def next_label(self) -> str:
        """Generate a sequential label for writers that have none and deduplicate against the stored rows."""
        return f"load-{len(self.labels()):010d}"

    def read(self, *labels: str) -> DataFrame:
        """Read the rows written under ``labels``, or the whole table if none are given."""
        folders = [self.folder / f"part={label}" for label in labels] or [self.folder]
        return self._load(*(folder for folder in folders if folder.exists()))


def text_lines_table(folder: Folder) -> AppendTable:
    """Return a table backed by plain text files, with a single ``line`` column."""
    return AppendTable(folder, "line string", "text")


class SnapshotTable(StoredTable):
    """A table that is fully replaced on each write. Earlier versions are retained for active readers."""

    def replace(self, df: DataFrame) -> None:
        latest_version = max(
            (int(name.partition("=")[2]) for name in self.folder.names()), default=0
        )
        with self.folder.publishing(
            f"version={latest_version + 1:010d}"
        ) as staging_dir:
            df.to(self.schema).write.format(self.file_format).mode("append").save(
                staging_dir.path
            )

    def read(self) -> DataFrame:
        return self._load(*(self.folder / name for name in self.folder.names()[-1:]))


class MergeTable(StoredTable):
    """A table with one row per key. Upserts combine new and stored rows using the aggregates in ``rule``.

    Rows are partitioned into ``shards`` directories by the integer expression ``shard_by``. A merge rewrites
    only the affected shards, as ``NUMBER-LABEL/shard=N``, along with a manifest that maps each shard to its
    latest commit. Shard versions written by this process are deleted once two newer versions exist.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        *,
        rule: Mapping[str, Column],
        shard_by: Column,
        shards: int = 256,
    ) -> None:
        super().__init__(folder, schema)
        self._keys = [name for name in self.schema.names if name not in rule]
        self._rule = [aggregate.alias(name) for name, aggregate in rule.items()]
        self._shard = pmod(shard_by, shards).alias("shard")
        self._labels: dict[str, None] = {}
        self._newest: dict[str, str] = {}
        self._own_copies: dict[str, list[Draft]] = {}
        self.refresh()

    def refresh(self) -> None:
        """Reload the labels and shard manifest to pick up merges committed by another process."""
        if commit_names := self.folder.names():
            self._labels = dict.fromkeys(
                name.partition("-")[2] for name in commit_names
            )
            self._newest = (self.folder / commit_names[-1]).read_json(
                _SHARD_MANIFEST_FILE
            )

    def labels(self) -> list[str]:
        """Return the labels of committed merges, oldest first."""
        return list(self._labels)

    def read(self) -> DataFrame:
        return self._read_shards(self._newest)

    def merge(self, changes_df: DataFrame, label: str) -> None:
        """Upsert ``changes_df`` unless this label is already committed."""
        if label in self._labels:
            return
        df = changes_df.to(self.schema)
        if self._newest:
            df, _, affected_shards = materialize_with_metrics(
                df, collect_set(self._shard)
            )
            df = df.unionByName(
                self._read_shards(
                    {f"shard={n}" for n in affected_shards} & self._newest.keys()
                )
            )
        merged_df = (
            df.groupBy(*self._keys)
            .agg(*self._rule)
            .select(*self.schema.names, self._shard)
        )

        commit_name = f"{len(self._labels):010d}-{label}"
        with self.folder.publishing(commit_name) as commit_dir:
            merged_df.write.partitionBy("shard").mode("append").parquet(commit_dir.path)
            written_shards = commit_dir.names()
            manifest = self._newest | dict.fromkeys(written_shards, commit_name)
            commit_dir.write_json(_SHARD_MANIFEST_FILE, manifest)
        self._newest, self._labels[label] = manifest, None
        for shard in written_shards:
            versions = self._own_copies.setdefault(shard, [])
            versions.append(commit_dir / shard)
            if len(versions) > 2:
                versions.pop(0).remove()

    def _read_shards(self, shards: Iterable[str]) -> DataFrame:
        return self._load(
            *(self.folder / self._newest[shard] / shard for shard in shards)
        )
