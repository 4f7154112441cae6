"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet cannot safely overwrite a table that is being read or update several tables
atomically. A job therefore writes each new version to its own folder, then adds a small manifest
under `_commits` that points to the current data. Readers use the latest manifest and never see
uncommitted data.
"""

from __future__ import annotations

import json
import posixpath
import threading
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.session import run_in_parallel
from rollbook.sources.catalog import register_external_table
from rollbook.sources.files import Folder
from rollbook.sources.remote import decode_file_url
from rollbook.sources.scratch import COMPACT_CODEC, write_with_metrics


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table: its data folders, schema and writer metadata (`notes`).

    If only some files in a folder belong to the version, `folders` lists those files instead.
    """

    folders: list[str]
    schema: dict[str, Any]
    notes: dict[str, Any] = field(default_factory=dict)


class Warehouse:
    """The tables under one root folder, as of the last commit this instance loaded or wrote.

    Only one job may write at a time. A commit fails if another writer has committed in between.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self._lock = threading.Lock()
        self._replaced_in: dict[str, int] = {}
        manifest = json.loads(self._root.read_last("_commits/*.json") or "{}")
        self._number: int = manifest.get("number", 0)
        self._tables = {
            name: TableVersion(**v) for name, v in manifest.get("tables", {}).items()
        }
        self._progress: dict[str, int] = manifest.get("progress", {})
        self._namespaces: dict[str, str] = manifest.get("namespaces", {})
        self._in_catalog: dict[str, tuple[str, TableVersion]] = {}

    @property
    def root(self) -> str:
        return self._root.path

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(self.version(name))

    def version(self, name: str) -> TableVersion:
        """Return the current version of a table."""
        if name not in self:
            raise KeyError(f"{self.root} has no table {name}")
        return self._tables[name]

    def notes(self, name: str) -> dict[str, Any]:
        """Return the metadata from a table's last write, or `{}` if the table does not exist."""
        return self._tables[name].notes if name in self else {}

    def progress(self, job: str) -> int | None:
        """Return the last committed step of a multi-commit job, if any."""
        return self._progress.get(job)

    def paths(self, version: TableVersion) -> list[str]:
        """Return the full paths of a version's folders, which any Parquet reader can open."""
        return [
            name if ":" in name else self._root.path_of(name)
            for name in version.folders
        ]

    def read(self, version: TableVersion) -> DataFrame:
        """Read a staged or committed version as a DataFrame."""
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*self.paths(version))

    def _name_of(self, url: str) -> str:
        return decode_file_url(url).removeprefix(f"{self.root}/")

    def split(
        self, version: TableVersion, file_urls: Collection[str]
    ) -> tuple[TableVersion, TableVersion]:
        """Split an unpartitioned version into the given files and the remaining data."""
        selected = set(map(self._name_of, file_urls))
        affected_folders = {posixpath.dirname(name) for name in selected} & set(
            version.folders
        )
        folder_files = (
            self.read(
                TableVersion(sorted(affected_folders), version.schema)
            ).inputFiles()
            if affected_folders
            else []
        )
        remaining = (
            {*version.folders, *map(self._name_of, folder_files)}
            - affected_folders
            - selected
        )
        return TableVersion(sorted(selected), version.schema), TableVersion(
            sorted(remaining), version.schema
        )

    def stage(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        metrics: Mapping[str, Column] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> TableVersion:
        """Write a version that stays invisible until committed; `metrics` are added to `notes`."""
        folder = self._root.new_folder(f"{name}/v-")
        observed_metrics = write_with_metrics(
            df, self._root.path_of(folder), partition_by, metrics, COMPACT_CODEC
        )
        return TableVersion(
            [folder], df.schema.jsonValue(), {**(notes or {}), **observed_metrics}
        )

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableVersion]:
        """Stage several tables in parallel."""
        write_tasks = [partial(self.stage, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_in_parallel(self.spark, *write_tasks)))

    def stage_existing(self, path: str, schema: StructType) -> TableVersion:
        """Create a version that references immutable external Parquet data.

        The data is copied only if it is partitioned, since its files then lack the partition columns.
        """
        source = Folder(self.spark, path)
        version = TableVersion([source.path], schema.jsonValue())
        return (
            self.stage("adopted", self.read(version))
            if source.names("*=*")
            else version
        )

    def discard(self, version: TableVersion) -> None:
        """Delete the data of a version that this instance staged and will not commit."""
        for folder in set(version.folders) - _referenced_folders(self._tables):
            self._root.remove_if_made_here(folder)

    def commit(
        self,
        replacements: Mapping[str, TableVersion] | None = None,
        *,
        append: Mapping[str, TableVersion] | None = None,
        progress: Mapping[str, int] | None = None,
        namespaces: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically replace some tables, append to others and record job progress.

        Once a table has a namespace, every later commit keeps its catalog entry up to date.
        """
        with self._lock:
            tables = {**self._tables, **(replacements or {})}
            for name, appended in (append or {}).items():
                existing_folders = tables[name].folders if name in tables else []
                tables[name] = TableVersion(
                    existing_folders + appended.folders, appended.schema, appended.notes
                )
            progress = {**self._progress, **(progress or {})}
            namespaces = {**self._namespaces, **(namespaces or {})}
            if (tables, progress, namespaces) != (
                self._tables,
                self._progress,
                self._namespaces,
            ):
                self._write_head(tables, progress, namespaces)
            self._update_catalog()

    def _write_head(
        self, tables: dict[str, TableVersion], progress: dict, namespaces: dict
    ) -> None:
        commit_number = self._number + 1
        versions = {name: asdict(version) for name, version in tables.items()}
        manifest = dict(
            number=commit_number,
            tables=versions,
            progress=progress,
            namespaces=namespaces,
        )
        self._root.write_new(
            f"_commits/{commit_number:012d}.json", json.dumps(manifest)
        )
        self._replaced_in |= dict.fromkeys(
            _referenced_folders(self._tables) - _referenced_folders(tables),
            commit_number,
        )
        self._number, self._tables = commit_number, tables
        self._progress, self._namespaces = progress, namespaces

    def _update_catalog(self) -> None:
        for name, namespace in self._namespaces.items():
            version = self._tables[name]
            if self._in_catalog.get(name) != (namespace, version):
                schema = StructType.fromJson(version.schema)
                register_external_table(
                    self.spark, namespace, name, schema, self.root, version.folders
                )
                self._in_catalog[name] = namespace, version

    def create_if_absent(self, schemas: Mapping[str, StructType]) -> None:
        """Create an empty table for each name that does not exist yet."""
        self.commit(
            {
                name: TableVersion(
                    [self._root.new_folder(f"{name}/v-")], schema.jsonValue()
                )
                for name, schema in schemas.items()
                if name not in self
            }
        )

    def write_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically overwrite several tables; the new data may be derived from the old."""
        self.commit(self.stage_all(tables))

    def discard_own_history(self, keep_commits: int = 4) -> None:
        """Delete versions that this instance wrote and replaced at least `keep_commits` commits ago.

        Called by jobs that commit often. The retention window lets readers of a recent commit finish.
        """
        with self._lock:
            referenced = _referenced_folders(self._tables)
            for folder, commit_number in list(self._replaced_in.items()):
                if (
                    commit_number + keep_commits <= self._number
                    and folder not in referenced
                ):
                    self._root.remove_if_made_here(folder)
                    del self._replaced_in[folder]

    def unused_folders(self) -> list[str]:
        """List the paths of replaced or uncommitted versions, for use by a retention policy."""
        unused = set(self._root.names("*/v-*")) - _referenced_folders(self._tables)
        return sorted(map(self._root.path_of, unused))


def _referenced_folders(tables: Mapping[str, TableVersion]) -> set[str]:
    """Return the folders in which at least one file is referenced by a table."""
    paths = (path for version in tables.values() for path in version.folders)
    return {
        posixpath.dirname(path) if path.endswith(".parquet") else path for path in paths
    }
