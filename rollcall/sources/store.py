"""A versioned table store with atomic multi-table commits.

Spark writes each table to a new directory. A numbered manifest then lists the directories that make
up every table, and readers use the latest manifest. A job that fails before writing its manifest
makes no visible change, and a reader that started earlier keeps reading its own snapshot.

    <root>/_versions/0000000007.json
    <root>/<table>/<write_id>/part-*.parquet
    <root>/<table>/<write_id>/month=2025-03-01/part-*.parquet

Directories from earlier runs are never deleted here; `TableStore.unused_folders` lists the ones
that a retention job can delete.
"""

import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rollcall.operators.joins import bloom_prefilter
from rollcall.operators.ranking import latest_per_key
from rollcall.schemas import Star
from rollcall.session import map_in_parallel
from rollcall.sources.catalog import refresh_catalog_entries
from rollcall.sources.files import FORMAT_OPTIONS, Folder, resolve_hadoop_path
from rollcall.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_MONTH = "month"
_MONTH_FOLDER = re.compile(f"{_MONTH}=.+")
_WRITE_FOLDER = re.compile("[0-9a-f]{32}")
_MOST_FOLDERS_PER_MONTH = 16
_REVISION = "revision"
_MOST_REVISIONS = 16


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job has published to the same store since this draft was started."""


class Snapshot:
    """The tables at one version. `marks` are counters that jobs use to detect replayed input."""

    def __init__(self, store: "TableStore", version: int, manifest: dict):
        self.store = store
        self.version = version
        self.tables: dict[str, dict] = manifest.get("tables", {})
        self.marks: dict[str, int] = manifest.get("marks", {})
        self.catalog: str | None = store.catalog or manifest.get("catalog")

    def read(self, name: str, months: Collection[date] | None = None) -> DataFrame:
        """Read a whole table, or only the given months of a month-partitioned table."""
        metadata = self.tables[name]
        folders = metadata["folders"]
        if "key" in metadata and len(folders) > 1:
            return latest_per_key(
                self._revisions(name), metadata["key"], _REVISION
            ).drop(_REVISION)
        if months is not None:
            requested_months = {month.isoformat() for month in months}
            folders = [
                folder for folder, month in folders.items() if month in requested_months
            ]
        return self._load(
            folders, StructType.fromJson(metadata["schema"]), metadata["format"]
        )

    def read_matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read the latest rows of a merge-on-read table that match `keys_df`.

        `keys_df` must contain only key columns. A Bloom filter drops non-matching rows during the
        scan to avoid shuffling them.
        """
        candidates_df = bloom_prefilter(self._revisions(name), keys_df, keys_df.columns)
        latest_df = latest_per_key(
            candidates_df, self.tables[name]["key"], _REVISION
        ).drop(_REVISION)
        return latest_df.join(keys_df, keys_df.columns, "left_semi")

    def deliveries(self, name: str) -> dict[str, int]:
        """Return the version in which each delivery was loaded. Replacing the table resets this."""
        return self.tables[name].setdefault("deliveries", {})

    def folders(self) -> set[str]:
        """Return the data directories of all tables, relative to the root."""
        return {
            folder
            for metadata in self.tables.values()
            for folder in metadata["folders"]
        }

    def months(self, name: str) -> set[date]:
        """Return the start date of each of the table's month partitions."""
        months = self.tables[name]["folders"].values()
        return {date.fromisoformat(month) for month in months if month}

    def paths(self, name: str) -> list[str]:
        """Return the table's directory paths, for external tools that read the files directly."""
        return [
            f"{self.store.root}/{folder}" for folder in self.tables[name]["folders"]
        ]

    def star(self) -> Star:
        return Star(lambda table: self.read(table.name))

    def _revisions(self, name: str) -> DataFrame:
        metadata = self.tables[name]
        schema = StructType.fromJson(metadata["schema"]).add(_REVISION, "integer")
        return self._load(metadata["folders"], schema, metadata["format"])

    def _load(
        self, folders: Collection[str], schema: StructType, file_format: str
    ) -> DataFrame:
        spark = self.store.spark
        if not folders:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return spark.range(1).select(*null_cols).limit(0)
        reader = spark.read.format(file_format).options(**FORMAT_OPTIONS[file_format])
        return reader.schema(schema).load(
            [f"{self.store.root}/{folder}" for folder in folders]
        )


class Draft(Snapshot):
    """The uncommitted next version. Its writes are visible only to itself until it is published.

    Single-table write methods return the written rows, read back from storage. Those may have more
    columns than an existing table; extra columns stay in the files but not in the table schema.
    """

    def create(
        self, name: str, schema: StructType | str, file_format: str = "parquet"
    ) -> None:
        """Create an empty table if it doesn't exist."""
        if name not in self.tables:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self.tables[name] = {
                "schema": schema.jsonValue(),
                "format": file_format,
                "folders": {},
            }

    def create_revised(
        self, name: str, schema: StructType | str, key_cols: list[str]
    ) -> None:
        """Create a merge-on-read table for upserts via `revise`, if it doesn't exist."""
        self.create(name, schema)
        self.tables[name]["key"] = key_cols

    def revise(self, name: str, df: DataFrame) -> DataFrame:
        """Upsert rows by key by appending a revision. Call at most once per table and version.

        The whole table is compacted only when it reaches `_MOST_REVISIONS` revisions.
        """
        metadata = self.tables[name]
        if len(metadata["folders"]) >= _MOST_REVISIONS:
            compacted_df = self.read(name).withColumn(_REVISION, lit(0))
            metadata["folders"] = self._write(
                name, compacted_df, None, metadata["format"]
            )
        return self.append(name, df.withColumn(_REVISION, lit(self.version))).drop(
            _REVISION
        )

    def drop(self, name: str) -> None:
        self.tables.pop(name, None)

    def append(
        self, name: str, df: DataFrame, month: Column | None = None
    ) -> DataFrame:
        """Append rows as new files, optionally partitioned by `month`, a non-null date."""
        self.create(name, df.schema)
        metadata = self.tables[name]
        folders = self._write(name, df, month, metadata["format"])
        metadata["folders"].update(folders)
        return self._load(folders, df.schema, metadata["format"])

    def replace(
        self,
        name: str,
        df: DataFrame,
        month: Column | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the table's data and schema with `df`."""
        self.drop(name)
        self.create(name, df.schema, file_format)
        return self.append(name, df, month)

    def replace_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Overwrite several tables in parallel."""
        map_in_parallel(
            self.store.spark,
            lambda name: self.replace(name, tables[name], file_format=file_format),
            list(tables),
        )

    def replace_months(self, name: str, df: DataFrame, month: Column) -> DataFrame:
        """Overwrite only the month partitions present in `df` (dynamic partition overwrite)."""
        self.create(name, df.schema)
        metadata = self.tables[name]
        folders = self._write(name, df, month, metadata["format"])
        replaced_months = set(folders.values())
        retained_folders = {
            folder: m
            for folder, m in metadata["folders"].items()
            if m not in replaced_months
        }
        metadata["folders"] = retained_folders | folders
        return self._load(folders, df.schema, metadata["format"])

    def compact(self, name: str, month: Column) -> None:
        """Compact month partitions fragmented by many small appends, to keep reads fast."""
        folder_counts = Counter(self.tables[name]["folders"].values())
        fragmented_months = [
            m
            for m in self.months(name)
            if folder_counts[str(m)] > _MOST_FOLDERS_PER_MONTH
        ]
        if fragmented_months:
            self.replace_months(name, self.read(name, fragmented_months), month)

    def save(self, run_id: str) -> None:
        """Checkpoint the draft for `TableStore.resume` without making it visible to readers."""
        self.store.versions.create_text(
            _saved_draft_file_name(self.version, run_id), self._listing()
        )

    def publish(self) -> Snapshot:
        """Commit all of this draft's writes atomically."""
        manifest_json = self._listing()
        previous_snapshot = self.store.version(self.version - 1)
        try:
            self.store.versions.create_text(
                _version_file_name(self.version), manifest_json
            )
        except FileExistsError as exc:
            raise ConcurrentUpdateError(
                f"{self.store.root} changed while this job ran"
            ) from exc
        log.info("Published version %d of %s", self.version, self.store.root)
        snapshot = Snapshot(self.store, self.version, json.loads(manifest_json))
        refresh_catalog_entries(
            snapshot, dropped=previous_snapshot.tables.keys() - self.tables.keys()
        )
        self.store.retire(previous_snapshot.folders() - self.folders())
        return snapshot

    def _listing(self) -> str:
        return json.dumps(
            {"tables": self.tables, "marks": self.marks, "catalog": self.catalog}
        )

    def _write(
        self, name: str, df: DataFrame, month: Column | None, file_format: str
    ) -> dict[str, str | None]:
        """Write to a new directory; return each data directory mapped to its month, or to None."""
        folder = f"{name}/{uuid.uuid4().hex}"
        path = f"{self.store.root}/{folder}"
        if month is not None:
            # Rebalance so each month uses as few tasks, and therefore files, as its size allows.
            df = df.withColumn(_MONTH, month).hint("rebalance", _MONTH)
        writer = df.write.format(file_format).options(**FORMAT_OPTIONS[file_format])
        if month is None:
            writer.save(path)
            new_folders = {folder: None}
        else:
            writer.partitionBy(_MONTH).save(path)
            partitions = self.store.subfolders(folder, _MONTH_FOLDER)
            new_folders = {
                partition: partition.rpartition("=")[2] for partition in partitions
            }
        self.store.written.update(new_folders)
        return new_folders


class TableStore:
    """A directory of tables that are committed together. `root` defaults to a new scratch path.

    `catalog` is the database in which every table is registered. It is saved in the manifest, so
    each later version updates the catalog entries, whichever job publishes it. With `prune`, a
    directory written by this instance is deleted once superseded, even if it is still being read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        catalog: str | None = None,
        prune: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "output")
        self.versions = Folder(spark, f"{self.root}/_versions")
        self.catalog = catalog
        self.written: set[str] = set()
        self._prune = prune

    def version(self, number: int) -> Snapshot:
        """Return the snapshot of a published version. Version 0 has no tables."""
        manifest = (
            json.loads(self.versions.read_text(_version_file_name(number)))
            if number
            else {}
        )
        return Snapshot(self, number, manifest)

    def current(self) -> Snapshot:
        return self.version(self._latest_version())

    def draft(self) -> Draft:
        """Start a draft of the next version from the current snapshot."""
        base = self.current()
        manifest = {"tables": base.tables, "marks": base.marks, "catalog": base.catalog}
        return Draft(self, base.version + 1, manifest)

    def resume(self, run_id: str) -> Draft | None:
        """Return an interrupted run's saved draft, unless a version has been published since."""
        version = self._latest_version() + 1
        file_name = _saved_draft_file_name(version, run_id)
        if not self.versions.exists(file_name):
            return None
        return Draft(self, version, json.loads(self.versions.read_text(file_name)))

    def publish(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Overwrite the given tables in a single atomic commit."""
        draft = self.draft()
        draft.replace_all(tables)
        return draft.publish()

    def retire(self, superseded_folders: set[str]) -> None:
        """Untrack superseded directories this instance wrote, deleting them if `prune` is set."""
        owned_folders = self.written & superseded_folders
        self.written -= owned_folders
        for folder in owned_folders if self._prune else ():
            file_system, path = resolve_hadoop_path(self.spark, f"{self.root}/{folder}")
            file_system.delete(path, True)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left by earlier versions and failed runs.

        Call only while no job is writing to this store.
        """
        referenced = self.current().folders()
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for table in Folder(self.spark, self.root).names():
            for write_dir in self.subfolders(table, _WRITE_FOLDER):
                candidates += (
                    self.subfolders(write_dir, _MONTH_FOLDER)
                    if write_dir in referenced_parents
                    else [write_dir]
                )
        return [
            f"{self.root}/{folder}" for folder in candidates if folder not in referenced
        ]

    def subfolders(self, folder: str, pattern: re.Pattern) -> list[str]:
        """List entries of `folder` whose names match `pattern`. Paths are relative to the root."""
        names = Folder(self.spark, f"{self.root}/{folder}").names()
        return [f"{folder}/{name}" for name in names if pattern.fullmatch(name)]

    def _latest_version(self) -> int:
        # Versions are contiguous, so an exponential search finds the latest without listing the
        # thousands of manifests that a streaming job can produce.
        version, step = 0, 1
        while step:
            if self.versions.exists(_version_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def publish_table(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    month: Column | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Overwrite one table in `output_dir` and return it, read back from storage."""
    draft = TableStore(df.sparkSession, output_dir, catalog).draft()
    written_df = draft.replace(name, df, month)
    draft.publish()
    return written_df


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _saved_draft_file_name(version: int, run_id: str) -> str:
    return f"saved-{version:010d}-{uuid.uuid5(uuid.NAMESPACE_OID, run_id).hex}.json"
