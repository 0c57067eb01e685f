"""Versioned Parquet tables with atomic overwrites and upserts.

Each write goes to a new numbered directory and becomes visible only after a commit marker is
added to it. Existing files are never overwritten, so a job that fails mid-write leaves the
previous version readable. Assumes a single writer per table.
"""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, max_by, struct
from pyspark.sql.types import StructType

from shelfrank.sources.folders import Folder
from shelfrank.sources.hashed import HashLayout, WrittenTable, filter_by_keys
from shelfrank.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

COMMIT_MARKER = "_commit.json"
DELETED_COLUMN = "_deleted"
VERSION_NAME_PATTERN = re.compile(r"v(\d{9})-[0-9a-f]{8}")

# Maximum number of upsert layers before compaction. The base layer is compacted too once the upserts outgrow it.
MAX_UPSERTS = 16


class NotStoredError(LookupError):
    """Raised when a requested table or model has no committed version."""


class Version(NamedTuple):
    """A committed version: its directory name and commit metadata."""

    name: str
    info: dict


def _list_version_names(folder: Folder) -> list[str]:
    return [name for name in folder.names() if VERSION_NAME_PATTERN.fullmatch(name)]


def get_latest_version(
    folder: Folder, before_step: int | None = None
) -> Version | None:
    """Return the latest committed version in ``folder``, optionally limited to steps before ``before_step``."""
    for name in reversed(_list_version_names(folder)):
        if (folder / name / COMMIT_MARKER).exists():
            metadata = (folder / name).read_json(COMMIT_MARKER)
            if before_step is None or metadata["step"] < before_step:
                return Version(name, metadata)
    return None


def commit_version(
    folder: Folder, write_fn: Callable[[Folder], None], metadata: dict
) -> None:
    """Call ``write_fn`` on a new version directory, then publish the version by writing its commit marker."""
    names = _list_version_names(folder)
    next_version = (
        int(VERSION_NAME_PATTERN.fullmatch(names[-1]).group(1)) + 1 if names else 1
    )
    target = folder / f"v{next_version:09d}-{uuid.uuid4().hex[:8]}"
    write_fn(target)
    target.write_json(COMMIT_MARKER, metadata)


@dataclass(frozen=True)
class StoredTable:
    """A versioned table. With ``keys``, it also supports upserts, which write only the changed rows.

    A multi-table update uses the same ``step`` for every table and reads only versions from earlier
    steps, so retrying a failed update never builds on its own partial output.
    """

    folder: Folder
    keys: Sequence[str] = ()
    step: int | None = None
    hash_key: str | None = None

    def hashed(self) -> "StoredTable":
        """Return this table with writes hash-partitioned on its first key, so that ``read`` can prune files."""
        return replace(self, hash_key=self.keys[0])

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._version() is not None

    def last_step(self) -> int:
        """Return the step of the latest committed version, or 0 if there is none."""
        version = self._version()
        return version.info["step"] if version else 0

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows, [], partition_by)

    def upsert(self, rows: DataFrame, deleted: DataFrame | None = None) -> None:
        """Upsert ``rows``, which must be unique by key, and delete the keys in ``deleted``."""
        version = self._version()
        if (
            deleted is None
            and version
            and DELETED_COLUMN in StructType.fromJson(version.info["schema"]).names
        ):
            deleted = rows.limit(0)
        if deleted is not None:
            rows = rows.unionByName(
                deleted.withColumn(DELETED_COLUMN, lit(True)), allowMissingColumns=True
            )
        layers = [*version.info["builds_on"], version.name] if version else []
        if len(layers) > MAX_UPSERTS:
            base_size, *upsert_sizes = (
                (self.folder / name).n_bytes() for name in layers
            )
            n_retained = 1 if base_size > sum(upsert_sizes) else 0
            rows = _merge_layers(
                [
                    *(layer.rows for layer in self._scan(version, layers[n_retained:])),
                    rows,
                ],
                self.keys,
            )
            layers = layers[:n_retained]
        if deleted is not None and not layers:
            rows = rows.filter(isnull(DELETED_COLUMN))
        self._commit(rows, layers)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the key values in ``matching``."""
        version = self._version()
        if version is None:
            raise NotStoredError(f"No table has been written to {self.folder.path}")
        layers = self._scan(version, [*version.info["builds_on"], version.name])
        columns = layers[0].rows.columns
        rows, *upserts = (
            [layer.rows for layer in layers]
            if matching is None
            else filter_by_keys(layers, matching)
        )
        if upserts:
            # Merge the upsert layers first, so that the large base layer only needs an anti join.
            merged_upserts = _merge_layers(upserts, version.info["keys"])
            rows = rows.join(
                merged_upserts, version.info["keys"], "left_anti"
            ).unionByName(merged_upserts)
        rows = rows.select(*columns)
        return (
            rows.filter(isnull(DELETED_COLUMN)).drop(DELETED_COLUMN)
            if DELETED_COLUMN in columns
            else rows
        )

    def _version(self) -> Version | None:
        return get_latest_version(self.folder, self.step)

    def _scan(self, version: Version, names: list[str]) -> list[WrittenTable]:
        schema = StructType.fromJson(version.info["schema"])
        folders = [self.folder / name for name in names]
        return [
            WrittenTable(
                folder.spark,
                folder.path,
                schema,
                folder.read_json(COMMIT_MARKER).get("layout"),
            )
            for folder in folders
        ]

    def _commit(
        self, rows: DataFrame, builds_on: list[str], partition_by: Sequence[str] = ()
    ) -> None:
        layout = self.hash_key and HashLayout.fitting(rows, self.hash_key)

        def write_data(target: Folder) -> None:
            if layout:
                layout.write(rows, target.path, within=partition_by)
            else:
                rows.write.parquet(target.path, partitionBy=list(partition_by))

        commit_version(
            self.folder,
            write_data,
            {
                "layout": layout,
                "step": self.step or 0,
                "keys": list(self.keys),
                "builds_on": builds_on,
                "schema": rows.schema.toNullable().jsonValue(),
            },
        )


def _merge_layers(layers: list[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Deduplicate the layers by key, keeping the row from the latest layer."""
    indexed_layers = (
        layer.withColumn("_layer", lit(index)) for index, layer in enumerate(layers)
    )
    return (
        reduce(DataFrame.unionByName, indexed_layers)
        .groupBy(*keys)
        .agg(max_by(struct(*layers[0].columns), "_layer").alias("_row"))
        .select("_row.*")
    )


class Store:
    """A job's output directory, with one subdirectory per table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def path(self, name: str) -> str:
        """Return the path of the named entry."""
        return (self.folder / name).path

    def child(self, name: str) -> "Store":
        """Return a nested store in the named subdirectory."""
        return Store(self.spark, self.path(name))

    def table(
        self, name: str, keys: Sequence[str] = (), step: int | None = None
    ) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.folder / name, keys, step)

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        return self.table(name).read()

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return the stored rows."""
        self.table(name).replace(rows, partition_by=partition_by)
        return self.read(name)

    def stage(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return a stage of a restartable job, building and storing it unless a previous run committed it."""
        return (
            self.read(name)
            if self.table(name).exists()
            else self.write(name, build_fn(), partition_by)
        )

    def pin(self, settings: dict) -> None:
        """Record a restartable job's settings on its first run, and raise if it is resumed with different ones."""
        current = {name: repr(value) for name, value in settings.items()}
        if not (self.folder / "_settings.json").exists():
            self.folder.write_json("_settings.json", current)
        stored = self.folder.read_json("_settings.json")
        changed = sorted(
            name for name in stored | current if stored.get(name) != current.get(name)
        )
        if changed:
            raise ValueError(
                f"{self.folder.path} holds a run with other {', '.join(changed)}; use a new output folder"
            )


def open_store(spark: SparkSession, path: str | None = None) -> Store:
    """Open the store at ``path``, or a temporary store that lasts until the application ends."""
    store = Store(spark, path or new_scratch_path(spark, "output"))
    logger.info("Results are stored in %s", store.folder.path)
    return store
