"""Atomic writes to file-based tables, using a commit log.

Spark's overwrite mode deletes before it writes, so a cluster failure leaves a partial table.
Here each write goes to a new folder, and a small commit file then makes it visible to readers::

    tables/country_weekly_chart/load=1f0c.../chart_date=2023-07-06/part-....parquet
    tables/country_weekly_chart/_commits/0000000001.json

A commit also stores ``receipts``: idempotency markers recording which loads have been applied.
Data and receipts are committed together, so a restarted job knows exactly where to resume.
Files are immutable, and replaced files are retained until they are cleaned up.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from chartroom.errors import ConcurrentWriteError, MissingInputError
from chartroom.sources.folder import Folder, ManagedFolder
from chartroom.sources.formats import PARQUET, FileFormat

# Spark's placeholder for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition values, in partition column order.
Partition = Sequence[Any]
Receipts = Mapping[str, Any]

COMMIT_FILES = "[0-9]*.json"

# Data folders written by this application, keyed by path.
_own_folders: dict[str, ManagedFolder] = {}


@dataclass(frozen=True)
class TableSpec:
    """A table's location, schema and layout. The schema defaults to that of the latest write."""

    zone: str
    name: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    format: FileFormat = PARQUET


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    inherits: bool = True
    replaced: list[str] = field(default_factory=list)
    receipts: dict[str, Any] = field(default_factory=dict)


class Table:
    """A snapshot of a table as of when it was opened, plus writes made through this instance.

    ``inherited`` returns the table's initial rows. They are read in place, never copied, and are
    filtered out for each partition that a load overwrites.
    """

    def __init__(
        self,
        folder: Folder,
        spec: TableSpec,
        inherited: Callable[[], DataFrame] | None = None,
    ):
        self.folder = folder
        self.spec = spec
        self._inherited = inherited
        self._log = folder / "_commits"
        latest_commit_file = self._log.last_child(COMMIT_FILES)
        self._commit = (
            self._read_commit(latest_commit_file) if latest_commit_file else _Commit()
        )

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._commit.version

    @property
    def exists(self) -> bool:
        """Whether the table has any commits or inherits rows."""
        return self.version > 0 or self._inherited is not None

    @property
    def receipts(self) -> Receipts:
        """The idempotency markers from all commits so far, keyed by name."""
        return self._commit.receipts

    @property
    def locations(self) -> list[str]:
        """The paths of the table's active data folders, excluding inherited data."""
        return [(self.folder / name).path for name in self._commit.folders]

    def read(
        self,
        partitions: Iterable[Partition] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the given partitions (all by default), optionally overriding the schema."""
        commit, spark = self._commit, self.folder.spark
        schema = schema or self._schema()
        selected = None if partitions is None else self._names(partitions)
        folders = [
            name
            for name in commit.folders
            if selected is None or _parse_partition(name) in selected
        ]
        dfs = []
        if folders:
            reader = spark.read.schema(schema).option("basePath", self.folder.path)
            paths = [(self.folder / name).literal for name in folders]
            dfs.append(self.spec.format.read(reader, paths).selectExpr(*schema.names))
        if self._inherited and commit.inherits:
            inherited_df = self._inherited()
            if commit.replaced:
                inherited_df = inherited_df.filter(~self._lies_in(commit.replaced))
            dfs.append(
                inherited_df
                if selected is None
                else inherited_df.filter(self._lies_in(selected))
            )
        if not dfs:
            return spark.range(0).select().to(schema).limit(0)
        return reduce(DataFrame.unionByName, dfs)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partitions of ``df``. Date partitioning keeps the result small."""
        return [
            tuple(row)
            for row in df.select(*self.spec.partition_by).distinct().collect()
        ]

    def append(self, df: DataFrame, receipts: Receipts | None = None) -> Table:
        """Append ``df``, creating the table if it does not exist."""
        return self._write(df, self._commit, receipts)

    def overwrite(self, df: DataFrame, receipts: Receipts | None = None) -> Table:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        return self._write(
            df, replace(self._commit, folders=[], inherits=False), receipts
        )

    def replace(
        self,
        partitions: Iterable[Partition],
        df: DataFrame,
        receipts: Receipts | None = None,
    ) -> Table:
        """Truncate the given partitions, even those with no new rows, and append ``df``."""
        partition_names = self._names(partitions)
        base_commit = replace(
            self._commit,
            folders=[
                name
                for name in self._commit.folders
                if _parse_partition(name) not in partition_names
            ],
            replaced=sorted(partition_names.union(self._commit.replaced)),
        )
        return self._write(df, base_commit, receipts)

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders: replaced, orphaned or still being written."""
        all_folders = self._data_folders(self.folder.children("load=*"))
        return sorted(
            {(self.folder / name).path for name in all_folders} - set(self.locations)
        )

    def expired_folders(self, retention: timedelta) -> list[str]:
        """List existing data folders that the table stopped using at least ``retention`` ago.

        Output from uncommitted writes was never in use, so it is not included.
        """
        cutoff, expired, retained = (
            time.time() - retention.total_seconds(),
            set(),
            set(),
        )
        for name in self._log.children(COMMIT_FILES):
            if not retention or (self._log / name).modified_at() <= cutoff:
                expired, retained = expired | retained, set()
            retained.update(self._read_commit(name).folders)
        folders = [self.folder / name for name in sorted(expired - retained)]
        return [folder.path for folder in folders if folder.exists()]

    def clean_up(self, retention: timedelta) -> int:
        """Delete expired folders written by this application and return the deleted file count.

        Folders from other runs are left to external storage tools; :meth:`expired_folders` lists
        them. Commits and receipts are not modified, so cleanup is safe to interrupt.
        """
        deleted_count = 0
        for path in self.expired_folders(retention):
            if managed_folder := _own_folders.get(path):
                deleted_count += len(managed_folder.children("part-*"))
                managed_folder.remove()
                del _own_folders[path]
        return deleted_count

    def _read_commit(self, name: str) -> _Commit:
        return _Commit(**json.loads(self._log.read_text(name)))

    def _write(
        self, df: DataFrame, base_commit: _Commit, receipts: Receipts | None
    ) -> Table:
        if self.spec.schema:
            df = df.selectExpr(*self.spec.schema.names).to(self.spec.schema)
        load_folder = f"load={uuid.uuid4()}"
        self.spec.format.write(
            df, (self.folder / load_folder).path, self.spec.partition_by
        )
        new_folders = self._data_folders([load_folder])
        for path in [(self.folder / name).path for name in new_folders]:
            _own_folders[path] = ManagedFolder(self.folder.spark, path)
        commit = replace(
            base_commit,
            version=self.version + 1,
            schema=df.schema.jsonValue(),
            folders=base_commit.folders + new_folders,
            receipts={**self.receipts, **(receipts or {})},
        )
        if not self._log.publish_text(
            f"{commit.version:010}.json", json.dumps(asdict(commit))
        ):
            raise ConcurrentWriteError(
                f"{self.folder} changed after version {self.version}"
            )
        self._commit = commit
        return self

    def _data_folders(self, folders: list[str]) -> list[str]:
        for column in self.spec.partition_by:
            folders = [
                f"{parent}/{child}"
                for parent in folders
                for child in (self.folder / parent).children(f"{column}=*")
            ]
        return folders

    def _schema(self) -> StructType:
        if not self.spec.schema and not self._commit.schema:
            raise MissingInputError(f"{self.folder} has not been built yet")
        return self.spec.schema or StructType.fromJson(self._commit.schema)

    def _names(self, partitions: Iterable[Partition]) -> set[str]:
        return {
            "/".join(
                f"{column}={NULL_PARTITION if value is None else value}"
                for column, value in zip(self.spec.partition_by, partition, strict=True)
            )
            for partition in partitions
        }

    def _lies_in(self, partition_names: Iterable[str]) -> Column:
        """Build a null-safe partition predicate that pushes down to the inherited data scan."""
        (column,) = self.spec.partition_by
        values = {name.removeprefix(f"{column}=") for name in partition_names}
        data_type = self._schema()[column].dataType
        in_partitions = col(column).isin(
            [lit(v).cast(data_type) for v in values - {NULL_PARTITION}]
        )
        if NULL_PARTITION in values:
            return col(column).isNull() | in_partitions
        return col(column).isNotNull() & in_partitions


def _parse_partition(data_folder: str) -> str:
    return unquote(data_folder.partition("/")[2])
