"""The data lake: one root folder for all zones, tables, models and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chartroom.errors import MissingInputError
from chartroom.runtime import create_scratch_folder
from chartroom.sources.folder import Folder
from chartroom.sources.table import Table, TableSpec
from chartroom.sources.tables import TABLES_BY_NAME


class Lake:
    """The tables under ``root``, each stored at ``<root>/<zone>/<name>``.

    A registered table inherits its initial rows from ``<root>/<name>.parquet`` if it exists, or
    otherwise from the same table in ``parent``. Both sources are read-only, so any folder of
    Parquet tables can be used as a lake.
    """

    def __init__(self, spark: SparkSession, root: str, parent: Lake | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        self.parent = parent

    @classmethod
    def sandbox(cls, spark: SparkSession, data_dir: str) -> Lake:
        """Create a temporary lake on top of ``data_dir``, to run jobs without modifying it."""
        return cls(
            spark, create_scratch_folder(spark).path, parent=cls(spark, data_dir)
        )

    def table(self, spec: TableSpec | str) -> Table:
        """Open a table by spec, or a registered table by name."""
        spec = TABLES_BY_NAME[spec] if isinstance(spec, str) else spec
        return Table(self.root / spec.zone / spec.name, spec, self._inherited(spec))

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a registered table, which must exist."""
        table = self.table(name)
        if not table.exists:
            raise MissingInputError(f"{(self.parent or self).root} has no table {name}")
        return table.read()

    def plain_location(self, name: str) -> Folder | None:
        """Return a registered table's plain Parquet path, if it has one and has no commits."""
        parquet_path = self.root / f"{name}.parquet"
        if self.table(name).version:
            return None
        return (
            parquet_path
            if parquet_path.exists()
            else self.parent and self.parent.plain_location(name)
        )

    def _inherited(self, spec: TableSpec) -> Callable[[], DataFrame] | None:
        if TABLES_BY_NAME.get(spec.name) is not spec:
            return None
        parquet_path = self.root / f"{spec.name}.parquet"
        if parquet_path.exists():
            return lambda: self.spark.read.schema(spec.schema).parquet(
                parquet_path.literal
            )
        parent_table = self.parent and self.parent.table(spec)
        return parent_table.read if parent_table and parent_table.exists else None


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several registered tables from the lake at ``data_dir``."""
    lake = Lake(spark, data_dir)
    return [lake.read(name) for name in names]
