"""File stream sources and exactly-once micro-batch processing."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartroom.errors import ChartroomError
from chartroom.runtime import scratch_scope
from chartroom.sources.lake import Lake
from chartroom.sources.table import Partition, Receipts, Table, TableSpec
from chartroom.sources.tables import TABLES_BY_NAME

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. On restart, Spark retries an unfinished batch with the same batch ID."""

    lake: Lake
    stream: str
    number: int
    rows: DataFrame

    def once(
        self, spec: TableSpec | str, write_fn: Callable[[Table, Receipts], object]
    ) -> Table:
        """Commit this batch with ``write_fn``, unless the table already records it as committed."""
        table = self.lake.table(spec)
        last_batch_id = table.receipts.get(self.stream, -1)
        if last_batch_id > self.number:
            raise ChartroomError(
                f"{self.stream} has lost its position; {table.folder} is ahead"
            )
        if last_batch_id < self.number:
            write_fn(table, {self.stream: self.number})
        return table

    def append(self, spec: TableSpec, df: DataFrame) -> Table:
        """Idempotently append rows to a table."""
        return self.once(spec, lambda table, receipt: table.append(df, receipt))

    def replace(
        self, spec: TableSpec | str, partitions: list[Partition], df: DataFrame
    ) -> Table:
        """Idempotently overwrite the given partitions of a table."""
        return self.once(
            spec, lambda table, receipt: table.replace(partitions, df, receipt)
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that processes new rows from the tables named in ``sources`` into a lake.

    ``combine`` merges the source streams into one, and ``apply`` handles each of its micro-batches.
    """

    name: str
    sources: tuple[str, ...]
    apply: Callable[[MicroBatch], None]
    combine: Callable[..., DataFrame] = lambda stream: stream

    def start(
        self, lake: Lake, *streams: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint stored in the lake.

        The query stops after processing all available data unless ``every`` sets a trigger interval.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(MicroBatch(lake, self.name, batch_id, batch_df))

        return (
            self.combine(*streams)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", (lake.root / "positions" / self.name).path)
            .trigger(**trigger)
            .start()
        )

    def replay(self, spark: SparkSession, data_dir: str) -> Lake:
        """Run the job over its full source tables in a sandbox lake and return that lake."""
        lake = Lake.sandbox(spark, data_dir)
        self.start(
            lake, *[replay_table_as_stream(lake, name) for name in self.sources]
        ).awaitTermination()
        return lake


def read_file_stream(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of the named table."""
    reader = spark.readStream.schema(TABLES_BY_NAME[table_name].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table_as_stream(
    lake: Lake, table_name: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream a table in several micro-batches, for backfills or dry runs.

    A plain directory with enough files is streamed in place. Any other table is first copied
    to a staging directory, split into enough files for the requested number of batches.
    """
    df = lake.read(table_name)
    folder = lake.plain_location(table_name)
    num_files = len(df.inputFiles())
    if not folder or num_files < num_batches:
        folder = lake.root / "inbox" / table_name
        rows_per_file = math.ceil(df.count() / num_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder.path)
        num_files = len(folder.children("*.parquet"))
    return read_file_stream(
        lake.spark,
        table_name,
        folder.literal,
        max(math.ceil(num_files / num_batches), 1),
    )
