"""Read downloaded chart CSV files."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, monotonically_increasing_id, unix_seconds

from chartroom import schemas
from chartroom.errors import MissingInputError
from chartroom.functions.dates import utc_time
from chartroom.operators.frames import create_report_df, union_all
from chartroom.operators.joins import broadcast_if_small
from chartroom.runtime import materialize
from chartroom.sources.folder import Folder
from chartroom.sources.formats import CSV_READ_OPTIONS

# A file without these columns is not a chart; it may be an error page saved under a chart's name.
REQUIRED_COLUMNS = {"rank", "uri"}


def list_files(spark: SparkSession, download_dir: str, pattern: str) -> DataFrame:
    """List matching non-empty files as ``file_name``, ``downloaded_at`` and ``content``.

    File contents are read only if the ``content`` column is used.
    """
    folder = Folder(spark, download_dir)
    if not folder.exists():
        raise MissingInputError(f"{download_dir} does not exist")
    if not folder.last_child(pattern):
        return create_report_df(
            spark, [], "file_name string, downloaded_at string, content binary"
        )
    files = spark.read.format("binaryFile").load(f"{folder.literal}/{pattern}")
    return files.filter("length > 0").select(
        "_metadata.file_name", _file_modification_time(), "content"
    )


def read_chart_files(spark: SparkSession, download_dir: str, pattern: str) -> DataFrame:
    """Read the matching files into a DataFrame with the ``chart_downloads`` schema.

    Columns are resolved by name from each file's header: their order may differ, missing columns
    are null and unknown columns are ignored. All CSV fields remain strings, and ``downloaded_at``
    is the file's modification time.
    """
    folder = Folder(spark, download_dir)
    glob = f"{folder.literal}/{pattern}"
    header_variants = []
    if folder.last_child(pattern):
        headers = materialize(_read_headers(spark, glob))
        header_variants = headers.groupBy("header").agg(F.min("file_name")).collect()
    if not header_variants:
        raise MissingInputError(f"{download_dir} has no chart file {pattern}")
    if len(header_variants) == 1:
        return _read_files_with_header(spark, glob, *header_variants[0])

    def read_header_variant(header: str, sample_file: str) -> DataFrame:
        files = broadcast_if_small(
            headers.filter(col("header") == header).select("file_name")
        )
        return _read_files_with_header(spark, glob, header, sample_file).join(
            files, "file_name", "left_semi"
        )

    return union_all(read_header_variant(*variant) for variant in header_variants)


def _file_modification_time() -> Column:
    return utc_time(unix_seconds("_metadata.file_modification_time")).alias(
        "downloaded_at"
    )


def _read_headers(spark: SparkSession, glob: str) -> DataFrame:
    return (
        spark.read.text(glob)
        .filter("_metadata.file_block_start = 0")
        .select(
            "_metadata.file_name", "value", monotonically_increasing_id().alias("line")
        )
        .groupBy("file_name")
        .agg(min_by("value", "line").alias("header"))
    )


def _read_files_with_header(
    spark: SparkSession, glob: str, header: str, sample_file: str
) -> DataFrame:
    names = [name.strip() for name in next(csv.reader([header]))]
    if not REQUIRED_COLUMNS <= set(names):
        raise MissingInputError(f"{sample_file} does not start with a chart header")
    # Spark applies an explicit CSV schema by position, so it must match the header order.
    columns = [
        (
            name
            if name in schemas.CHART_FILE.names and names.index(name) == idx
            else f"_{idx}"
        )
        for idx, name in enumerate(names)
    ]
    return (
        spark.read.schema(schemas.string_schema(columns))
        .options(**CSV_READ_OPTIONS)
        .csv(glob)
        .select("_metadata.file_name", _file_modification_time(), *columns)
        .to(schemas.CHART_DOWNLOADS)
    )
