"""File formats for the data lake zones. Each round-trips data losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, struct

from chartroom.functions.payloads import to_json_with_raw_field

# Use spreadsheet-style quoting and override Spark's lossy defaults, which trim whitespace,
# drop NUL characters from quoted fields and truncate timestamps to milliseconds.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads an unquoted empty field as null regardless of nullValue. A sentinel that appears
# in no file preserves quoted empty fields, "NA" and "null" as literal strings.
CSV_READ_OPTIONS = {**CSV_DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex}


class Parquet:
    """Typed columnar format for stored tables."""

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        """Write Parquet, rebalancing partitioned output to produce evenly sized files."""
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        df.write.partitionBy(*partition_by).parquet(path)

    def read(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        """Read Parquet files."""
        return reader.parquet(*paths)


class CsvWithHeader:
    """CSV files with a header row, for zones read by external tools."""

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        """Write CSV with nulls as unquoted empty fields and empty strings as quoted ones."""
        df.write.partitionBy(*partition_by).options(**CSV_DIALECT, lineSep="\n").csv(
            path
        )

    def read(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        """Read CSV files, failing if a header or field does not match the schema."""
        strict_options = {"lineSep": "\n", "enforceSchema": "false", "mode": "FAILFAST"}
        return reader.options(**CSV_READ_OPTIONS, **strict_options).csv(paths)


class JsonObjects:
    """JSON Lines records whose ``object`` field holds a complete, raw API object.

    The field is written from a JSON string and read as a string or struct, depending on the schema.
    """

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        """Write one line per row, with the other columns as fields alongside ``object``."""
        metadata_cols = [
            name for name in df.columns if name not in ("object", *partition_by)
        ]
        line = to_json_with_raw_field(struct(*metadata_cols), "object", col("object"))
        df.select(line.alias("line"), *partition_by).write.partitionBy(
            *partition_by
        ).text(path)

    def read(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        """Read JSON Lines files. Fields of the wrong type become null."""
        return reader.json(paths)


FileFormat = Parquet | CsvWithHeader | JsonObjects

PARQUET = Parquet()
CSV_WITH_HEADER = CsvWithHeader()
JSON_OBJECTS = JsonObjects()
