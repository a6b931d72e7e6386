"""Read forum listings that a fetcher has already cleaned and saved as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    isnotnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from chartroom import schemas
from chartroom.errors import MissingInputError
from chartroom.sources.folder import Folder
from chartroom.sources.formats import CSV_READ_OPTIONS

# First-column values that identify a header row. Data rows hold the listing type there.
HEADER_MARKERS = ("type", "post_type")


def read_listing_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, or a folder of them, with columns in ``schema`` order.

    Valid headers are dropped wherever they appear, so files may be headerless or concatenated.
    All other rows are cast to the schema and include their raw ``fields`` and, if invalid, a
    rejection ``reason``: ``bad_header`` (misplaced column names), ``bad_layout`` or ``bad_value``.
    """
    location = Folder(spark, path)
    if not location.exists():
        raise MissingInputError(f"{location} does not exist")
    raw_cols = [F.col(name) for name in schema.names]
    fields = array(*schema.names)
    typed_cols = [
        F.col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    ]
    matched_names = array_intersect(fields, lit(schema.names))
    is_header = raw_cols[0].isin(*HEADER_MARKERS).eqNullSafe(True) | (
        size(matched_names) > len(raw_cols) / 2
    )
    aligned_name_count = sum(
        F.col(name).eqNullSafe(name).cast("int") for name in schema.names
    )
    is_malformed = isnotnull("misshapen_line")
    failed_cast_count = size(array_compact(fields)) - sum(
        isnotnull(col).cast("int") for col in typed_cols
    )
    reason = (
        when(
            is_header & (is_malformed | (aligned_name_count < size(matched_names))),
            "bad_header",
        )
        .when(is_header, "header")
        .when(is_malformed, "bad_layout")
        .when(failed_cast_count > 0, "bad_value")
    )
    return (
        spark.read.schema(schemas.string_schema([*schema.names, "misshapen_line"]))
        .options(
            **CSV_READ_OPTIONS
            | {"header": "false", "columnNameOfCorruptRecord": "misshapen_line"}
        )
        .csv(location.literal)
        .select(*typed_cols, fields.alias("fields"), reason.alias("reason"))
        .filter("reason is distinct from 'header'")
    )
