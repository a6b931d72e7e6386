"""Data quality metrics for the stored tables, and validation before an analytics rebuild."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from chartroom.errors import MissingInputError
from chartroom.functions.aggregates import total
from chartroom.operators.frames import create_report_df, union_all
from chartroom.sources.lake import Lake
from chartroom.sources.tables import STORED_TABLES

STORED_TABLE_NAMES = tuple(spec.name for spec in STORED_TABLES)


def compute_table_health(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact counts of rows, null IDs, distinct IDs and duplicate rows for each table.

    The ID column is ``track_id`` if present, otherwise ``id``. Each table is scanned once, and
    empty tables are reported with zero counts.
    """
    spark = next(iter(tables.values())).sparkSession
    distinct_row_dfs = [
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .select(
            lit(name).alias("table_name"),
            col("track_id" if "track_id" in df.columns else "id").alias("id"),
            "copies",
        )
        for name, df in tables.items()
    ]
    names_df = create_report_df(
        spark, [{"table_name": name} for name in tables], "table_name string"
    )
    return (
        union_all([*distinct_row_dfs, names_df])
        .groupBy("table_name")
        .agg(
            total("copies").alias("row_count"),
            total(when(isnull("id"), col("copies"))).alias("null_ids"),
            count_distinct("id").alias("distinct_ids"),
            total(col("copies") - 1).alias("repeated_rows"),
        )
    )


def require_non_empty_tables(
    lake: Lake, table_names: Iterable[str] = STORED_TABLE_NAMES
) -> None:
    """Raise if any table is empty, so that a failed load cannot leave the dashboards empty."""
    empty_tables = [name for name in table_names if lake.table(name).read().isEmpty()]
    if empty_tables:
        raise MissingInputError(f"empty tables: {', '.join(empty_tables)}")


def raw_table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each of the eight stored tables."""
    lake = Lake(spark, data_dir)
    return compute_table_health({name: lake.read(name) for name in STORED_TABLE_NAMES})
