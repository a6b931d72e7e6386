"""Definitions of the three charts, with validation and cleaning rules for their downloads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    size,
    split_part,
    struct,
    substring,
    upper,
    when,
)
from pyspark.sql.types import StructType

from chartroom import schemas
from chartroom.functions.chart_fields import invalid_numeric_fields, id_of_uri, unquoted
from chartroom.operators.joins import broadcast_if_small
from chartroom.sources.table import Partition, TableSpec
from chartroom.sources.tables import BY_CHART_DATE, TABLES_BY_NAME

DATED_DOWNLOADS = schemas.struct(schemas.CHART_DOWNLOADS, chart_date=schemas.DATE)
REJECTED_DOWNLOADS = schemas.struct(
    DATED_DOWNLOADS, reason=schemas.STRING, bad_fields=schemas.STRING_ARRAY
)


@dataclass(frozen=True)
class Chart:
    """A chart whose files are named ``regional-<edition>-<YYYY-MM-DD>.csv``.

    ``edition`` must match the same strings as a glob and as a regular expression.
    """

    table_name: str
    edition: str
    daily: bool = False

    @property
    def kind(self) -> str:
        """The file name prefix for this chart's cleaned files."""
        return self.table_name.removesuffix("_chart").replace("_", "-")

    @property
    def cleaned_schema(self) -> StructType:
        """The schema of cleaned rows: the table schema with ``chart_date`` typed as a date."""
        column_types = {
            field.name: field.dataType
            for field in TABLES_BY_NAME[self.table_name].schema
        }
        return schemas.struct(**column_types | {"chart_date": schemas.DATE})

    @property
    def quarantine(self) -> TableSpec:
        """The spec of the table that stores rejected rows and their rejection reasons."""
        return TableSpec(
            "quarantine", self.table_name, REJECTED_DOWNLOADS, BY_CHART_DATE
        )

    def file_glob(self, *chart_dates: date) -> str:
        """Build a glob matching this chart's files for ``chart_dates`` (all dates if omitted)."""
        return (
            f"regional-{self.edition}-{{{','.join(map(str, chart_dates)) or '*'}}}.csv"
        )

    def date_in_file_name(self) -> Column:
        """Parse the date from ``file_name``; null if the name does not match this chart."""
        pattern = rf"\Aregional-{self.edition}-(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\.csv\z"
        date_str = substring("file_name", -len("YYYY-MM-DD.csv"), len("YYYY-MM-DD"))
        return when(col("file_name").rlike(pattern), date_str.try_cast("date"))

    def stored_partition(self, chart_date: date) -> Partition:
        """Return the table partition for a date; the daily chart uses a midnight timestamp."""
        return (datetime.combine(chart_date, time()) if self.daily else chart_date,)


COUNTRY_WEEKLY = Chart("country_weekly_chart", "[A-Za-z][A-Za-z]-weekly")
GLOBAL_WEEKLY = Chart("global_weekly_chart", "global-weekly")
GLOBAL_YEARLY = Chart("global_yearly_chart", "global-daily", daily=True)
CHARTS = {
    chart.table_name: chart for chart in (COUNTRY_WEEKLY, GLOBAL_WEEKLY, GLOBAL_YEARLY)
}


def extract_country_code() -> Column:
    """Extract the uppercase country code from a country chart's ``file_name``."""
    return upper(split_part("file_name", lit("-"), lit(2)))


def dated(downloads_df: DataFrame, *charts: Chart) -> DataFrame:
    """Add ``chart_date`` parsed from the file name; null if the name matches none of ``charts``."""
    parsed_date = coalesce(*[chart.date_in_file_name() for chart in charts])
    return downloads_df.withColumn("chart_date", parsed_date)


def filter_chart_downloads(downloads_df: DataFrame, chart: Chart) -> DataFrame:
    """Filter to rows from the given chart's files and add ``chart_date``."""
    return dated(downloads_df, chart).filter("chart_date is not null")


def validate_downloads(dated_downloads_df: DataFrame) -> DataFrame:
    """Add ``bad_fields`` and a rejection ``reason``, which is null for accepted rows.

    The reasons, in order of precedence, are ``bad_file_name``, ``superseded``
    (a newer download has the same file name) and ``bad_number``.
    """
    latest_df = dated_downloads_df.groupBy("file_name").agg(
        F.max("downloaded_at").alias("latest")
    )
    reason = (
        when(isnull("chart_date"), "bad_file_name")
        .when(col("downloaded_at") < col("latest"), "superseded")
        .when(size("bad_fields") > 0, "bad_number")
    )
    return (
        dated_downloads_df.join(broadcast_if_small(latest_df), "file_name")
        .withColumn("bad_fields", invalid_numeric_fields())
        .withColumn("reason", reason)
        .drop("latest")
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with all columns preserved."""
    return validated_df.filter("reason is not null")


def get_accepted_rows(validated_df: DataFrame, chart: Chart) -> DataFrame:
    """Return the rows that passed validation, cleaned and cast to ``chart.cleaned_schema``."""
    derived_columns = {
        "track_id": id_of_uri("uri"),
        "artist_names": unquoted("artist_names"),
        "track_name": unquoted("track_name"),
        "country_code": extract_country_code(),
    }
    if chart.daily:
        derived_columns["weeks_on_chart"] = lit(None)
    typed_columns = [
        col(field.name).cast(field.dataType) for field in chart.cleaned_schema
    ]
    return (
        validated_df.filter("reason is null")
        .withColumns(derived_columns)
        .select(*typed_columns)
    )


def summarize_downloads(dated_downloads_df: DataFrame) -> DataFrame:
    """Compute file, accepted and rejected row counts and last download time per ``chart_date``."""
    has_invalid_fields = size(invalid_numeric_fields()) > 0
    return (
        dated_downloads_df.groupBy("chart_date", "file_name", "downloaded_at")
        .agg(count("*").alias("size"), count_if(has_invalid_fields).alias("bad"))
        .groupBy("chart_date", "file_name")
        .agg(F.max(struct("downloaded_at", "size", "bad")).alias("latest"))
        .groupBy("chart_date")
        .agg(
            count("*").alias("files"),
            F.sum(col("latest.size") - col("latest.bad")).alias("rows_loaded"),
            F.sum("latest.bad").alias("rows_rejected"),
            F.max("latest.downloaded_at").cast("string").alias("last_download"),
        )
    )
