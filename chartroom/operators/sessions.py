"""Incremental sessionization with support for late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor


def build_event_spans(
    events: DataFrame, key: str, seconds_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate events into one span (``first``, ``last``, ``events``) per key and time bucket.

    Buckets are ``gap_seconds`` wide, so all events in a span belong to the same session. The
    number of spans per key is bounded by the number of buckets, regardless of event volume.
    """
    return (
        events.groupBy(key, floor(col(seconds_col) / gap_seconds).alias("stretch"))
        .agg(
            F.min(seconds_col).alias("first"),
            F.max(seconds_col).alias("last"),
            count("*").alias("events"),
        )
        .drop("stretch")
    )


def merge_spans(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart.

    Sessions are also spans, so stored sessions can be merged with the spans of new events.
    """
    window = Window.partitionBy(key).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("first") - max_previous_end > gap_seconds)
        .withColumn("session", count_if("opens").over(window))
        .groupBy(key, "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )
