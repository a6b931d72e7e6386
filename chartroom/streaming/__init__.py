"""Streaming jobs that incrementally update tables as Parquet files arrive in source folders.

Rows can arrive months late and must not be dropped, so no watermark could safely evict entries
from Spark's state store. State is kept in date-partitioned tables instead: each micro-batch is
reduced first and then merged into only the affected partitions. Results do not depend on arrival
order or batch boundaries.
"""
