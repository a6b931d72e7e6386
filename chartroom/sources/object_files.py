"""Read catalog objects that a fetcher has saved as individual JSON files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace

from chartroom.errors import MissingInputError
from chartroom.sources.folder import Folder


def read_object_files(
    spark: SparkSession, object_dir: str, object_type: str, run_date: date
) -> DataFrame:
    """Read ``<object_dir>/<object_type>/<run_date>/<id>.json`` as ``(run_date, id, object)``.

    ``id`` comes from the file name. ``object`` is the content on one line, even if not valid JSON.
    """
    folder = Folder(spark, object_dir) / object_type / str(run_date)
    if not folder.exists():
        raise MissingInputError(f"{folder} does not exist")
    return spark.read.text(
        folder.literal, wholetext=True, pathGlobFilter="*.json"
    ).select(
        lit(run_date).alias("run_date"),
        regexp_replace("_metadata.file_name", r"\.json\z", "").alias("id"),
        regexp_replace("value", r"[\r\n]", " ").alias("object"),
    )
