"""SQL access to a lake for ad-hoc queries and BI tools."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from chartroom.plans.analytics.tables import ANALYTICS_TABLES
from chartroom.runtime import without_probing
from chartroom.sources.lake import Lake
from chartroom.sources.tables import TABLES_BY_NAME


def register_views(lake: Lake, as_of: date) -> list[str]:
    """Register a temporary view for each existing named table and each model whose sources exist.

    Model views are computed from the stored tables at query time, so they are up to date even if
    the analytics tables have not been rebuilt. No Spark job is triggered. Returns the view names.
    """
    views = {
        name: table.read()
        for name in TABLES_BY_NAME
        if (table := lake.table(name)).exists
    }
    with without_probing():
        for model in ANALYTICS_TABLES:
            if views.keys() >= set(model.sources):
                views[model.name] = model.rows(lake, as_of)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def publish_analytics(lake: Lake, database: str) -> None:
    """Create a persistent catalog view over each built analytics table for SQL-only clients."""
    for model in ANALYTICS_TABLES:
        (location,) = lake.table(model.spec).locations
        lake.spark.sql(
            f"create or replace view identifier(:name) as select * from parquet.`{location}`",
            args={"name": f"{database}.{model.name}"},
        )


def query_lake(
    lake: Lake, statement: str, as_of: date, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL on the views. ``:as_of`` and other named parameters are bound, not interpolated."""
    register_views(lake, as_of)
    return lake.spark.sql(statement, args={"as_of": as_of, **(parameters or {})})
