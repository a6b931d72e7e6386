"""Named SQL queries over the chart tables. Parameter values are bound, never interpolated."""

from __future__ import annotations

import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chartroom.defaults import AS_OF
from chartroom.errors import ChartroomError
from chartroom.operators.frames import union_all
from chartroom.sources.lake import Lake


class Statement(NamedTuple):
    """A SQL query over the ``entries`` CTE and the names of its parameters."""

    text: str
    parameters: tuple[str, ...]


COUNTRY_ENTRIES = """WITH entries AS (
    SELECT country_code, chart_date, rank, track_id, track_name, artist_names, streams FROM {table}
)"""

GLOBAL_ENTRIES = """WITH entries AS (
    SELECT string(NULL) AS country_code, date(chart_date) AS chart_date,
           rank, track_id, track_name, artist_names, streams
    FROM {table}
)"""

# CTEs that normalize each table to ``entries``. Each country_code (null for global) is one chart.
TABLES = {
    "country_weekly_chart": COUNTRY_ENTRIES,
    "global_weekly_chart": GLOBAL_ENTRIES,
    "global_yearly_chart": GLOBAL_ENTRIES,
}

CHART_ON_DATE = """
SELECT entries.*
FROM entries LEFT SEMI JOIN (
    SELECT country_code AS chart, max(chart_date) AS in_force
    FROM entries WHERE chart_date <= date(:date) GROUP BY country_code
) ON country_code <=> chart AND chart_date = in_force
WHERE chart_date <= date(:date) AND rank <= int(:max_rank)"""

TITLE_HISTORY = """
SELECT * FROM entries WHERE contains(track_name, :text)"""

STATEMENTS = {
    "chart_on_date": Statement(CHART_ON_DATE, ("date", "max_rank")),
    "title_history": Statement(TITLE_HISTORY, ("text",)),
}

# Lookups in the default report: the current top ten, a full historical chart and a title search.
DEFAULT_LOOKUPS = (
    ("chart_on_date", {"date": AS_OF, "max_rank": 10}),
    ("chart_on_date", {"date": datetime.date(2023, 3, 16), "max_rank": 200}),
    ("title_history", {"text": "'"}),
)


def run_lookup(lake: Lake, table: str, name: str, /, **params: Any) -> DataFrame:
    """Run a named statement on a chart table. Parameters may be typed values or strings."""
    query = _build_statement(table, name, params)
    return lake.spark.sql(query, args=params, table=lake.read(table))


def show_lookup(table: str, name: str, /, **params: Any) -> str:
    """Return the SQL that :func:`run_lookup` would run, with its parameters as leading comments."""
    query = _build_statement(table, name, params).format(table=table)
    return (
        "".join(f"-- :{key} = {str(value)!r}\n" for key, value in params.items())
        + query
    )


def _build_statement(table: str, name: str, params: dict[str, Any]) -> str:
    for kind, requested, choices in (
        ("table", table, TABLES),
        ("statement", name, STATEMENTS),
    ):
        if requested not in choices:
            raise ChartroomError(
                f"unknown {kind} {requested!r}; choose from {', '.join(choices)}"
            )
    statement = STATEMENTS[name]
    if {key for key, value in params.items() if value is not None} != set(
        statement.parameters
    ):
        raise ChartroomError(
            f"{name} takes the parameters {', '.join(statement.parameters)}"
        )
    return TABLES[table] + statement.text


def named_sql_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default lookups on all three chart tables and union the results."""
    lake = Lake(spark, data_dir)
    return union_all(
        run_lookup(lake, table, name, **params).select(
            lit(call_no).alias("call_no"), lit(table).alias("table_name"), "*"
        )
        for call_no, (name, params) in enumerate(DEFAULT_LOOKUPS, 1)
        for table in TABLES
    )
