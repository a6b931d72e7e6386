"""DuckDB reference SQL for the analytics queries."""

from chartroom.functions.sql import SCALED_FEATURES, total
from chartroom.plans.catalog import sql as catalog
from chartroom.plans.charts import sql as charts
from chartroom.plans.charts.sql import (
    CATALOG_ENTRIES,
    DOWNLOADS,
    GLOBAL_HISTORY,
    LOADED_GLOBAL_WEEKLY,
)
from chartroom.plans.forum import sql as forum

COUNTRY_WEEKLY_CHART_SUMMARY = """
SELECT rank, track_id, track_name, artist_names, streams, country_code, chart_date
FROM country_weekly_chart WHERE chart_date >= DATE '2022-06-30'"""

GLOBAL_WEEKLY_CHART_SUMMARY = """
SELECT rank, track_id, track_name, artist_names, streams, peak_rank, chart_date
FROM global_weekly_chart WHERE chart_date >= DATE '2022-06-30'"""

GLOBAL_YEARLY_CHART_SUMMARY = """
SELECT rank, track_id, track_name, artist_names, streams, peak_rank, chart_date::DATE AS chart_date
FROM global_yearly_chart WHERE chart_date >= DATE '2017-06-30'"""

ARTIST_SUMMARY = "SELECT id, name, genres, popularity, followers_total FROM artist_data"

ARTIST_TRACK_CHART_SUMMARY = f"""
SELECT DISTINCT a.id AS artist_id, a.name AS artist_name, genres AS artist_genres,
    followers_total AS artist_followers, popularity AS artist_popularity, t.name AS track_name,
    streams, peak_rank, rank, chart_date
FROM track_data t LEFT JOIN artist_data a ON a.id = replace(t.artists[1].id, '"', '')
LEFT JOIN {GLOBAL_HISTORY} ON track_id = t.id"""

COUNTRY_AUDIO_SUMMARY = f"""
SELECT country_code, artist_names, track_name, {SCALED_FEATURES}
FROM {CATALOG_ENTRIES} JOIN audio_data ON id = track_id"""

POPULAR_AUDIO_SUMMARY = f"SELECT id, {SCALED_FEATURES} FROM global_famous_audio_data"

POPULAR_CATALOG_AUDIO_SUMMARY = (
    f"{POPULAR_AUDIO_SUMMARY} SEMI JOIN track_data USING (id)"
)

ANALYTICS_REBUILD = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "country_weekly_chart_summary": COUNTRY_WEEKLY_CHART_SUMMARY,
        "global_weekly_chart_summary": GLOBAL_WEEKLY_CHART_SUMMARY,
        "global_yearly_chart_summary": GLOBAL_YEARLY_CHART_SUMMARY,
        "artist_summary": ARTIST_SUMMARY,
        "artist_track_chart_summary": ARTIST_TRACK_CHART_SUMMARY,
        "country_audio_summary": COUNTRY_AUDIO_SUMMARY,
        "popular_audio_summary": POPULAR_AUDIO_SUMMARY,
        "popular_catalog_audio_summary": POPULAR_CATALOG_AUDIO_SUMMARY,
    }.items()
)

RAW_TABLE_HEALTH = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_ids,
        count(DISTINCT {key}) AS distinct_ids,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows
    FROM {name}"""
    for name, key in {
        "artist_data": "id",
        "album_data": "id",
        "track_data": "id",
        "audio_data": "id",
        "global_famous_audio_data": "id",
        "country_weekly_chart": "track_id",
        "global_weekly_chart": "track_id",
        "global_yearly_chart": "track_id",
    }.items()
)

WEEKLY_REFRESH_TO_DASHBOARD = f"""WITH {DOWNLOADS}, loaded AS ({LOADED_GLOBAL_WEEKLY})
SELECT chart_date, count(*) AS entries, {total("streams")} AS total_streams,
    {total("if(id IS NULL, 0, streams)")} AS catalog_streams,
    chart_date IN (
        SELECT chart_date FROM files WHERE table_name = 'global_weekly_chart'
    ) AS reloaded
FROM loaded LEFT JOIN track_data ON id = track_id
WHERE chart_date >= DATE '2022-07-30' GROUP BY chart_date"""

_LOAD_QUERIES = {
    "country_weekly_chart": charts.COUNTRY_WEEKLY_CHART_LOAD,
    "global_weekly_chart": charts.GLOBAL_WEEKLY_CHART_LOAD,
    "global_yearly_chart": charts.GLOBAL_YEARLY_CHART_LOAD,
    "artist_data": catalog.CATALOG_ARTIST_LOAD,
    "album_data": catalog.CATALOG_ALBUM_LOAD,
    "track_data": catalog.CATALOG_TRACK_LOAD,
    "audio_data": catalog.CATALOG_AUDIO_LOAD,
    "global_famous_audio_data": catalog.FAMOUS_TRACK_AUDIO_LOAD,
    "posts_data": forum.FORUM_POSTS_LOAD,
    "comments_data": forum.FORUM_COMMENTS_LOAD,
}
_REBUILD_QUERIES = {
    "country_weekly_chart_summary": "FROM country_weekly_chart WHERE chart_date >= '2022-08-06'",
    "global_weekly_chart_summary": "FROM global_weekly_chart WHERE chart_date >= '2022-08-06'",
    "global_yearly_chart_summary": "FROM global_yearly_chart WHERE chart_date >= '2017-08-06'",
    "artist_summary": ARTIST_SUMMARY,
    "artist_track_chart_summary": ARTIST_TRACK_CHART_SUMMARY,
    "country_audio_summary": COUNTRY_AUDIO_SUMMARY,
    "popular_audio_summary": POPULAR_AUDIO_SUMMARY,
    "popular_catalog_audio_summary": POPULAR_CATALOG_AUDIO_SUMMARY,
}


def _table_summary_sql(name: str, layer: str) -> str:
    streams_expr, date_expr = (
        ("streams", "chart_date") if "chart" in name else ("NULL", "NULL")
    )
    return f"""SELECT '{name}' AS table_name, '{layer}' AS layer, count(*) AS row_count,
        sum({streams_expr})::BIGINT AS total_streams, max({date_expr}::DATE) AS last_date FROM {name}"""


# Each load CTE shadows the stored table of the same name for the rest of the query.
ALL_SOURCES_TO_ANALYTICS = "WITH {} {}".format(
    ", ".join(
        f"{name} AS ({query})"
        for name, query in (_LOAD_QUERIES | _REBUILD_QUERIES).items()
    ),
    " UNION ALL ".join(
        _table_summary_sql(name, "raw" if name in _LOAD_QUERIES else "analytics")
        for name in _LOAD_QUERIES | _REBUILD_QUERIES
    ),
)
