"""DuckDB SQL for the expected contents of the streaming tables after all input is processed."""

from chartroom.functions.sql import PRIMARY_ARTISTS, total, utc_time
from chartroom.plans.catalog.sql import ARTIST_PROFILE, OBJECTS
from chartroom.plans.charts.sql import COUNTRY_WEEKLY_CHART_LOAD
from chartroom.plans.forum.sql import (
    DISTINCT_COMMENTS,
    LISTED_COMMENTS,
    LISTED_POSTS,
    NOT_REMOVED_FILTER,
    drop_superseded_sql,
)

STREAM_ARTIST_INGEST = f"""WITH {OBJECTS}
SELECT run_date, id, response_id, {ARTIST_PROFILE} FROM winners WHERE endpoint = 'artist_search'"""

STREAM_CHART_LOAD = COUNTRY_WEEKLY_CHART_LOAD

STREAM_CATALOG_COUNTRY_TOTALS = f"""
SELECT country_code, artist_id, count(*) AS entries, {total("streams")} AS total_streams,
    min(rank) AS best_rank, max(chart_date) AS last_date
FROM country_weekly_chart JOIN {PRIMARY_ARTISTS} USING (track_id) GROUP BY ALL"""

STREAM_FORUM_POSTS_MERGE = f"""
SELECT fetch_id, run_date, type, id, score, num_comments, {utc_time("created")} AS created
FROM {drop_superseded_sql(LISTED_POSTS, "id")}"""

STREAM_LISTING_COMMENTS = f"""
SELECT fetch_id, run_date, type, post_id, body, {utc_time("created")} AS created
FROM {LISTED_COMMENTS} WHERE {NOT_REMOVED_FILTER}"""

STREAM_COMMENT_HOURLY_COUNTS = f"""
SELECT post_id, date_trunc('hour', {utc_time("created")}) AS hour_start, count(*) AS comments
FROM {DISTINCT_COMMENTS} WHERE created IS NOT NULL GROUP BY ALL"""

STREAM_COMMENT_BURSTS = f"""
WITH paused AS (
    SELECT *, created - lag(created) OVER (PARTITION BY post_id ORDER BY created) AS pause
    FROM {DISTINCT_COMMENTS} WHERE created IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY post_id ORDER BY created) AS burst
    FROM paused
)
SELECT post_id, {utc_time("min(created)")} AS first_time, {utc_time("max(created)")} AS last_time,
    count(*) AS comments
FROM numbered GROUP BY post_id, burst"""
