"""Registry of the tables that jobs and reports read: five fetched inputs and eight stored tables."""

from chartroom import schemas
from chartroom.sources.table import TableSpec

BY_CHART_DATE = ("chart_date",)
BY_RUN_DATE = ("run_date",)

INPUT_TABLES = (
    TableSpec("inputs", "chart_downloads", schemas.CHART_DOWNLOADS),
    TableSpec("inputs", "api_responses", schemas.API_RESPONSES, BY_RUN_DATE),
    TableSpec("inputs", "forum_posts", schemas.FORUM_POSTS, BY_RUN_DATE),
    TableSpec("inputs", "forum_comments", schemas.FORUM_COMMENTS, BY_RUN_DATE),
    TableSpec("inputs", "forum_rated_texts", schemas.FORUM_RATED_TEXTS),
)

STORED_TABLES = (
    TableSpec("tables", "artist_data", schemas.ARTIST),
    TableSpec("tables", "album_data", schemas.ALBUM),
    TableSpec("tables", "track_data", schemas.TRACK),
    TableSpec("tables", "audio_data", schemas.AUDIO),
    TableSpec(
        "tables", "global_famous_audio_data", schemas.FAMOUS_AUDIO, ("recorded_at",)
    ),
    TableSpec(
        "tables", "country_weekly_chart", schemas.COUNTRY_WEEKLY_CHART, BY_CHART_DATE
    ),
    TableSpec(
        "tables", "global_weekly_chart", schemas.GLOBAL_WEEKLY_CHART, BY_CHART_DATE
    ),
    TableSpec(
        "tables", "global_yearly_chart", schemas.GLOBAL_YEARLY_CHART, BY_CHART_DATE
    ),
)

TABLES_BY_NAME = {spec.name: spec for spec in (*INPUT_TABLES, *STORED_TABLES)}
