"""DuckDB SQL reference implementations of the chart queries."""

from chartroom.functions.sql import ARTIST_NAMES, CREDITED_NAMES, PRIMARY_ARTISTS, total

DOWNLOADS = r"""
named AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(file_name, 'regional-[A-Za-z]{2}-weekly-\d{4}-\d\d-\d\d\.csv')
                THEN 'country_weekly_chart'
            WHEN regexp_full_match(file_name, 'regional-global-weekly-\d{4}-\d\d-\d\d\.csv')
                THEN 'global_weekly_chart'
            WHEN regexp_full_match(file_name, 'regional-global-daily-\d{4}-\d\d-\d\d\.csv')
                THEN 'global_yearly_chart'
        END AS table_name,
        try_cast(left(right(file_name, 14), 10) AS DATE) AS chart_date,
        upper(substr(file_name, 10, 2)) AS country_code,
        list_filter([
            if(NOT regexp_full_match(rank, '-?\d{1,9}'), 'rank', NULL),
            if(NOT regexp_full_match(peak_rank, '-?\d{1,9}'), 'peak_rank', NULL),
            if(NOT regexp_full_match(previous_rank, '-?\d{1,9}'), 'previous_rank', NULL),
            if(NOT regexp_full_match(weeks_on_chart, '-?\d{1,9}'), 'weeks_on_chart', NULL),
            if(NOT regexp_full_match(days_on_chart, '-?\d{1,9}'), 'days_on_chart', NULL),
            if(NOT regexp_full_match(streams, '-?\d{1,18}'), 'streams', NULL)
        ], lambda name: name IS NOT NULL) AS bad_fields
    FROM chart_downloads
),
screened AS (
    SELECT *,
        CASE
            WHEN table_name IS NULL OR chart_date IS NULL THEN 'bad_file_name'
            WHEN downloaded_at < max(downloaded_at) OVER (PARTITION BY file_name) THEN 'superseded'
            WHEN len(bad_fields) > 0 THEN 'bad_number'
        END AS reason
    FROM named
),
files AS (SELECT * FROM screened WHERE reason IS NULL OR reason = 'bad_number'),
accepted AS (
    SELECT table_name, try_cast(rank AS INT) AS rank, split_part(uri, ':', -1) AS track_id,
        replace(trim(artist_names, ''''), '"', '') AS artist_names,
        replace(trim(track_name, ''''), '"', '') AS track_name,
        try_cast(peak_rank AS INT) AS peak_rank, try_cast(previous_rank AS INT) AS previous_rank,
        try_cast(weeks_on_chart AS INT) AS weeks_on_chart, try_cast(streams AS BIGINT) AS streams,
        country_code, chart_date, try_cast(days_on_chart AS INT) AS days_on_chart
    FROM screened WHERE reason IS NULL
)"""

_ENTRY_COLUMNS = "rank, track_id, artist_names, track_name, peak_rank, previous_rank"


def _chart_load_sql(table: str, columns: str) -> str:
    return f"""
    SELECT * FROM {table} stored WHERE NOT EXISTS (
        SELECT 1 FROM files WHERE table_name = '{table}' AND files.chart_date = stored.chart_date
    )
    UNION ALL
    SELECT {_ENTRY_COLUMNS}, {columns} FROM accepted WHERE table_name = '{table}'"""


LOADED_GLOBAL_WEEKLY = _chart_load_sql(
    "global_weekly_chart", "weeks_on_chart, streams, chart_date"
)

COUNTRY_WEEKLY_CHART_LOAD = f"""WITH {DOWNLOADS}
{_chart_load_sql("country_weekly_chart", "weeks_on_chart, streams, country_code, chart_date")}"""

GLOBAL_WEEKLY_CHART_LOAD = f"WITH {DOWNLOADS} {LOADED_GLOBAL_WEEKLY}"

GLOBAL_YEARLY_CHART_LOAD = f"""WITH {DOWNLOADS}
{_chart_load_sql("global_yearly_chart", "NULL, streams, chart_date::TIMESTAMP, days_on_chart")}"""

CHART_BACKFILL_RESUME = f"""WITH {DOWNLOADS},
stored AS (
    SELECT 'country_weekly_chart' AS name, chart_date::TIMESTAMP AS dated FROM country_weekly_chart
    UNION ALL SELECT 'global_weekly_chart', chart_date FROM global_weekly_chart
    UNION ALL SELECT 'global_yearly_chart', chart_date FROM global_yearly_chart
)
SELECT table_name, chart_date, chart_date + 2 AS run_date, count(DISTINCT file_name) AS files,
    count(*) - count(reason) AS rows_loaded, count(reason) AS rows_rejected,
    (SELECT count(*) FROM stored WHERE name = table_name AND dated = chart_date) AS rows_replaced
FROM files GROUP BY table_name, chart_date"""

CHART_FILE_ARCHIVE = f"""WITH {DOWNLOADS}
SELECT 'raw_data/chart/' || chart_date || '/' || file_name AS path, 'raw' AS zone, chart_date,
    count(*) AS row_count, count(nullif(source, '')) AS source_rows, NULL AS total_streams
FROM files GROUP BY chart_date, file_name
UNION ALL
SELECT 'transformed_data/chart/' || chart_date || '/' || replace(table_name[:-6], '_', '-')
        || chart_date || '.csv',
    'cleaned', chart_date, count(*) - count(reason), 0,
    {total("if(reason IS NULL, try_cast(streams AS BIGINT), 0)")}
FROM files GROUP BY chart_date, table_name"""

NAMED_SQL_LOOKUPS = """
WITH entries AS (
    SELECT table_name, country_code, chart_date::DATE AS chart_date, rank, track_id, track_name,
        artist_names, streams
    FROM (
        SELECT 'country_weekly_chart' AS table_name, * FROM country_weekly_chart
        UNION ALL BY NAME SELECT 'global_weekly_chart' AS table_name, * FROM global_weekly_chart
        UNION ALL BY NAME SELECT 'global_yearly_chart' AS table_name, * FROM global_yearly_chart
    )
),
calls(call_no, day, max_rank) AS (VALUES (1, DATE '2023-06-30', 10), (2, DATE '2023-03-16', 200))
SELECT call_no, entries.* FROM calls JOIN entries ON chart_date <= day
QUALIFY rank <= max_rank
    AND chart_date = max(chart_date) OVER (PARTITION BY call_no, table_name, country_code)
UNION ALL
SELECT 3, * FROM entries WHERE contains(track_name, chr(39))"""

CHART_DOWNLOAD_REJECTS = f"""WITH {DOWNLOADS}
SELECT file_name, downloaded_at, rank, uri, streams, reason, bad_fields
FROM screened WHERE reason IS NOT NULL"""

CHART_REVISION_DIFF = f"""WITH {DOWNLOADS},
compared AS (
    SELECT country_code, chart_date FROM files WHERE table_name = 'country_weekly_chart'
    INTERSECT SELECT country_code, chart_date FROM country_weekly_chart
),
old AS (
    SELECT country_code, chart_date, track_id, min(rank) AS old_rank, max(streams) AS old_streams
    FROM country_weekly_chart JOIN compared USING (country_code, chart_date)
    WHERE track_id IS NOT NULL GROUP BY ALL
),
new AS (
    SELECT country_code, chart_date, track_id, min(rank) AS new_rank, max(streams) AS new_streams
    FROM accepted JOIN compared USING (country_code, chart_date)
    WHERE track_id IS NOT NULL AND table_name = 'country_weekly_chart' GROUP BY ALL
)
SELECT country_code, chart_date, track_id,
    CASE WHEN old.track_id IS NULL THEN 'added' WHEN new.track_id IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    old_rank, new_rank, old_streams, new_streams
FROM old FULL JOIN new USING (country_code, chart_date, track_id)
WHERE old.track_id IS NULL OR new.track_id IS NULL
    OR old_rank IS DISTINCT FROM new_rank OR old_streams IS DISTINCT FROM new_streams"""

CHART_MISSING_WEEKS = """
WITH present AS (
    SELECT country_code AS chart, chart_date AS day FROM country_weekly_chart
    UNION SELECT 'global', chart_date FROM global_weekly_chart
    UNION SELECT 'global', NULL
),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS chart_date
    FROM present
)
SELECT chart, chart_date,
    CASE WHEN count(*) FILTER (day < chart_date) = 0 THEN 'before_first'
        WHEN count(*) FILTER (day > chart_date) = 0 THEN 'after_last' ELSE 'inside' END AS gap
FROM present, days WHERE dayname(chart_date) = 'Thursday'
GROUP BY chart, chart_date HAVING count(*) FILTER (day = chart_date) = 0"""

CHART_PREVIOUS_RANK_AUDIT = """
WITH entries AS (
    SELECT DISTINCT country_code, chart_date, track_id, rank, previous_rank
    FROM country_weekly_chart
    WHERE track_id IS NOT NULL AND chart_date IS NOT NULL AND rank IS NOT NULL
),
earlier AS (SELECT country_code, chart_date + 7 AS chart_date, track_id, rank AS was FROM entries)
SELECT country_code, chart_date, track_id, rank, previous_rank,
    coalesce(min(was), -1) AS expected_rank
FROM entries LEFT JOIN earlier USING (country_code, chart_date, track_id)
WHERE (country_code, chart_date) IN (SELECT country_code, chart_date FROM earlier)
GROUP BY country_code, chart_date, track_id, rank, previous_rank
HAVING previous_rank <> expected_rank"""

GLOBAL_STREAMS_BY_WEEK = f"""
SELECT chart_date, count(*) AS entries, count(DISTINCT track_id) AS tracks,
    {total("streams")} AS total_streams
FROM global_weekly_chart WHERE chart_date >= DATE '2022-06-30' GROUP BY chart_date"""

COUNTRY_STREAMS_BY_WEEK = f"""
SELECT *, total_streams / nullif(sum(total_streams) OVER (PARTITION BY chart_date), 0) AS share
FROM (
    SELECT country_code, chart_date, count(*) AS entries, {total("streams")} AS total_streams
    FROM country_weekly_chart WHERE chart_date >= DATE '2022-06-30' GROUP BY ALL
)"""

GLOBAL_TOP_TRACKS = f"""
SELECT track_id, row_number() OVER (ORDER BY {total("streams")} DESC, track_id)::INT AS place,
    first(track_name ORDER BY track_name IS NULL, chart_date DESC, track_name) AS track_name,
    {total("streams")} AS total_streams, count(DISTINCT chart_date) AS weeks,
    min(rank) AS best_rank
FROM global_weekly_chart WHERE chart_date >= DATE '2022-06-30' AND track_id IS NOT NULL
GROUP BY track_id QUALIFY place <= 100"""

YEARLY_TOP_ARTISTS = f"""
SELECT chart_year, artist_name,
    row_number() OVER (
        PARTITION BY chart_year ORDER BY {total("streams")} DESC, artist_name
    )::INT AS place,
    {total("streams")} AS total_streams, count(DISTINCT track_id) AS tracks
FROM (
    SELECT *, year(chart_date)::INT AS chart_year, unnest({CREDITED_NAMES}) AS artist_name
    FROM global_yearly_chart WHERE chart_date >= DATE '2017-06-30'
)
GROUP BY chart_year, artist_name QUALIFY place <= 10"""

CATALOG_SHARE_BY_COUNTRY = f"""
WITH months AS (
    SELECT country_code, date_trunc('month', chart_date)::DATE AS chart_month,
        count(*) AS entries, count(id) AS catalog_entries, {total("streams")} AS total_streams,
        {total("if(id IS NULL, 0, streams)")} AS catalog_streams,
        catalog_streams / nullif(total_streams, 0) AS stream_share
    FROM country_weekly_chart LEFT JOIN track_data ON id = track_id
    WHERE chart_date IS NOT NULL GROUP BY country_code, chart_month
)
SELECT months.*, earlier.stream_share AS prior_share
FROM months LEFT JOIN months earlier ON earlier.country_code = months.country_code
    AND earlier.chart_month + INTERVAL 1 MONTH = months.chart_month"""

CATALOG_ENTRIES = """(
    SELECT * FROM country_weekly_chart
    WHERE track_id IN (SELECT id FROM track_data) AND track_id IN (SELECT id FROM audio_data)
)"""

COUNTRY_TRACK_PREFERENCE = f"""
SELECT country_code, track_name, count(*) AS frequency,
    rank() OVER (PARTITION BY country_code ORDER BY count(*) DESC)::INT AS place
FROM {CATALOG_ENTRIES} WHERE track_name IS NOT NULL GROUP BY country_code, track_name"""

COUNTRY_ARTIST_PREFERENCE = f"""
SELECT country_code, artist_name, count(*) AS frequency, count(DISTINCT track_id) AS tracks,
    count(*) / min(entries) AS share
FROM (
    SELECT *, unnest({CREDITED_NAMES}) AS artist_name
    FROM (SELECT *, count(*) OVER (PARTITION BY country_code) AS entries FROM {CATALOG_ENTRIES})
)
GROUP BY country_code, artist_name"""

GENRE_STREAMS_BY_COUNTRY = f"""
SELECT country_code, genre, count(*) AS entries, {total("streams")} AS total_streams,
    count(DISTINCT artist_id) AS artists
FROM country_weekly_chart JOIN {PRIMARY_ARTISTS} USING (track_id)
JOIN (SELECT DISTINCT id AS artist_id, unnest(genres) AS genre FROM artist_data) USING (artist_id)
WHERE genre IS NOT NULL GROUP BY country_code, genre"""

_VALID_ENTRIES = (
    "(FROM country_weekly_chart WHERE track_id IS NOT NULL AND chart_date IS NOT NULL)"
)

COUNTRY_TASTE_OVERLAP = f"""
WITH pairs AS (SELECT DISTINCT country_code, track_id, chart_date FROM {_VALID_ENTRIES}),
sizes AS (SELECT country_code, count(*) AS size FROM pairs GROUP BY country_code),
common AS (
    SELECT a.country_code AS one, b.country_code AS other, count(*) AS size
    FROM pairs a JOIN pairs b USING (track_id, chart_date) GROUP BY ALL
)
SELECT a.country_code AS country_a, b.country_code AS country_b,
    coalesce(common.size, 0) AS shared_pairs, a.size + b.size - shared_pairs AS all_pairs,
    shared_pairs / all_pairs AS overlap
FROM sizes a JOIN sizes b ON a.country_code < b.country_code
LEFT JOIN common ON one = a.country_code AND other = b.country_code"""

GLOBAL_HISTORY = """(
    SELECT track_id, streams, peak_rank, rank, chart_date FROM global_weekly_chart
    UNION ALL SELECT track_id, streams, peak_rank, rank, chart_date::DATE FROM global_yearly_chart
)"""

ARTIST_BEST_RANK = f"""
SELECT artist_id, artist_name, min(peak_rank) AS best_peak_rank, min(rank) AS best_rank,
    first(chart_date ORDER BY rank, chart_date) FILTER (rank IS NOT NULL) AS best_rank_date,
    count(DISTINCT history.track_id) AS charted_tracks
FROM {ARTIST_NAMES} JOIN {PRIMARY_ARTISTS} USING (artist_id)
LEFT JOIN {GLOBAL_HISTORY} history USING (track_id)
GROUP BY artist_id, artist_name"""

ARTIST_RANK_TREND = f"""
SELECT *, lag(chart_date) OVER dates AS prior_date, lag(rank) OVER dates AS prior_rank,
    prior_rank - rank AS rank_change
FROM (
    SELECT track_id, chart_date, artist_id, min(rank) AS rank
    FROM {GLOBAL_HISTORY} JOIN {PRIMARY_ARTISTS} USING (track_id)
    WHERE rank IS NOT NULL AND chart_date IS NOT NULL AND artist_id IN (SELECT id FROM artist_data)
    GROUP BY ALL
)
WINDOW dates AS (PARTITION BY track_id ORDER BY chart_date)"""

ARTIST_ROLLING_STREAMS = f"""
WITH weeks AS (
    SELECT artist_id, country_code, chart_date, {total("streams")} AS week_streams
    FROM {_VALID_ENTRIES} JOIN {PRIMARY_ARTISTS} USING (track_id) GROUP BY ALL
)
SELECT weeks.*,
    {total("if(past.chart_date >= weeks.chart_date - 27, past.week_streams, 0)")}
        AS four_week_streams,
    {total("past.week_streams")} AS running_streams
FROM weeks JOIN weeks past USING (artist_id, country_code)
WHERE past.chart_date <= weeks.chart_date GROUP BY ALL"""

ALBUM_CHART_PERFORMANCE = f"""
SELECT album.id AS album_id, album_type, release_date, count(DISTINCT track.id) AS stored_tracks,
    count(DISTINCT track_id) AS charted_tracks, count(DISTINCT country_code) AS countries,
    {total("streams")} AS total_streams, min(rank) AS best_rank,
    min(chart_date) AS first_chart_date,
    if(release_date_precision = 'day', first_chart_date - release_date, NULL)::INT AS days_to_chart
FROM album_data album LEFT JOIN track_data track ON track.album_id = album.id
LEFT JOIN country_weekly_chart ON track_id = track.id
GROUP BY album.id, album_type, release_date, release_date_precision"""

TRACK_CHART_RUNS = f"""
WITH dates AS (
    SELECT country_code, track_id, chart_date, min(rank) AS rank FROM {_VALID_ENTRIES} GROUP BY ALL
),
marked AS (
    SELECT *, chart_date - lag(chart_date) OVER (
        PARTITION BY country_code, track_id ORDER BY chart_date
    ) AS pause FROM dates
),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 7) OVER (
        PARTITION BY country_code, track_id ORDER BY chart_date
    )::INT AS run_no FROM marked
)
SELECT country_code, track_id, run_no, min(chart_date) AS first_date,
    max(chart_date) AS last_date, count(*) AS weeks,
    first(rank ORDER BY chart_date) AS entry_rank, min(rank) AS best_rank
FROM numbered GROUP BY ALL"""

TRACK_COUNTRY_SPREAD = f"""
WITH days AS (
    SELECT track_id, chart_date, list_sort(list(DISTINCT country_code)) AS present
    FROM {_VALID_ENTRIES} GROUP BY ALL
),
tracks AS (
    SELECT track_id, min(chart_date) AS first_date,
        first(present ORDER BY chart_date) AS first_countries, max(len(present)) AS widest_reach,
        first(chart_date ORDER BY len(present) DESC, chart_date) AS widest_date
    FROM days GROUP BY track_id
),
arrivals AS (SELECT track_id, country_code, min(chart_date) AS arrival FROM {_VALID_ENTRIES} GROUP BY ALL)
SELECT track_id, first_date, first_countries, count(*) AS countries,
    avg(arrival - first_date) AS mean_delay_days, widest_reach, widest_date
FROM tracks JOIN arrivals USING (track_id) GROUP BY ALL"""
