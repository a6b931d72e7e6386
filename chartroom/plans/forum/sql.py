"""DuckDB reference SQL for the forum queries."""

from chartroom.functions.sql import (
    PRIMARY_ARTISTS,
    clean_text,
    space_padded_words,
    total,
    utc_time,
    words,
)

LISTED_POSTS = """(
    SELECT *, run_date::VARCHAR || list_position(['hot', 'new', 'top'], type) AS batch
    FROM forum_posts WHERE type IN ('hot', 'new', 'top')
)"""

NOT_REMOVED_FILTER = "coalesce(body NOT IN ('[removed]', '[deleted]'), true)"

LATEST_POSTS = (
    "(FROM forum_posts QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY id))"
)

DISTINCT_COMMENTS = f"(SELECT DISTINCT post_id, created, body FROM forum_comments WHERE {NOT_REMOVED_FILTER})"

LISTED_COMMENTS = f"""(
    SELECT fetch_id, type, batch, comment.* FROM {LISTED_POSTS} post
    JOIN forum_comments comment ON post_id = id AND comment.run_date = post.run_date
)"""


def drop_superseded_sql(relation: str, key: str) -> str:
    """Build a subquery that drops rows whose key appears more than once in any later batch."""
    return f"""(
        SELECT * FROM {relation} own WHERE NOT EXISTS (
            SELECT 1 FROM (SELECT {key}, batch FROM {relation} GROUP BY ALL HAVING count(*) > 1) later
            WHERE later.{key} = own.{key} AND later.batch > own.batch
        )
    )"""


FORUM_POSTS_LOAD = f"""
SELECT type, {clean_text("title")} AS title, score, id, forum, url, num_comments,
    {clean_text("body")} AS body, {utc_time("created")} AS created
FROM {drop_superseded_sql(LISTED_POSTS, "id")}"""

FORUM_COMMENTS_LOAD = f"""
WITH standing AS (FROM {LISTED_COMMENTS} WHERE {NOT_REMOVED_FILTER})
SELECT type, post_id, {clean_text("body")} AS body, {utc_time("created")} AS created
FROM {drop_superseded_sql("standing", "post_id")}"""

FORUM_DAILY_RUN = f"""
WITH ids AS (SELECT run_date, type, id, count(*) AS copies FROM {LISTED_POSTS} GROUP BY ALL),
threads AS (
    SELECT run_date, type, post_id AS id, count(*) AS taken, count(*) FILTER ({NOT_REMOVED_FILTER}) AS kept
    FROM {LISTED_COMMENTS} GROUP BY ALL
)
SELECT run_date, type, {total("copies")} AS posts, count(*) FILTER (copies > 1) AS repeated_ids,
    {total("kept")} AS comments, {total("taken - kept")} AS removed_comments,
    count(*) FILTER (kept > 1) AS replaced_threads
FROM ids LEFT JOIN threads USING (run_date, type, id) GROUP BY run_date, type"""

# A fixed offset is safe: Seoul has been on UTC+9 with no daylight saving time since 1988.
FORUM_LISTING_LIMIT = f"""
SELECT fetch_id, run_date, forum, type,
    row_number() OVER (PARTITION BY run_date, forum, type ORDER BY fetch_id)::INT AS place, id,
    strftime({utc_time("created")} + INTERVAL 9 HOUR, '%Y-%m-%d_%H:%M:%S') AS created_local
FROM {LISTED_POSTS} QUALIFY place <= 1000"""

FORUM_POSTS_UPSERT = f"""
SELECT id, last(title ORDER BY fetch_id) AS title, last(body ORDER BY fetch_id) AS body,
    last(score ORDER BY fetch_id) AS score, last(num_comments ORDER BY fetch_id) AS num_comments,
    min(run_date) AS first_run_date, max(run_date) AS last_run_date,
    list_sort(list(DISTINCT type)) AS listings
FROM {LISTED_POSTS} GROUP BY id"""

FORUM_COMMENTS_UPSERT = f"""
SELECT DISTINCT post_id, run_date, body, {utc_time("created")} AS created
FROM (FROM forum_comments QUALIFY run_date = max(run_date) OVER (PARTITION BY post_id))
WHERE {NOT_REMOVED_FILTER}"""

POST_WORD_COUNTS = f"""
SELECT word, count(*) AS occurrences, count(*) FILTER (in_title) AS title_occurrences,
    count(DISTINCT id) AS posts
FROM (
    SELECT id, true AS in_title, unnest({words("title")}) AS word FROM {LATEST_POSTS}
    UNION ALL SELECT id, false, unnest({words("body")}) FROM {LATEST_POSTS}
)
GROUP BY word"""

_COMMENT_WORDS = f"""(
    SELECT number, post_id, created, unnest({words("body")}) AS word
    FROM (SELECT *, row_number() OVER () AS number FROM {DISTINCT_COMMENTS})
)"""

COMMENT_TOP_WORDS = f"""
SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS place,
    count(*) AS occurrences, count(DISTINCT number) AS comments, count(DISTINCT post_id) AS posts
FROM {_COMMENT_WORDS} GROUP BY word QUALIFY place <= 500"""

FORUM_RISING_WORDS = f"""
WITH weeks AS (
    SELECT date_trunc('week', {utc_time("created")})::DATE AS week_start, word,
        count(DISTINCT number) AS comments
    FROM {_COMMENT_WORDS} WHERE created IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT weeks.*, coalesce(earlier.comments, 0) AS prior_comments,
        (weeks.comments + 1) / (prior_comments + 1) AS growth
    FROM weeks LEFT JOIN weeks earlier
        ON earlier.word = weeks.word AND earlier.week_start = weeks.week_start - 7
)
SELECT week_start, word,
    row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, word)::INT AS place,
    comments, prior_comments, growth
FROM compared WHERE comments >= 3 AND growth > 1 QUALIFY place <= 10"""

FETCHED_WORD_COUNTS = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest({words("body")}) AS word FROM forum_comments WHERE {NOT_REMOVED_FILTER}) GROUP BY word"""

FORUM_THREAD_ENGAGEMENT = f"""
SELECT id AS post_id, score, num_comments, count(post_id) AS comments,
    count(*) FILTER (delay < 86400) AS first_day_comments, min(delay) AS first_delay,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay
FROM (
    SELECT id, score, num_comments, post_id,
        if(comment.created >= post.created, comment.created - post.created, NULL) AS delay
    FROM {LATEST_POSTS} post LEFT JOIN {DISTINCT_COMMENTS} comment ON post_id = id
)
GROUP BY id, score, num_comments"""

_ARTIST_PHRASES = f"""(
    SELECT DISTINCT id AS artist_id, {space_padded_words("name")} AS phrase FROM artist_data
    WHERE trim(phrase) <> ''
)"""

ARTIST_FORUM_MENTIONS = f"""
WITH texts AS MATERIALIZED (SELECT *, {space_padded_words("body")} AS said FROM {DISTINCT_COMMENTS}),
mentions AS (
    SELECT DISTINCT artist_id, post_id, created, body
    FROM texts JOIN {_ARTIST_PHRASES} ON contains(said, phrase)
)
SELECT artist_id, count(post_id) AS comments, count(DISTINCT post_id) AS posts
FROM (SELECT DISTINCT id AS artist_id FROM artist_data) LEFT JOIN mentions USING (artist_id)
GROUP BY artist_id"""

ARTIST_BUZZ_AND_STREAMS = f"""
WITH titles AS MATERIALIZED (SELECT *, {space_padded_words("title")} AS said FROM {LATEST_POSTS}),
events AS (
    SELECT DISTINCT artist_id, {utc_time("created")}::DATE AS day, id, score, NULL AS streams
    FROM titles JOIN {_ARTIST_PHRASES} ON contains(said, phrase)
    UNION ALL
    SELECT artist_id, chart_date, NULL, NULL, streams
    FROM global_weekly_chart JOIN {PRIMARY_ARTISTS} USING (track_id)
    WHERE artist_id IN (SELECT id FROM artist_data)
)
SELECT artist_id, day + ((11 - isodow(day)) % 7)::INT AS week_end, count(id) AS posts,
    {total("score")} AS total_score, {total("streams")} AS streams
FROM events WHERE day IS NOT NULL GROUP BY ALL"""
