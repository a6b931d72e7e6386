"""DuckDB SQL equivalents of the audio queries."""

from chartroom.functions.sql import (
    ARTIST_NAMES,
    PRIMARY_ARTISTS,
    SCALED_FEATURES,
    format_per_feature,
)
from chartroom.plans.analytics.sql import (
    COUNTRY_AUDIO_SUMMARY,
    POPULAR_AUDIO_SUMMARY,
    POPULAR_CATALOG_AUDIO_SUMMARY,
)

TRACK_AUDIO = f"(SELECT id AS track_id, {SCALED_FEATURES} FROM audio_data)"

_MEANS = format_per_feature("avg({0}) AS {0}")

COUNTRY_AUDIO_PROFILE = f"""
SELECT country_code, count(*) AS entries, {_MEANS}
FROM ({COUNTRY_AUDIO_SUMMARY}) GROUP BY country_code"""

COHORT_AUDIO_PROFILE = f"""
WITH famous AS ({POPULAR_AUDIO_SUMMARY}), famous_catalog AS ({POPULAR_CATALOG_AUDIO_SUMMARY}),
catalog AS ({COUNTRY_AUDIO_SUMMARY})
""" + " UNION ALL ".join(
    format_per_feature(
        f"""SELECT '{cohort}' AS cohort, '{{0}}' AS feature, count({{0}}) AS value_count,
            avg({{0}}) AS mean_value FROM {cohort}""",
        " UNION ALL ",
    )
    for cohort in ("famous", "famous_catalog", "catalog")
)

ARTIST_AUDIO_PROFILE = f"""
SELECT artist_id, artist_name, count(*) AS tracks, {_MEANS}
FROM {ARTIST_NAMES} JOIN {PRIMARY_ARTISTS} USING (artist_id) JOIN {TRACK_AUDIO} USING (track_id)
GROUP BY artist_id, artist_name"""

FINITE_FEATURE_VALUES = format_per_feature(
    f"""SELECT track_id, '{{0}}' AS feature, if(isfinite({{0}}), {{0}}, NULL) AS x
    FROM {TRACK_AUDIO}""",
    " UNION ALL ",
)

AUDIO_STREAM_CORRELATION = f"""
WITH success AS (
    SELECT country_code, track_id, ln(sum(streams)) AS y
    FROM country_weekly_chart WHERE streams > 0 GROUP BY ALL
)
SELECT country_code, feature, count(x) AS tracks,
    CASE WHEN count(x) >= 3 AND count(DISTINCT x) > 1
        AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1 THEN corr(x, y) END AS correlation
FROM success JOIN ({FINITE_FEATURE_VALUES}) USING (track_id) GROUP BY country_code, feature"""
