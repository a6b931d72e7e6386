"""Expected results of the catalog queries, expressed in DuckDB SQL."""

OBJECTS = """
opened AS (
    SELECT *, json_extract(if(status_code = 200 AND json_valid(body), body, '{}'),
        CASE endpoint
            WHEN 'artist_search' THEN '$.artists.items'
            WHEN 'artist_albums' THEN '$.items'
            WHEN 'album_tracks' THEN '$.albums'
            WHEN 'audio_features' THEN '$.audio_features'
            WHEN 'famous_audio' THEN '$.audio_features'
        END) AS found,
        if(json_type(found) = 'ARRAY', json_extract(found, '$[*]'), NULL) AS elements
    FROM api_responses
),
listed AS (
    SELECT run_date, endpoint, response_id, requested_ids, unnest(elements) AS object,
        generate_subscripts(elements, 1) AS place
    FROM opened
),
nested AS (
    SELECT run_date, endpoint, response_id, place,
        string_split(requested_ids, ',')[place] AS album_id,
        if(endpoint = 'album_tracks', json_extract(object, '$.tracks.items[*]'), [object]) AS inside
    FROM listed
),
delivered AS (
    SELECT *, json_extract_string(object, '$.id') AS id
    FROM (
        SELECT * EXCLUDE (inside), unnest(inside) AS object, generate_subscripts(inside, 1) AS slot
        FROM nested
    )
    WHERE id IS NOT NULL
),
kept AS (
    SELECT * FROM delivered WHERE CASE endpoint
        WHEN 'album_tracks' THEN album_id IS NOT NULL
        WHEN 'artist_search' THEN list_has_any(json_extract_string(object, '$.genres[*]'), [
            'k-pop', 'k-pop girl group', 'k-pop boy group', 'k-rap', 'korean r&b', 'korean pop',
            'korean ost', 'korean city pop', 'classic k-pop', 'korean singer-songwriter'
        ])
        ELSE true
    END
),
winners AS (
    SELECT * FROM kept QUALIFY row_number() OVER (
        PARTITION BY run_date, endpoint, id ORDER BY response_id DESC, place DESC, slot DESC
    ) = 1
)"""

_ARTISTS_TYPE = '[{"id": "VARCHAR", "name": "VARCHAR"}]'
_IMAGES_TYPE = '[{"height": "INTEGER", "url": "VARCHAR", "width": "INTEGER"}]'
_STRING_ARRAY_TYPE = '["VARCHAR"]'


def members(data_type: str, *field_names: str, **json_paths: str) -> str:
    """Build SQL to extract ``object`` fields as ``data_type``, by name or as ``column=path``."""
    json_schema = data_type if data_type.startswith("[") else f'"{data_type}"'
    return ", ".join(
        f"json_transform(json_extract(object, '$.{path}'), '{json_schema}') AS \"{column}\""
        for column, path in ({name: name for name in field_names} | json_paths).items()
    )


_LINK_COLUMNS = f"""{members("VARCHAR", external_url="external_urls.web")},
    {members("VARCHAR", "href", "type", "uri")}"""

ARTIST_PROFILE = f"""{members("VARCHAR", "name")}, {members(_STRING_ARRAY_TYPE, "genres")},
    {members("INTEGER", "popularity")}, {members("BIGINT", followers_total="followers.total")}"""

_AUDIO_COLUMNS = f"""id, {members("DOUBLE", "danceability", "energy")}, {members("INTEGER", "key")},
    {members("DOUBLE", "loudness")}, {members("INTEGER", "mode")},
    {members("DOUBLE", "speechiness", "acousticness", "instrumentalness", "liveness")},
    {members("DOUBLE", "valence", "tempo")},
    {members("VARCHAR", "type", "uri", "track_href", "analysis_url")},
    {members("INTEGER", "duration_ms", "time_signature")}"""

_RUN_DATE_FILTER = "run_date = DATE '2023-07-08'"

CATALOG_ARTIST_LOAD = f"""WITH {OBJECTS}
SELECT * FROM artist_data
UNION ALL
SELECT id, {ARTIST_PROFILE}, {members("VARCHAR", followers_href="followers.href")},
    {members(_IMAGES_TYPE, "images")}, {_LINK_COLUMNS}
FROM winners WHERE endpoint = 'artist_search'"""

CATALOG_ALBUM_LOAD = rf"""WITH {OBJECTS}
SELECT id, {members("VARCHAR", "name", "album_group", "album_type")},
    {members(_ARTISTS_TYPE, "artists")}, {members(_STRING_ARRAY_TYPE, "available_markets")},
    CASE WHEN regexp_full_match(released, '\d\d\d\d(-\d\d)?(-\d\d)?') AND released >= '0001'
        THEN try_cast(left(released || '-01-01', 10) AS DATE) END AS release_date,
    {members("VARCHAR", "release_date_precision")}, {members("INTEGER", "total_tracks")},
    {members(_IMAGES_TYPE, "images")}, {_LINK_COLUMNS}
FROM (SELECT *, {members("VARCHAR", released="release_date")} FROM winners)
WHERE endpoint = 'artist_albums' AND {_RUN_DATE_FILTER}"""

CATALOG_TRACK_LOAD = f"""WITH {OBJECTS}
SELECT id, {members("VARCHAR", "name")}, album_id, {members(_ARTISTS_TYPE, "artists")},
    {members(_STRING_ARRAY_TYPE, "available_markets")},
    {members("INTEGER", "disc_number", "track_number", "duration_ms")},
    {members("BOOLEAN", "explicit", "is_local")}, {members("VARCHAR", "preview_url")}, {_LINK_COLUMNS}
FROM winners WHERE endpoint = 'album_tracks' AND {_RUN_DATE_FILTER}"""

CATALOG_AUDIO_LOAD = f"""WITH {OBJECTS}
SELECT {_AUDIO_COLUMNS} FROM winners WHERE endpoint = 'audio_features' AND {_RUN_DATE_FILTER}"""

FAMOUS_TRACK_IDS = """
SELECT track_id FROM global_weekly_chart WHERE track_id IS NOT NULL
GROUP BY track_id HAVING min(rank) <= 10 ORDER BY track_id LIMIT 100"""

FAMOUS_TRACK_AUDIO_LOAD = f"""WITH {OBJECTS}
SELECT * FROM global_famous_audio_data
UNION ALL
SELECT {_AUDIO_COLUMNS}, run_date FROM winners
WHERE endpoint = 'famous_audio' AND {_RUN_DATE_FILTER} AND id IN ({FAMOUS_TRACK_IDS})"""

CATALOG_REFRESH = f"""WITH {OBJECTS},
loads AS (
    SELECT run_date, table_name, count(id) AS objects, count(DISTINCT id) AS rows_loaded
    FROM (SELECT DISTINCT run_date FROM api_responses)
    CROSS JOIN (VALUES
        ('artist_data', 'artist_search'), ('album_data', 'artist_albums'),
        ('track_data', 'album_tracks'), ('audio_data', 'audio_features')
    ) AS targets(table_name, endpoint)
    LEFT JOIN kept USING (run_date, endpoint) GROUP BY run_date, table_name
)
SELECT *, if(
    table_name = 'artist_data',
    (SELECT count(*) FROM artist_data)
        + sum(rows_loaded) OVER (PARTITION BY table_name ORDER BY run_date),
    rows_loaded
)::BIGINT AS table_rows
FROM loads"""

# The formatting of object_json is unspecified, so it must be compared as parsed JSON.
EXPORTED_OBJECTS = f"""WITH {OBJECTS}
SELECT kind, run_date, id, kind || '/' || run_date || '/' || id || '.json' AS path,
    count(*) AS writes, max(response_id) AS response_id,
    last(object ORDER BY response_id, place)::VARCHAR AS object_json
FROM kept JOIN (VALUES
    ('albums', 'artist_albums'), ('audio_features', 'audio_features'),
    ('global_famous_audio_features', 'famous_audio')
) AS kinds(kind, endpoint) USING (endpoint)
GROUP BY kind, run_date, id"""

CATALOG_REFETCH_LIST = f"""WITH {OBJECTS}
SELECT run_date, endpoint, requested_id, count(*) AS attempts
FROM (
    SELECT run_date, endpoint, unnest(string_split(requested_ids, ',')) AS requested_id,
        unnest(elements) AS answer
    FROM opened WHERE endpoint IN ('album_tracks', 'audio_features', 'famous_audio')
)
WHERE requested_id <> '' GROUP BY run_date, endpoint, requested_id
HAVING count(*) FILTER (json_type(answer) <> 'NULL') = 0"""

CATALOG_TRACK_CHANGES = f"""WITH {OBJECTS},
new AS (
    SELECT id, {members("VARCHAR", "name")}, {members("INTEGER", "duration_ms")},
        {members("BOOLEAN", "explicit")}, {members(_STRING_ARRAY_TYPE, "available_markets")}
    FROM delivered WHERE endpoint = 'album_tracks' AND {_RUN_DATE_FILTER}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, place DESC, slot DESC) = 1
)
SELECT id,
    CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    list_filter([
        if(old.available_markets IS DISTINCT FROM new.available_markets, 'available_markets', ''),
        if(old.duration_ms IS DISTINCT FROM new.duration_ms, 'duration_ms', ''),
        if(old.explicit IS DISTINCT FROM new.explicit, 'explicit', ''),
        if(old.name IS DISTINCT FROM new.name, 'name', '')
    ], lambda field: field <> '' AND old.id = new.id) AS changed_fields,
    old.name AS old_name, new.name AS new_name
FROM track_data old FULL JOIN new USING (id)
WHERE change <> 'changed' OR len(changed_fields) > 0"""

API_RESPONSE_REJECTS = f"""WITH {OBJECTS},
unusable AS (
    SELECT response_id, count(*)::INT AS bad_count FROM listed
    WHERE if(
        endpoint = 'album_tracks',
        json_type(object, '$.tracks.items') IS DISTINCT FROM 'ARRAY',
        json_extract_string(object, '$.id') IS NULL
    )
    GROUP BY response_id
)
SELECT response_id, run_date, endpoint, status_code,
    CASE WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
        WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
        WHEN elements IS NULL THEN 'no_list'
        WHEN bad_count > 0 THEN 'bad_elements' END AS reason,
    bad_count
FROM opened LEFT JOIN unusable USING (response_id) WHERE reason IS NOT NULL"""

CATALOG_ORPHANS = " UNION ALL ".join(
    f"""
    SELECT '{check_name}' AS check_name, missing_id, count(DISTINCT id) AS referrers
    FROM (SELECT id, {foreign_key} AS missing_id FROM {source_table})
    WHERE missing_id IS NOT NULL AND missing_id NOT IN (SELECT {target_key} FROM {target_table})
    GROUP BY missing_id"""
    for check_name, source_table, foreign_key, target_table, target_key in (
        ("track_album", "track_data", "album_id", "album_data", "id"),
        ("track_artist", "track_data", "unnest(artists).id", "artist_data", "id"),
        ("album_artist", "album_data", "unnest(artists).id", "artist_data", "id"),
        ("track_audio", "track_data", "id", "audio_data", "id"),
        ("audio_track", "audio_data", "id", "track_data", "id"),
        ("album_tracks", "album_data", "id", "track_data", "album_id"),
    )
)
