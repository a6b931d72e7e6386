"""DuckDB SQL equivalents of the collaboration queries."""

_NETWORK_CTES = """
listed AS (
    SELECT track_id, credit.id AS artist_id, credit.name
    FROM (SELECT id AS track_id, unnest(artists) AS credit FROM track_data)
    WHERE credit.id IS NOT NULL
),
nodes AS (
    SELECT artist_id, min(name) AS artist_name, count(DISTINCT track_id) AS tracks
    FROM listed GROUP BY artist_id
),
arcs AS (
    SELECT one.artist_id, other.artist_id AS partner, count(DISTINCT track_id) AS weight
    FROM listed one JOIN listed other USING (track_id)
    WHERE one.artist_id <> other.artist_id GROUP BY ALL
)"""

COLLAB_EDGES = f"""WITH {_NETWORK_CTES}
SELECT artist_id AS artist_a, partner AS artist_b, weight AS tracks
FROM arcs WHERE artist_id < partner"""

COLLAB_NODES = f"""WITH {_NETWORK_CTES}
SELECT artist_id, artist_name, tracks, count(partner) AS degree,
    coalesce(sum(weight), 0)::BIGINT AS weighted_degree,
    first(partner ORDER BY weight DESC, partner) AS top_partner
FROM nodes LEFT JOIN arcs USING (artist_id) GROUP BY ALL"""

COLLAB_TRIANGLES = f"""WITH {_NETWORK_CTES},
degrees AS (
    SELECT artist_id, count(partner) AS degree
    FROM nodes LEFT JOIN arcs USING (artist_id) GROUP BY artist_id
),
closed AS (
    SELECT one.artist_id, count(*) AS pairs
    FROM arcs one JOIN arcs other ON one.artist_id = other.artist_id AND one.partner < other.partner
    JOIN arcs across ON across.artist_id = one.partner AND across.partner = other.partner
    GROUP BY one.artist_id
)
SELECT artist_id, degree, coalesce(pairs, 0) AS triangles,
    if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS clustering
FROM degrees LEFT JOIN closed USING (artist_id)"""

COLLAB_COMPONENTS = f"""WITH RECURSIVE {_NETWORK_CTES},
reached AS (
    SELECT artist_id, artist_id AS origin FROM nodes
    WHERE artist_id NOT IN (SELECT artist_id FROM arcs WHERE partner < artist_id)
    UNION
    SELECT partner, origin FROM reached JOIN arcs USING (artist_id) WHERE origin < partner
)
SELECT artist_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY artist_id"""

COLLAB_HOPS_FROM_TOP_ARTIST = f"""WITH RECURSIVE {_NETWORK_CTES},
reached(artist_id, hops, via) USING KEY (artist_id) AS (
    (
        SELECT id, 0, NULL::VARCHAR FROM artist_data JOIN nodes ON id = artist_id
        WHERE followers_total IS NOT NULL ORDER BY followers_total DESC, id LIMIT 1
    )
    UNION ALL
    SELECT partner, min(hops) + 1, min(artist_id) FROM reached JOIN arcs USING (artist_id)
    WHERE partner NOT IN (SELECT artist_id FROM recurring.reached) GROUP BY partner
)
SELECT artist_id, hops, via FROM nodes LEFT JOIN reached USING (artist_id)"""
