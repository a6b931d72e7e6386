"""Tests for catalog loads, raw zone object exports and request batching."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from chartroom import Lake
from chartroom.errors import MissingInputError
from chartroom.plans.catalog import sql
from chartroom.plans.catalog.loads import (
    load_famous_audio,
    load_object_files,
    load_objects,
    refresh_catalog,
)
from chartroom.plans.catalog.objects import (
    ARTISTS,
    AUDIO,
    EXPORTED_KINDS,
    TRACKS,
    export_objects,
    read_exported_objects,
)
from chartroom.plans.catalog.requests import (
    catalog_request_batches,
    select_famous_tracks,
)
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    assert_same_rows,
    collect_records,
    run_sql,
    collect_tuples,
    write_file,
)

FIRST, SECOND = date(2023, 7, 1), date(2023, 7, 8)


def response(response_id, endpoint, body, requested_ids=None):
    return {
        "response_id": response_id,
        "run_date": SECOND,
        "fetched_at": datetime(2023, 7, 8),
        "endpoint": endpoint,
        "requested_ids": requested_ids,
        "status_code": 200,
        "body": body if isinstance(body, str) else json.dumps(body),
    }


def test_artist_load_creates_table_and_is_idempotent(spark, tmp_path):
    artists = [
        {"id": "a", "genres": ["x", "k-pop"]},
        {"id": "b", "genres": [None, "K-Pop"]},
    ]
    # The second body is intentionally truncated.
    bodies = [{"artists": {"items": artists}}, '{"artists": {"items": [{"id":']
    responses = [response(i, "artist_search", body) for i, body in enumerate(bodies)]
    write_file(tmp_path / "api_responses.parquet", "api_responses", responses)
    lake = Lake(spark, tmp_path)

    for _ in range(2):
        assert load_objects(lake, ARTISTS, SECOND)["table_rows"] == 1
    assert collect_tuples(lake.read("artist_data"), "id") == [("a",)]
    quarantine_df = lake.table(ARTISTS.quarantine).read()
    assert collect_tuples(quarantine_df, "body", "reason") == [(bodies[1], "bad_json")]
    (raw_file,) = tmp_path.glob(f"raw/artists/*/run_date={SECOND}/part-*")
    assert json.loads(raw_file.read_text())["object"] == artists[0]


def test_tracks_get_requested_album_id_by_position(lake_of, caplog):
    def make_album(track_id):
        return {"id": "stated", "tracks": {"items": [{"id": track_id}]}}

    body = {
        "albums": [
            make_album("t1"),
            None,
            {"id": "l3"},
            make_album("t4"),
            make_album("unrequested"),
        ]
    }
    lake = lake_of(
        api_responses=[response(1, "album_tracks", body, "l1,l2,l3,l4")],
        track_data=[{"id": "old", "album_id": "l0"}],
    )
    load_objects(lake, TRACKS, SECOND)
    assert collect_tuples(lake.read("track_data"), "id", "album_id") == [
        ("t1", "l1"),
        ("t4", "l4"),
    ]
    assert collect_tuples(lake.table(TRACKS.quarantine).read(), "bad_count") == [(2,)]
    assert "'bad_elements': 2" in caplog.text


def test_type_mismatch_nulls_only_affected_field(lake_of):
    features = [
        {"tempo": "fast", "key": [1], "id": "a", "energy": 1},
        5,
        {"id": "b", "tempo": 99},
    ]
    lake = lake_of(
        api_responses=[response(1, "audio_features", {"audio_features": features})]
    )
    load_objects(lake, AUDIO, SECOND)
    loaded_rows = collect_tuples(lake.read("audio_data"), "id", "tempo", "energy")
    assert loaded_rows == [("a", None, 1.0), ("b", 99.0, None)]


def test_loads_objects_from_individual_json_files(lake_of, tmp_path):
    lake = lake_of()
    input_dir = tmp_path / "objects" / "tracks" / str(SECOND)
    with pytest.raises(MissingInputError):
        load_object_files(lake, TRACKS, SECOND, tmp_path / "objects")

    input_dir.mkdir(parents=True)
    track = {"name": "Up", "album_id": "l1", "external_urls": {"web": "w"}}
    (input_dir / "t1.json").write_text(json.dumps(track, indent=2))
    # This file is intentionally truncated.
    (input_dir / "t2.json").write_text('{"id":')
    load_object_files(lake, TRACKS, SECOND, tmp_path / "objects")

    loaded_rows = collect_tuples(
        lake.read("track_data"), "id", "name", "album_id", "external_url"
    )
    assert loaded_rows == [("t1", "Up", "l1", "w")]
    assert collect_tuples(lake.table(TRACKS.quarantine).read(), "requested_ids") == [
        ("t2",)
    ]


def test_resumed_refresh_skips_completed_loads(lake_of, stopped_at):
    lake = lake_of(**EdgeCaseTableGenerator(seed=3).tables())
    with stopped_at("tables/track_data", commit=2):
        refresh_catalog(lake)

    report_df = refresh_catalog(lake)

    assert_same_rows(
        collect_records(report_df), run_sql(sql.CATALOG_REFRESH, lake.root.path)
    )
    for table_name, query in {
        "artist_data": sql.CATALOG_ARTIST_LOAD,
        "album_data": sql.CATALOG_ALBUM_LOAD,
        "track_data": sql.CATALOG_TRACK_LOAD,
        "audio_data": sql.CATALOG_AUDIO_LOAD,
    }.items():
        assert lake.table(table_name).version == 2
        assert_same_rows(
            collect_records(lake.read(table_name)), run_sql(query, lake.root.path)
        )


def test_late_or_missing_run_does_not_overwrite_catalog(lake_of):
    def make_audio_response(response_id, run_date, track_id):
        body = {"audio_features": [{"id": track_id}]}
        return response(response_id, "audio_features", body) | {"run_date": run_date}

    lake = lake_of(
        api_responses=[
            make_audio_response(1, FIRST, "old"),
            make_audio_response(2, SECOND, "new"),
        ]
    )
    refresh_catalog(lake, SECOND)
    refresh_catalog(lake, FIRST)
    with pytest.raises(MissingInputError):
        refresh_catalog(lake, date(2023, 7, 15))
    assert collect_tuples(lake.read("audio_data"), "id") == [("new",)]


def test_famous_audio_load_requires_track_and_features_and_is_idempotent(lake_of):
    responses = [
        response(1, "famous_audio", {"audio_features": [{"id": "a"}, {"id": "b"}]})
    ]
    chart_rows = [{"track_id": "a", "rank": 10}, {"track_id": "b", "rank": 11}]
    with pytest.raises(MissingInputError, match="no track"):
        load_famous_audio(
            lake_of(api_responses=responses, global_weekly_chart=chart_rows[1:]), SECOND
        )

    lake = lake_of(api_responses=responses, global_weekly_chart=chart_rows)
    with pytest.raises(MissingInputError, match="no object"):
        load_famous_audio(lake, FIRST)
    for _ in range(2):
        load_famous_audio(lake, SECOND)
    assert collect_tuples(
        lake.read("global_famous_audio_data"), "id", "recorded_at"
    ) == [("a", SECOND)]


def test_famous_tracks_are_limited_to_100_smallest_ids(lake_of):
    chart_rows = [{"track_id": f"{i:03}", "rank": 1} for i in reversed(range(150))]
    famous_tracks_df = select_famous_tracks(
        lake_of(global_weekly_chart=chart_rows * 2).read("global_weekly_chart")
    )
    assert collect_tuples(famous_tracks_df) == [(f"{i:03}",) for i in range(100)]


def test_export_preserves_full_objects_and_overwrites_on_rerun(lake_of):
    def parse_object_json(rows):
        return [row | {"object_json": json.loads(row["object_json"])} for row in rows]

    lake = lake_of(**EdgeCaseTableGenerator(seed=4).tables())
    export_objects(lake, [FIRST, SECOND], EXPORTED_KINDS)
    export_objects(lake, [SECOND], EXPORTED_KINDS)

    expected = run_sql(sql.EXPORTED_OBJECTS, lake.root.path)
    assert_same_rows(
        parse_object_json(collect_records(read_exported_objects(lake, EXPORTED_KINDS))),
        parse_object_json(expected),
    )
    assert list(Path(lake.root.path).glob(f"raw/albums/*/run_date={FIRST}"))


def test_request_batches_contain_each_id_once_and_only_last_is_partial(spark, lake_of):
    ids_by_endpoint = {
        "album_tracks": [f"l{i}" for i in range(45)],
        "audio_features": [f"t{i}" for i in range(3_000)],
    }
    lake = lake_of(
        album_data=[{"id": album_id} for album_id in ids_by_endpoint["album_tracks"]],
        track_data=[
            {"id": track_id, "album_id": "l0"}
            for track_id in ids_by_endpoint["audio_features"]
        ],
    )
    batches = collect_tuples(catalog_request_batches(spark, lake.root.path))

    for endpoint, expected_sizes in {
        "album_tracks": [20, 20, 5],
        "audio_features": [100] * 30,
    }.items():
        endpoint_batches = [batch[1:] for batch in batches if batch[0] == endpoint]
        assert [(index, size) for index, size, _ in endpoint_batches] == list(
            enumerate(expected_sizes)
        )
        assert [
            len(ids_csv.split(",")) for *_, ids_csv in endpoint_batches
        ] == expected_sizes
        assert sorted(
            ",".join(ids_csv for *_, ids_csv in endpoint_batches).split(",")
        ) == sorted(ids_by_endpoint[endpoint])
