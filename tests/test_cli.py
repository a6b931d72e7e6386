"""End-to-end CLI tests, from loading fetched inputs into a lake to running reports."""

import json

import pytest

from chartroom import Lake
from chartroom.cli import main
from chartroom.plans.analytics.health import STORED_TABLE_NAMES
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import sample_dir, collect_tuples, write_file, write_tables


@pytest.fixture(scope="module")
def lake_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("lake"), **EdgeCaseTableGenerator(seed=11).tables()
    )


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("chartroom.cli.build_session", lambda: spark)


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            "load-chart global_weekly_chart --run-date 2023-07-08",
            "tables/global_weekly_chart",
        ),
        ("backfill-charts --first-run 2023-07-08", "tables/global_yearly_chart"),
        ("load-catalog albums --run-date 2023-07-08", "tables/album_data"),
        ("refresh-catalog --run-date 2023-07-08", "tables/track_data"),
        ("load-famous-audio --run-date 2023-07-08", "tables/global_famous_audio_data"),
        ("export-objects --run-date 2023-07-01", "raw/albums"),
        ("load-listing posts hot --run-date 2023-06-24", "tables/posts"),
        ("run-forum --run-date 2023-06-24", "tables/comments"),
        ("upsert-forum --run-date 2023-06-24", "tables/current_comments"),
        ("quarantine", "quarantine/api_responses"),
        (
            "rebuild-analytics --as-of 2023-07-09",
            "analytics/artist_track_chart_summary",
        ),
        ("refresh-weekly --as-of 2023-07-09", "dashboards/weekly_streams"),
        ("sketch-reach", "analytics/chart_reach_sketches"),
        ("learn forecast --test-from 2023-06-01", "models/streams_forecast"),
    ],
)
def test_each_job_commits_its_table(spark, lake_dir, command, written):
    assert main([*command.split(), "--lake", lake_dir]) == 0
    assert (Lake(spark, lake_dir).root / written / "_commits").children()


def test_query_reads_previously_loaded_data(spark, lake_of, tmp_path, capsys):
    lake_args = ["--lake", lake_of().root.path]
    output_dir = str(tmp_path / "out")
    (tmp_path / "regional-global-weekly-2021-07-08.csv").write_text(
        "rank,uri,streams\n1,a,5\n"
    )
    load_args = ["load-chart", "global_weekly_chart", "--run-date", "2021-07-10"]
    assert main([*load_args, "--downloads", str(tmp_path), *lake_args]) == 0
    assert json.loads(capsys.readouterr().out)["rows_loaded"] == 1

    assert (
        main(
            [
                "query",
                "global_top_tracks",
                "--date",
                "2021-12-31",
                "--out",
                output_dir,
                *lake_args,
            ]
        )
        == 0
    )
    assert collect_tuples(
        spark.read.parquet(output_dir), "track_id", "total_streams"
    ) == [("a", 5)]


@pytest.mark.parametrize(
    ("model", "command"),
    [
        ("styles", "assign-styles"),
        ("chart-entry", "score-tracks"),
        ("forecast", "forecast --chart-date 2023-07-06"),
    ],
)
def test_model_inference_succeeds_only_after_training(spark, tmp_path, model, command):
    for table_name in STORED_TABLE_NAMES:
        (tmp_path / f"{table_name}.parquet").symlink_to(
            f"{sample_dir('sf0.001')}/{table_name}.parquet"
        )
    inference_args = [
        *command.split(),
        "--lake",
        str(tmp_path),
        "--out",
        str(tmp_path / "out"),
    ]
    assert main(inference_args) == 1
    assert main(["learn", model, "--lake", str(tmp_path)]) == 0
    assert main(inference_args) == 0
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_published_views_reflect_latest_rebuild(spark, lake_dir):
    rebuild_args = [
        "rebuild-analytics",
        "--database",
        "default",
        "--lake",
        lake_dir,
        "--as-of",
    ]
    assert main([*rebuild_args, "2023-06-30"]) == 0
    assert not spark.newSession().table("default.global_weekly_chart_summary").isEmpty()
    assert main([*rebuild_args, "2030-01-01"]) == 0
    assert spark.newSession().table("default.global_weekly_chart_summary").isEmpty()


def test_sql_command_binds_parameters(lake_of, capsys):
    lake = lake_of(
        artist_data=[{"id": "it's", "name": "Mina"}, {"id": "b", "name": "Sol"}]
    )
    query = "select name, :as_of from artist_summary where id = :id"
    assert main(["sql", query, "--set", "id", "it's", "--lake", lake.root.path]) == 0
    output = capsys.readouterr().out
    assert "Mina" in output and "2023-06-30" in output and "Sol" not in output


def test_lookup_binds_parameters_and_show_prints_sql(lake_of, capsys):
    chart_rows = [{"track_name": name} for name in ("100% ' or {true} --", "100 ways")]
    lake_args = ["--lake", lake_of(global_weekly_chart=chart_rows).root.path]
    lookup_args = ["lookup", "global_weekly_chart", "title_history", *lake_args]
    assert main([*lookup_args, "--set", "text", "% ' or {true}"]) == 0
    output = capsys.readouterr().out
    assert "100%" in output and "ways" not in output
    assert main([*lookup_args, "--set", "text", "way", "--show"]) == 0
    output = capsys.readouterr().out
    assert "-- :text = 'way'" in output and "FROM global_weekly_chart" in output
    assert main(lookup_args) == 1


def test_stream_processes_available_data_and_terminates(spark, lake_dir, tmp_path):
    write_file(
        tmp_path / "1.parquet",
        "forum_posts",
        EdgeCaseTableGenerator(seed=12).tables()["forum_posts"],
    )
    assert main(["stream", "posts_merge", str(tmp_path), "--lake", lake_dir]) == 0
    assert (Lake(spark, lake_dir).root / "tables/streamed_posts/_commits").children()


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("rebuild-analytics --as-of 2023-07-09", "empty tables: artist_data"),
        ("load-catalog tracks --run-date 2023-07-08", "no object"),
        ("run-forum --run-date 2023-07-08", "no forum post"),
        ("stream posts_merge no-such-inbox", "PATH_NOT_FOUND"),
        ("query collab_edges --date 2023-07-08", "takes no date"),
        ("stream listing_comments only-one", "one inbox for each"),
    ],
)
def test_failed_job_logs_error_and_exits_nonzero(lake_of, caplog, command, complaint):
    assert main([*command.split(), "--lake", lake_of().root.path]) == 1
    assert complaint in caplog.text
