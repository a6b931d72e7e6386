"""Test streaming jobs, including recovery from a mid-batch failure."""

import pytest

from chartroom.errors import ChartroomError
from chartroom.functions.dates import to_epoch_seconds
from chartroom.plans.catalog.sql import API_RESPONSE_REJECTS
from chartroom.plans.charts.downloads import COUNTRY_WEEKLY
from chartroom.plans.charts.sql import CHART_DOWNLOAD_REJECTS
from chartroom.runtime import run_concurrently, create_scratch_folder
from chartroom.streaming import catalog, charts, comments, listings, sql
from chartroom.streaming.runner import MicroBatch, StreamJob, read_file_stream
from tests.odd_tables import FORUM_RUN_DATES, EdgeCaseTableGenerator
from tests.support import (
    assert_same_rows,
    collect_records,
    run_sql,
    collect_tuples,
    write_file,
)

# Per job: the table whose commit is made to fail, and the reference SQL for each output table.
CASES = {
    catalog.ARTIST_INGEST: (
        "tables/artist_snapshots",
        {
            catalog.ARTIST_SNAPSHOTS: sql.STREAM_ARTIST_INGEST,
            catalog.REJECTED_SEARCHES: f"""SELECT response_id, reason
                FROM ({API_RESPONSE_REJECTS}) WHERE endpoint = 'artist_search'""",
        },
    ),
    charts.CHART_LOAD: (
        "tables/country_weekly_chart",
        {
            COUNTRY_WEEKLY.table_name: sql.STREAM_CHART_LOAD,
            COUNTRY_WEEKLY.quarantine: f"""FROM ({CHART_DOWNLOAD_REJECTS})
                WHERE reason <> 'bad_file_name' AND file_name NOT LIKE '%global%'""",
        },
    ),
    charts.COUNTRY_TOTALS: (
        "tables/artist_country_totals",
        {charts.ARTIST_TOTALS: sql.STREAM_CATALOG_COUNTRY_TOTALS},
    ),
    listings.POSTS_MERGE: (
        "quarantine/streamed_forum_posts",
        {
            listings.MERGED_POSTS: sql.STREAM_FORUM_POSTS_MERGE,
            listings.UNKNOWN_LISTINGS: "FROM forum_posts WHERE type NOT IN ('hot', 'new', 'top')",
        },
    ),
    listings.COMMENT_MATCH: (
        "state/listing_comments",
        {listings.LISTING_COMMENTS: sql.STREAM_LISTING_COMMENTS},
    ),
    comments.HOURLY_COUNTING: (
        "tables/comment_hourly_counts",
        {comments.HOURLY_COUNTS: sql.STREAM_COMMENT_HOURLY_COUNTS},
    ),
    comments.BURST_DETECTION: (
        "tables/comment_bursts",
        {comments.BURSTS: sql.STREAM_COMMENT_BURSTS},
    ),
}

# Tables that store partial aggregates, mapped to the readers that sum them.
READERS = {
    charts.ARTIST_TOTALS: charts.artist_totals,
    comments.HOURLY_COUNTS: comments.hourly_counts,
}


def process_available_files(job, lake, input_dir):
    streams = [
        read_file_stream(lake.spark, name, str(input_dir / name), 1)
        for name in job.sources
    ]
    job.start(lake, *streams).awaitTermination()


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.name)
def test_restart_processes_rows_exactly_once(job, lake_of, stopped_at, tmp_path):
    failing_table, reference_queries = CASES[job]
    tables = EdgeCaseTableGenerator(seed=7).tables()
    lake = lake_of(**tables)
    for name in job.sources:
        for part in range(3):
            write_file(tmp_path / name / f"{part}.parquet", name, tables[name][part::3])

    with stopped_at(failing_table, commit=2):
        process_available_files(job, lake, tmp_path)
    process_available_files(job, lake, tmp_path)
    process_available_files(job, lake, tmp_path)

    for spec, reference_sql in reference_queries.items():
        expected = run_sql(reference_sql, lake.root.path)
        assert lake.table(spec).version == 3
        actual_df = READERS[spec](lake) if spec in READERS else lake.table(spec).read()
        assert_same_rows(collect_records(actual_df.select(*expected[0])), expected)


def apply_batches(job, lake_of, lake, *batches, first=0):
    for batch_id, rows in enumerate(batches, first):
        (source,) = job.sources
        job.apply(
            MicroBatch(lake, job.name, batch_id, lake_of(**{source: rows}).read(source))
        )


def test_batch_without_post_deletes_does_not_rewrite_partitions(lake_of):
    lake = lake_of()
    post = {"fetch_id": 1, "forum": "f", "type": "hot", "id": "a"}
    batches = [[post | {"run_date": run_date}] for run_date in FORUM_RUN_DATES]
    apply_batches(listings.POSTS_MERGE, lake_of, lake, *batches)
    assert lake.table(listings.MERGED_POSTS).read().count() == len(FORUM_RUN_DATES)
    assert lake.table(listings.MERGED_POSTS).unused_folders() == []


@pytest.mark.parametrize("job", [comments.HOURLY_COUNTING, comments.BURST_DETECTION])
def test_redelivered_and_unrelated_comments_do_not_rewrite_files(lake_of, job):
    lake, (spec,) = lake_of(), CASES[job][1]
    old, new = (
        {"post_id": post_id, "run_date": FORUM_RUN_DATES[0], "created": 10**9}
        for post_id in "pq"
    )
    apply_batches(job, lake_of, lake, [old], [old, new])
    assert collect_tuples(lake.table(spec).read(), "post_id", "comments") == [
        ("p", 1),
        ("q", 1),
    ]
    assert lake.table(spec).unused_folders() == []


def test_totals_are_rewritten_only_on_compaction(lake_of, monkeypatch):
    monkeypatch.setattr(charts, "MAX_TOTAL_PARTS", 2)
    lake = lake_of(track_data=[{"id": "t", "album_id": "l", "artists": [{"id": "a"}]}])
    batch = [{"country_code": "KR", "track_id": "t", "streams": 5}]
    apply_batches(charts.COUNTRY_TOTALS, lake_of, lake, batch, batch)
    assert lake.table(charts.ARTIST_TOTALS).unused_folders() == []
    apply_batches(charts.COUNTRY_TOTALS, lake_of, lake, batch, first=2)
    assert collect_tuples(lake.table(charts.ARTIST_TOTALS).read()) == [
        ("KR", "a", 3, 15, None, None)
    ]


def test_late_comment_merges_bursts_across_month_boundary(lake_of, tmp_path):
    lake, june_start_epoch = lake_of(), 1_685_577_600

    def ingest_and_get_bursts(part, *offsets):
        rows = [
            {
                "post_id": "p",
                "run_date": FORUM_RUN_DATES[0],
                "created": june_start_epoch + offset,
            }
            for offset in offsets
        ]
        write_file(
            tmp_path / "forum_comments" / f"{part}.parquet", "forum_comments", rows
        )
        process_available_files(comments.BURST_DETECTION, lake, tmp_path)
        start_offset = to_epoch_seconds("first_time") - june_start_epoch
        return collect_tuples(
            lake.table(comments.BURSTS).read().select(start_offset, "comments")
        )

    assert ingest_and_get_bursts(0, -1_800, 1_800, 3_601) == [
        (-1_800, 1),
        (1_800, 1),
        (3_601, 1),
    ]
    assert ingest_and_get_bursts(1, 0, 1_800) == [(-1_800, 3), (3_601, 1)]


def test_stale_batch_id_raises_instead_of_skipping_rows(lake_of):
    lake = lake_of()
    posts_df = lake.read("forum_posts")
    MicroBatch(lake, "posts", 5, posts_df).append(listings.UNKNOWN_LISTINGS, posts_df)
    with pytest.raises(ChartroomError, match="lost its position"):
        MicroBatch(lake, "posts", 0, posts_df).append(
            listings.UNKNOWN_LISTINGS, posts_df
        )


def test_multi_file_source_is_replayed_in_place(spark, tmp_path):
    posts = EdgeCaseTableGenerator(seed=8).tables()["forum_posts"]
    for part in range(6):
        write_file(
            tmp_path / f"forum_posts.parquet/{part}.parquet",
            "forum_posts",
            posts[part::6],
        )
    replay_lake = listings.POSTS_MERGE.replay(spark, str(tmp_path))
    assert replay_lake.table(listings.MERGED_POSTS).version == 3
    assert not (replay_lake.root / "inbox").exists()


def test_replay_runs_multiple_micro_batches(spark, lake_of):
    replay_lake = charts.COUNTRY_TOTALS.replay(
        spark, lake_of(**EdgeCaseTableGenerator(seed=8).tables()).root.path
    )
    assert replay_lake.table(charts.ARTIST_TOTALS).version == 3


def test_each_batch_deletes_only_its_own_scratch_folders(spark, lake_of, tmp_path):
    existing_folder = create_scratch_folder(spark)
    batch_folders = []
    folder_counts = []

    def create_batch_folders(batch):
        batch_folders.extend(
            [
                create_scratch_folder(spark),
                *run_concurrently(spark, lambda: create_scratch_folder(spark)),
            ]
        )
        folder_counts.append(sum(folder.exists() for folder in batch_folders))

    for part, post in enumerate(
        EdgeCaseTableGenerator(seed=7).tables()["forum_posts"][:2]
    ):
        write_file(
            tmp_path / "inbox" / "forum_posts" / f"{part}.parquet",
            "forum_posts",
            [post],
        )
    process_available_files(
        StreamJob("scratching", ("forum_posts",), create_batch_folders),
        lake_of(),
        tmp_path / "inbox",
    )
    assert folder_counts == [2, 2]
    assert existing_folder.exists() and not any(
        folder.exists() for folder in batch_folders
    )
