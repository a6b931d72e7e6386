"""Tests for incremental forum loads and upserts. All posts and comments are synthetic."""

from collections import Counter
from datetime import date, datetime
from itertools import permutations
from pathlib import Path

import pytest

from chartroom.errors import MissingInputError
from chartroom.plans.forum import sql
from chartroom.plans.forum.loads import (
    COMMENTS,
    POSTS,
    LISTING_QUARANTINE,
    FetchedForumData,
    load_listing_file,
    load_listings,
    run_forum,
)
from chartroom.plans.forum.records import LISTING_TYPES, forum_listing_limit
from chartroom.plans.forum.upserts import (
    current_comments,
    current_posts,
    upsert_comments,
    upsert_posts,
)
from tests.odd_tables import FORUM_RUN_DATES, EdgeCaseTableGenerator
from tests.support import assert_same_rows, collect_records, run_sql, collect_tuples

MONDAY, TUESDAY, WEDNESDAY = (date(2023, 6, day) for day in (26, 27, 28))


def listings(*batches):
    """Build posts from (run date, listing type, ids) batches; ``score`` holds the batch index."""
    posts = [
        {
            "run_date": run_date,
            "type": listing_type,
            "id": post_id,
            "forum": "f",
            "score": batch_index,
        }
        for batch_index, (run_date, listing_type, post_ids) in enumerate(batches)
        for post_id in post_ids
    ]
    return [post | {"fetch_id": fetch_id} for fetch_id, post in enumerate(posts)]


@pytest.mark.parametrize("listings_per_commit", [1, 2, 99])
def test_merge_replaces_earlier_rows_only_for_ids_duplicated_within_listing(
    lake_of, listings_per_commit
):
    posts = listings(
        (TUESDAY, "hot", "aab"), (MONDAY, "top", "abcc"), (MONDAY, "new", "c")
    )
    lake = lake_of(forum_posts=posts)
    load_listings(lake, POSTS, listings_per_commit=listings_per_commit)
    row_counts = Counter(collect_tuples(lake.table(POSTS.stored).read(), "id", "score"))
    assert row_counts == {("a", 0): 2, ("b", 0): 1, ("b", 1): 1, ("c", 1): 2}


def test_merge_rewrites_only_partitions_with_deleted_rows(lake_of):
    posts = listings(
        (MONDAY, "hot", "x"), (TUESDAY, "hot", "ay"), (WEDNESDAY, "hot", "aa")
    )
    lake = lake_of(forum_posts=posts)
    load_listings(lake, POSTS, listings_per_commit=2)
    rewritten_partitions = [
        Path(path).name for path in lake.table(POSTS.stored).unused_folders()
    ]
    assert rewritten_partitions == [f"run_date={TUESDAY}"]


def test_listing_load_stages_csv_with_header_and_is_idempotent(lake_of):
    lake = lake_of(forum_posts=listings((MONDAY, "hot", "a"), (MONDAY, "new", "b")))
    for _ in range(2):
        report = load_listings(lake, POSTS, MONDAY, ["new"])
    assert report == {(MONDAY, "new"): {"posts": 1, "repeated_ids": 0}}
    assert collect_tuples(lake.table(POSTS.stored).read(), "id") == [("b",)]
    (staged_file,) = Path(lake.root.path).glob(
        f"staged/posts/*/run_date={MONDAY}/listing=new/*.csv"
    )
    assert staged_file.read_text().startswith("type,title,score,id,")

    other_lake = lake_of()
    assert (
        load_listing_file(other_lake, POSTS, (MONDAY, "new"), staged_file.parent)
        == report[MONDAY, "new"]
    )
    assert collect_tuples(other_lake.table(POSTS.stored).read()) == collect_tuples(
        lake.table(POSTS.stored).read()
    )


@pytest.mark.parametrize("order", list(permutations(range(3)))[1:])
def test_out_of_order_listings_match_in_order_result(lake_of, order):
    batches = (
        (MONDAY, "hot", "aabbc"),
        (MONDAY, "top", "abcc"),
        (TUESDAY, "hot", "aaabc"),
    )
    lake = lake_of(forum_posts=listings(*batches))
    for run_date, listing_type, _ in (batches[i] for i in order):
        load_listings(lake, POSTS, run_date, [listing_type])
    row_counts = Counter(collect_tuples(lake.table(POSTS.stored).read(), "id", "score"))
    assert row_counts == {
        ("a", 2): 3,
        ("b", 0): 2,
        ("b", 1): 1,
        ("b", 2): 1,
        ("c", 1): 2,
        ("c", 2): 1,
    }


def test_schema_mismatch_records_no_load_and_invalid_rows_are_quarantined(
    lake_of, tmp_path
):
    lake = lake_of()
    csv_path = tmp_path / "comments.csv"
    for invalid_csv in (
        "post_id,body,created\n",
        "type,body,post_id,created\nhot,hi,p1,\n",
        "p1,hi,\n",
    ):
        csv_path.write_text(invalid_csv)
        with pytest.raises(
            MissingInputError, match="laid out as type,post_id,body,created"
        ):
            load_listing_file(lake, COMMENTS, (MONDAY, "hot"), csv_path)
    assert lake.table(COMMENTS.stored).receipts == {}

    csv_path.write_text(
        "hot,p1,a,\nhot,p1,b,\nhot,p1,c,noon\nhot,p1\nnew,p1,d,\nhot,,e,\n"
    )
    metrics = load_listing_file(lake, COMMENTS, (MONDAY, "hot"), csv_path)
    assert metrics == {"comments": 2, "removed_comments": 0, "replaced_threads": 1}
    reasons = [
        row.reason
        for row in collect_tuples(lake.table(COMMENTS.quarantine).read(), "reason")
    ]
    assert reasons == ["bad_layout", "bad_value", "no_key", "other_listing"]


def test_skips_repeated_headers_in_cleaned_file(lake_of, tmp_path):
    header = "post_type,post_id,body,created\n"
    row = "hot,p1,so good,2023-06-26 10:00:00\n"
    (tmp_path / "glued.csv").write_text((header + row) * 2)
    lake = lake_of()
    for run_date in (MONDAY, TUESDAY, MONDAY):
        load_listing_file(lake, COMMENTS, (run_date, "hot"), tmp_path / "glued.csv")
    loaded_rows = collect_tuples(lake.table(COMMENTS.stored).read())
    assert (
        loaded_rows
        == [("hot", "p1", "so good", datetime(2023, 6, 26, 10), TUESDAY)] * 2
    )


def test_rejects_unknown_listing_type(lake_of):
    with pytest.raises(ValueError, match="rising"):
        load_listings(lake_of(), COMMENTS, MONDAY, ["rising"])


def test_resumed_daily_runs_match_full_load(lake_of, stopped_at):
    tables = EdgeCaseTableGenerator(seed=5).tables()
    lake = lake_of(**tables)
    run_forum(lake, FORUM_RUN_DATES[0])
    with stopped_at("tables/comments"):
        run_forum(lake, FORUM_RUN_DATES[1])

    report_df = run_forum(lake)

    assert_same_rows(
        collect_records(report_df), run_sql(sql.FORUM_DAILY_RUN, lake.root.path)
    )
    for table, query in (
        (POSTS, sql.FORUM_POSTS_LOAD),
        (COMMENTS, sql.FORUM_COMMENTS_LOAD),
    ):
        loaded_df = lake.table(table.stored).read().drop("run_date")
        assert_same_rows(collect_records(loaded_df), run_sql(query, lake.root.path))
    unknown_type_posts = [
        post for post in tables["forum_posts"] if post["type"] not in LISTING_TYPES
    ]
    assert_same_rows(
        collect_records(lake.table(LISTING_QUARANTINE).read()), unknown_type_posts
    )


def test_upserts_are_idempotent_and_order_independent(lake_of):
    lake = lake_of(**EdgeCaseTableGenerator(seed=6).tables())
    for run_index in (1, 2, 0, 2):
        fetched = FetchedForumData.of(lake, FORUM_RUN_DATES[run_index])
        upsert_posts(lake, fetched.posts)
        upsert_comments(lake, fetched.comments)
    data_dir = lake.root.path
    assert_same_rows(
        collect_records(current_posts(lake)), run_sql(sql.FORUM_POSTS_UPSERT, data_dir)
    )
    assert_same_rows(
        collect_records(current_comments(lake)),
        run_sql(sql.FORUM_COMMENTS_UPSERT, data_dir),
    )


def test_late_arriving_run_does_not_restore_removed_comments(lake_of):
    comments = [
        {"post_id": "emptied", "run_date": TUESDAY, "body": "[removed]"},
        {"post_id": "emptied", "run_date": MONDAY, "body": "soon gone"},
        {"post_id": "quiet", "run_date": MONDAY, "body": "still here"},
    ]
    lake = lake_of(forum_comments=comments)
    for run_date in (TUESDAY, MONDAY):
        upsert_comments(
            lake, lake.read("forum_comments").filter(f"run_date = '{run_date}'")
        )
    assert collect_tuples(current_comments(lake), "body") == [("still here",)]


def test_listing_is_limited_to_1000_posts(spark, lake_of):
    lake = lake_of(
        forum_posts=listings((MONDAY, "hot", "a" * 1_005), (MONDAY, "top", "a"))[::-1]
    )
    retained_rows = collect_tuples(
        forum_listing_limit(spark, lake.root.path), "fetch_id", "place"
    )
    assert retained_rows == [(i, i + 1) for i in range(1_000)] + [(1_005, 1)]
