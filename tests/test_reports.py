"""Test reports on small inputs with hand-computed results. All names and comments are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from chartroom.queries import all_queries
from tests.support import collect_tuples

WEEKS = [date(2023, 5, 4) + timedelta(weeks=offset) for offset in range(6)]


@pytest.fixture
def run(spark, lake_of):
    """Run a query on the given tables, and return some or all of its columns."""

    def run_query(name, *columns, **tables):
        return collect_tuples(
            all_queries()[name](spark, lake_of(**tables).root.path), *columns
        )

    return run_query


def track(track_id, *artist_ids):
    credits = [{"id": artist_id} for artist_id in artist_ids]
    return {"id": track_id, "name": track_id, "album_id": "l", "artists": credits}


def entry(week, **overrides):
    return {
        "country_code": "KR",
        "track_id": "t",
        "chart_date": WEEKS[week],
        **overrides,
    }


def comment(body, created=None):
    return {"post_id": "p", "run_date": WEEKS[0], "body": body, "created": created}


def test_chart_summary_keeps_all_tracks_and_deduplicates_across_charts(run):
    actual = run(
        "artist_track_chart_summary",
        "track_name",
        "artist_id",
        "artist_followers",
        "rank",
        track_data=[track("t", "a", "guest"), track("unknown", "b"), track("solo")],
        artist_data=[
            {"id": "a", "followers_total": followers} for followers in (1, 1, 2)
        ],
        global_weekly_chart=[entry(0, rank=5)],
        global_yearly_chart=[entry(0, rank=5, chart_date=datetime(2023, 5, 4, 23))],
    )
    assert actual == [
        ("solo", None, None, None),
        ("t", "a", 1, 5),
        ("t", "a", 2, 5),
        ("unknown", None, None, None),
    ]


def test_audio_summary_repeats_scaled_features_for_each_chart_week(run):
    actual = run(
        "country_audio_summary",
        "loudness",
        "tempo",
        country_weekly_chart=[entry(week) for week in range(3)],
        track_data=[track("t")],
        audio_data=[{"id": "t", "loudness": -4.0, "tempo": 130.0}],
    )
    assert actual == [(0.5, 1.0)] * 3


def test_rank_change_is_positive_when_rank_improves(run):
    actual = run(
        "artist_rank_trend",
        "chart_date",
        "rank_change",
        track_data=[track("t", "a")],
        artist_data=[{"id": "a"}] * 2,
        global_weekly_chart=[entry(0, rank=5), entry(1, rank=2), entry(4, rank=2)],
    )
    assert [change for _, change in actual] == [None, 3, 0]


def test_missing_week_ends_chart_run_and_does_not_extend_rolling_window(run):
    chart = [entry(week, streams=10**week) for week in (0, 1, 4)]
    chart_runs = run("track_chart_runs", "run_no", "weeks", country_weekly_chart=chart)
    assert chart_runs == [(1, 2), (2, 1)]
    rolling_streams = run(
        "artist_rolling_streams",
        "four_week_streams",
        "running_streams",
        country_weekly_chart=chart,
        track_data=[track("t", "a")],
    )
    assert rolling_streams == [(1, 1), (11, 11), (10_010, 10_011)]


def test_empty_global_chart_reports_every_week_missing(run):
    assert run("chart_missing_weeks", country_weekly_chart=[entry(0), entry(2)]) == [
        ("KR", WEEKS[1], "inside"),
        *[("global", week, "before_first") for week in WEEKS[:3]],
    ]


def test_collab_edge_weight_counts_shared_tracks(run):
    tracks = [track("t", "z", "y", "x"), track("u", "x", "y", "x", None)]
    assert run("collab_edges", track_data=tracks) == [
        ("x", "y", 2),
        ("x", "z", 1),
        ("y", "z", 1),
    ]


def test_top_words_counts_duplicate_comments_once(run):
    comments = [
        comment("A a  b!"),
        comment("A a  b!"),
        comment("[removed]"),
        comment("a"),
    ]
    actual = run("comment_top_words", forum_comments=comments)
    assert actual == [("a", 1, 3, 2, 1), ("b", 2, 1, 1, 1)]


def test_artist_mentions_match_whole_consecutive_words(run):
    names = {"both": "Mina Sol", "part": "Sol", "wordless": "!!!"}
    actual = run(
        "artist_forum_mentions",
        "artist_id",
        "comments",
        artist_data=[
            {"id": artist_id, "name": name} for artist_id, name in names.items()
        ],
        forum_comments=[
            comment(body) for body in ("MINA-SOL!!!", "sol, mina", "mina solo")
        ],
    )
    assert actual == [("both", 1), ("part", 2), ("wordless", 0)]


def test_thread_engagement_uses_lower_median_of_valid_delays(run):
    post = {
        "fetch_id": 1,
        "id": "p",
        "run_date": WEEKS[0],
        "type": "hot",
        "created": 100,
    }
    comments = [comment("x", created) for created in (None, 99, 105, 110, 120, 86_500)]
    actual = run("forum_thread_engagement", forum_posts=[post], forum_comments=comments)
    assert actual == [("p", None, None, 6, 3, 5, 10)]


def catalog(**energies):
    """Build catalog tables for artist A from ``track_id=energy`` pairs, with a fixed tempo."""
    return {
        "track_data": [track(track_id, "A") for track_id in energies],
        "audio_data": [
            {"id": track_id, "energy": e, "tempo": 65.0}
            for track_id, e in energies.items()
        ],
        "artist_data": [{"id": "A", "name": name} for name in ("b", "B", None)],
    }


def test_top_tracks_use_inclusive_one_year_lookback_and_break_ties_by_id(run):
    chart = [
        {
            "track_id": "b",
            "chart_date": date(2022, 6, 30),
            "streams": 4,
            "track_name": "old",
        },
        {"track_id": "b", "chart_date": date(2022, 6, 29), "streams": 99, "rank": 1},
        {"track_id": "b", "chart_date": WEEKS[0]},
        {
            "track_id": "B",
            "chart_date": WEEKS[0],
            "streams": 2,
            "track_name": "y",
            "rank": 7,
        },
        {"track_id": "B", "chart_date": WEEKS[0], "streams": 2, "track_name": "x"},
        {"chart_date": WEEKS[0], "streams": 99},
        {"track_id": "undated", "streams": 99},
    ]
    top_tracks = run("global_top_tracks", global_weekly_chart=chart)
    assert top_tracks == [("B", 1, "x", 4, 1, 7), ("b", 2, "old", 4, 2, None)]


def test_top_artists_count_each_artist_once_per_row_and_limit_ties_to_ten(run):
    chart = [
        {
            "chart_date": datetime(2017, 6, 30),
            "artist_names": "a, , a, x,y",
            "streams": 5,
        },
        {
            "chart_date": datetime(2017, 6, 29, 23),
            "artist_names": "early",
            "streams": 9,
        },
        {"chart_date": datetime(2018, 1, 1), "artist_names": ", ".join("kjihgfedcba")},
    ]
    tied_rows = [(2018, name, rank, 0, 0) for rank, name in enumerate("abcdefghij", 1)]
    top_artists = run("yearly_top_artists", global_yearly_chart=chart)
    assert top_artists == [(2017, "a", 1, 5, 0), (2017, "x,y", 2, 5, 0), *tied_rows]


def test_preferences_rank_ties_equally_and_include_unnamed_entries_in_total(run):
    rows = [
        ("t", "Hit", "X, X"),
        ("u", "Hit", "X, y"),
        ("t", "hit", None),
        ("t", "hit", None),
    ]
    rows += [("u", "Other", ""), ("t", None, "y"), ("unknown", "Hit", "X")]
    chart = [
        entry(0, track_id=key, track_name=name, artist_names=artists)
        for key, name, artists in rows
    ]
    tables = catalog(t=None, u=None) | {"country_weekly_chart": chart}
    expected_tracks = [("KR", "Hit", 2, 1), ("KR", "Other", 1, 3), ("KR", "hit", 2, 1)]
    assert run("country_track_preference", **tables) == expected_tracks
    expected_artists = [("KR", "X", 2, 2, 2 / 6), ("KR", "y", 2, 2, 2 / 6)]
    assert run("country_artist_preference", **tables) == expected_artists


def test_best_rank_uses_earliest_non_null_date_across_charts(run):
    tables = catalog(t=None, u=None, never=None)
    weekly = [
        {"track_id": "t", "rank": 2},
        {"track_id": "t", "rank": 2, "chart_date": WEEKS[1]},
    ]
    weekly += [
        {"track_id": "t", "rank": 3, "peak_rank": 1, "chart_date": date(2020, 1, 2)}
    ]
    yearly = [{"track_id": "u", "rank": 2, "chart_date": datetime(2023, 5, 1, 23)}]
    actual = run(
        "artist_best_rank",
        **tables,
        global_weekly_chart=weekly,
        global_yearly_chart=yearly,
    )
    assert actual == [("A", "B", 1, 2, date(2023, 5, 1), 2)]
    assert run("artist_best_rank", **tables) == [("A", "B", None, None, None, 0)]


def test_audio_profiles_weight_by_entry_or_track_and_ignore_nulls_per_feature(run):
    chart = [entry(0, track_id=track_id) for track_id in "tttuv"]
    famous_audio = [
        {"id": "u", "energy": 0.5},
        {"id": "elsewhere", "energy": 1.0},
        {"id": "u"},
    ]
    tables = catalog(t=1.0, u=0.0, v=None)
    tables |= {"country_weekly_chart": chart, "global_famous_audio_data": famous_audio}
    features = ("energy", "tempo", "valence")
    assert run("country_audio_profile", "entries", *features, **tables) == [
        (5, 0.75, 0.5, None)
    ]
    assert run("artist_audio_profile", "tracks", *features, **tables) == [
        (3, 0.5, 0.5, None)
    ]
    cohorts = run("cohort_audio_profile", **tables)
    assert len(cohorts) == 24 and [row for row in cohorts if row[2:] != (0, None)] == [
        ("catalog", "energy", 4, 0.75),
        ("catalog", "tempo", 5, 0.5),
        ("famous", "energy", 2, 0.75),
        ("famous_catalog", "energy", 1, 0.5),
    ]


def test_top_partner_breaks_ties_by_lowest_id_and_is_null_for_solo_artists(run):
    tracks = [track("1", "x", "b", "b"), track("2", "x", "B", None), track("3", "solo")]
    assert run("collab_nodes", track_data=tracks) == [
        ("B", None, 1, 1, 1, "x"),
        ("b", None, 1, 1, 1, "x"),
        ("solo", None, 1, 0, 0, None),
        ("x", None, 2, 2, 2, "B"),
    ]


def test_post_word_counts_use_latest_fetch_and_strip_urls_and_symbols(run):
    posts = [
        {"id": "p", "fetch_id": 1, "title": "outdated"},
        {
            "id": "p",
            "fetch_id": 2,
            "title": "Don't",
            "body": "DONT https://example.org/a 좋아!",
        },
        {"id": "q", "fetch_id": 3, "body": "dont"},
    ]
    assert run("post_word_counts", forum_posts=posts) == [
        ("dont", 3, 1, 2),
        ("좋아", 1, 0, 1),
    ]


def test_revision_diff_uses_null_safe_comparison_of_best_values(run):
    def make_download(track_id, week=0, **fields):
        name = f"regional-kr-weekly-{WEEKS[week]}.csv"
        return {
            "file_name": name,
            "downloaded_at": datetime(2023, 7, 1),
            "uri": track_id,
            **fields,
        }

    stored = [
        entry(0, track_id=track_id, rank=1)
        for track_id in ("same", "nulled", "rejected")
    ]
    downloads = [
        make_download("same", rank="1"),
        make_download("same", rank="9"),
        make_download("nulled"),
        make_download("x:new"),
    ]
    downloads += [
        make_download("rejected", rank="1st"),
        make_download("not stored", week=1),
    ]
    columns = ("track_id", "change", "old_rank", "new_rank")
    diff = run(
        "chart_revision_diff",
        *columns,
        chart_downloads=downloads,
        country_weekly_chart=stored,
    )
    assert diff == [
        ("new", "added", None, None),
        ("nulled", "changed", 1, None),
        ("rejected", "removed", 1, None),
    ]


def test_id_is_refetched_only_if_all_attempts_failed(run):
    def make_response(ids, status, elements):
        body = f'{{"audio_features": [{elements}]}}'
        request_fields = {
            "run_date": WEEKS[0],
            "endpoint": "audio_features",
            "requested_ids": ids,
        }
        return request_fields | {"status_code": status, "body": body}

    responses = [
        make_response("a,b,c", 200, "{}, null"),
        make_response("a,b,b", 203, "{}, {}, {}"),
    ]
    refetch = run(
        "catalog_refetch_list", "requested_id", "attempts", api_responses=responses
    )
    assert refetch == [("b", 3), ("c", 1)]
