"""Test ML models for held-out quality, data leakage and edge-case handling."""

import math
from collections import defaultdict
from datetime import date
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from chartroom.defaults import FORECAST_TEST_FROM, RECOMMENDATION_TEST_FROM
from chartroom.functions.audio import SCALE_DIVISORS, FEATURES
from chartroom.plans.forum.reactions import forum_reaction_sentiment
from chartroom.plans.learning import (
    chart_entry,
    forecast,
    recommendations,
    sound,
    topics,
)
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import collect_records, sample_dir, collect_tuples

RUN_DATE = date(2023, 6, 30)


def read_sample_rows(table_name):
    return pq.read_table(f"{sample_dir('sf0.01')}/{table_name}.parquet").to_pylist()


def quality(lake, spec):
    return lake.table(spec).receipts["quality"]


def post(fetch_id, title, body=None):
    listing = {"run_date": RUN_DATE, "type": "hot", "forum": "f"}
    return {
        "fetch_id": fetch_id,
        "id": f"p{fetch_id}",
        "title": title,
        "body": body,
        **listing,
    }


def make_audio_rows(points):
    return [
        {"id": f"t{i:04}"}
        | {
            name: value * SCALE_DIVISORS.get(name, 1)
            for name, value in zip(FEATURES, point, strict=True)
        }
        for i, point in enumerate(points)
    ]


@pytest.fixture
def odd_lake(lake_of):
    return lake_of(**EdgeCaseTableGenerator(seed=10).tables())


def test_style_clustering_recovers_synthetic_clusters_in_any_row_order(lake_of):
    rng = np.random.default_rng(0)
    noise = rng.normal(0, 0.04, (600, 8))
    points = np.repeat(rng.random((6, 8)), [300, 150, 60, 40, 30, 20], axis=0) + noise
    rows = [*make_audio_rows(points), {"id": "unmeasured"}]
    results = []
    for ordered_rows in (rows, rows[::-1]):
        lake = lake_of(audio_data=ordered_rows)
        sound.train_style_clusters(lake)
        results.append(
            collect_tuples(sound.assign_styles(lake, lake.read("audio_data")))
        )

    assert results[0] == results[1]
    _, clusters, distances = zip(*results[0], strict=True)
    assert np.square(distances).sum() <= np.square(noise).sum()
    centroids = np.array(
        [
            centroid
            for _, centroid in collect_tuples(lake.table(sound.STYLE_CENTROIDS).read())
        ]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(clusters) == centroid_distances.argmin(axis=1).tolist()
    assert np.allclose(distances, centroid_distances.min(axis=1))


@pytest.mark.parametrize("common", [0.0, 0.5])
@pytest.mark.parametrize("different", [1, 3, 6])
def test_each_distinct_feature_vector_gets_its_own_cluster(
    spark, lake_of, different, common
):
    points = [[common] * 8] * 200 + [[common + i / 9] * 8 for i in range(different)]
    lake = lake_of(audio_data=make_audio_rows(points))
    actual = set(
        collect_tuples(
            sound.audio_style_clusters(spark, lake.root.path), "cluster", "distance"
        )
    )
    assert actual == {(cluster, 0.0) for cluster in range(different)}


def test_style_clustering_returns_six_clusters_despite_extreme_outliers(spark, lake_of):
    points = [
        *np.random.default_rng(0).random((200, 8)),
        *([10.0**n] * 8 for n in (3, 6, 9)),
    ]
    result_df = sound.audio_style_clusters(
        spark, lake_of(audio_data=make_audio_rows(points)).root.path
    )
    clusters, distances = zip(
        *collect_tuples(result_df, "cluster", "distance"), strict=True
    )
    assert set(clusters) == set(range(6)) and max(distances) < 2


def test_similar_tracks_scale_features_and_skip_invalid_vectors(spark, lake_of):
    points = [[0.0] * 8, [1.0] * 8, [math.nan] * 8, [math.inf] * 8]
    lake = lake_of(audio_data=[*make_audio_rows(points), {"id": "unmeasured"}])
    assert collect_tuples(sound.approx_similar_tracks(spark, lake.root.path)) == [
        ("t0000", 1, "t0001", math.sqrt(8)),
        ("t0001", 1, "t0000", math.sqrt(8)),
    ]


def test_chart_entry_model_predicts_held_out_tracks_without_leakage(lake_of):
    tables = {name: read_sample_rows(name) for name in chart_entry.CATALOG_SOURCES}
    chart = read_sample_rows("country_weekly_chart")
    lake = lake_of(**tables, country_weekly_chart=chart)
    scored = collect_tuples(chart_entry.train_chart_entry_model(lake))

    positive_scores = [
        score for _, charted, is_held_out, score in scored if is_held_out and charted
    ]
    negative_scores = [
        score
        for _, charted, is_held_out, score in scored
        if is_held_out and not charted
    ]
    auc = np.mean(
        [
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        ]
    )
    assert auc >= 0.85
    assert quality(lake, chart_entry.ENTRY_MODEL)["area_under_roc"] == pytest.approx(
        auc
    )
    probabilities = pytest.approx([row.probability for row in scored], abs=1e-6)
    rescored_df = chart_entry.score_tracks(lake, lake.read("track_data"))
    assert [
        probability for _, probability in collect_tuples(rescored_df)
    ] == probabilities

    held_out_ids = {row.track_id for row in scored if row.held_out}
    train_chart = [row for row in chart if row["track_id"] not in held_out_ids]
    train_lake = lake_of(**tables, country_weekly_chart=train_chart)
    retrained = collect_tuples(chart_entry.train_chart_entry_model(train_lake))
    assert [row.probability for row in retrained] == probabilities


@pytest.mark.parametrize("chart_rows", [0, 12, 900])
def test_every_edge_case_track_gets_a_probability(lake_of, chart_rows):
    tables = EdgeCaseTableGenerator(seed=10).tables()
    del tables["country_weekly_chart"][chart_rows:]
    scored = collect_records(chart_entry.train_chart_entry_model(lake_of(**tables)))
    assert len(scored) == len(tables["track_data"])
    assert all(0 <= row["probability"] <= 1 for row in scored)


def test_forecast_beats_previous_week_baseline_without_leakage(lake_of):
    chart = read_sample_rows("country_weekly_chart")
    cutoff = FORECAST_TEST_FROM
    lake = lake_of(country_weekly_chart=chart)
    forecasts = collect_tuples(forecast.train_forecast_model(lake, cutoff))

    prior, actual, predicted = np.log([row[3:] for row in forecasts]).T
    errors = np.mean((predicted - actual) ** 2), np.mean((prior - actual) ** 2)
    assert errors[0] < 0.85 * errors[1]
    metrics = quality(lake, forecast.FORECAST_MODEL)
    assert (metrics["model_error"], metrics["last_week_error"]) == pytest.approx(errors)

    train_lake = lake_of(
        country_weekly_chart=[r for r in chart if (r["chart_date"] or cutoff) < cutoff]
    )
    forecast.train_forecast_model(train_lake, cutoff)
    retrained = {
        row[:2]: row.predicted_streams
        for row in collect_tuples(forecast.forecast_week(train_lake, cutoff))
    }
    first_week = {
        row[:2]: row.predicted_streams for row in forecasts if row.chart_date == cutoff
    }
    assert first_week
    assert first_week == pytest.approx({key: retrained[key] for key in first_week})


def test_edge_case_entries_are_forecast_when_previous_week_has_streams(odd_lake):
    max_streams = defaultdict(int)
    for row in collect_records(odd_lake.read("country_weekly_chart")):
        if (
            row["track_id"] is not None
            and row["chart_date"]
            and (row["streams"] or 0) > 0
        ):
            key = row["country_code"], row["track_id"], row["chart_date"].toordinal()
            max_streams[key] = max(max_streams[key], row["streams"])
    expected = [
        (
            country,
            track,
            date.fromordinal(day),
            max_streams[country, track, day - 7],
            streams,
        )
        for (country, track, day), streams in max_streams.items()
        if day >= FORECAST_TEST_FROM.toordinal()
        and (country, track, day - 7) in max_streams
    ]
    forecasts = collect_tuples(
        forecast.train_forecast_model(odd_lake, FORECAST_TEST_FROM)
    )
    assert [row[:5] for row in forecasts] == sorted(expected)
    assert forecasts and all(0 < row.predicted_streams < math.inf for row in forecasts)


def get_candidates_and_later_entries(chart):
    valid_rows = [
        row for row in chart if row["track_id"] is not None and row["chart_date"]
    ]
    train_entries, test_entries = set(), set()
    for row in valid_rows:
        split = (
            train_entries
            if row["chart_date"] < RECOMMENDATION_TEST_FROM
            else test_entries
        )
        split.add((row["country_code"], row["track_id"]))
    countries, tracks = map(set, zip(*train_entries, strict=True))
    return {
        (country, track) for country in countries for track in tracks
    } - train_entries, test_entries


def test_recommendations_predict_future_entries_without_leakage(lake_of):
    chart = read_sample_rows("country_weekly_chart")
    cutoff = RECOMMENDATION_TEST_FROM
    candidates, test_entries = get_candidates_and_later_entries(chart)
    lake = lake_of(country_weekly_chart=chart)
    actual = collect_tuples(recommendations.recommend_tracks(lake, cutoff))

    assert len(actual) == 20 * len({country for country, _ in candidates})
    assert all(
        charted == ((country, track) in test_entries)
        for country, _, track, _, charted in actual
    )
    precision = np.mean([row.charted_later for row in actual])
    assert precision >= 8 * len(candidates & test_entries) / len(candidates)
    metrics = quality(lake, recommendations.SPREAD_MODEL)
    assert metrics["share_charted_later"] == pytest.approx(precision)

    train_lake = lake_of(
        country_weekly_chart=[
            r for r in chart[::-1] if (r["chart_date"] or cutoff) < cutoff
        ]
    )
    retrained = collect_tuples(recommendations.recommend_tracks(train_lake, cutoff))
    assert [row[:3] for row in retrained] == [row[:3] for row in actual]
    assert [row.score for row in retrained] == pytest.approx(
        [row.score for row in actual]
    )


def test_recommendations_are_top_k_candidates_by_score(odd_lake):
    candidates, _ = get_candidates_and_later_entries(
        collect_records(odd_lake.read("country_weekly_chart"))
    )
    all_ranked = collect_tuples(
        recommendations.recommend_tracks(odd_lake, RECOMMENDATION_TEST_FROM, k=999)
    )
    assert sorted((row.country_code, row.track_id) for row in all_ranked) == sorted(
        candidates
    )
    by_score = sorted(
        all_ranked, key=lambda row: (row.country_code, -row.score, row.track_id)
    )
    assert all_ranked == by_score
    top_k = collect_tuples(
        recommendations.recommend_tracks(odd_lake, RECOMMENDATION_TEST_FROM, k=2)
    )
    assert [row[:3] for row in top_k] == [row[:3] for row in all_ranked if row[1] <= 2]


def test_topic_model_recovers_synthetic_topics(lake_of):
    # The threads are synthetic: each samples its words from one of two topic vocabularies.
    rng = Random(0)
    vocabularies = [[f"{topic}{i}" for i in range(10)] for topic in ("tour", "dance")]
    comments = [
        {
            "post_id": f"p{i}",
            "run_date": RUN_DATE,
            "body": " the ".join(rng.choices(words, k=9)),
        }
        for i, words in enumerate(vocabularies * 20)
        for _ in range(3)
    ]
    lake = lake_of(forum_comments=comments, forum_posts=[post(99, "it is!")])
    distributions = defaultdict(list)
    for row in collect_records(topics.train_topic_model(lake, topics=2)):
        distributions[row["post_id"]].append((row["weight"], sorted(row["top_words"])))

    assert [weight for weight, _ in distributions["p99"]] == [0.5, 0.5]
    for i, words in enumerate(vocabularies * 20):
        (minor_weight, _), (major_weight, top_words) = sorted(distributions[f"p{i}"])
        assert (top_words, minor_weight + major_weight) == (words, pytest.approx(1))
        assert major_weight > 0.8
    assert lake.table(topics.TOPICS_TABLE).read().count() == 2


def test_topic_of_rare_single_syllable_words_is_found_in_large_vocabulary(lake_of):
    # Synthetic vocabulary: 24,000 common words and 200 Korean words that are each less frequent.
    rng = Random(1)
    common_words = [f"w{n}" for n in range(24_000)]
    rare_words = [chr(0xAC00 + 28 * n) for n in range(200)]
    bodies = [rng.sample(common_words, 12_000) for _ in range(24)]
    bodies += [rng.sample(rare_words, 40) for _ in range(24)]
    comments = [
        {"post_id": f"p{i:02}", "run_date": RUN_DATE, "body": " ".join(body)}
        for i, body in enumerate(bodies)
    ]
    lake = lake_of(forum_comments=comments)
    dominant_topics = collect_tuples(
        topics.train_topic_model(lake, topics=2).filter("weight > 0.5")
    )
    assert (
        len({row.topic for row in dominant_topics[:24]})
        == len({row.topic for row in dominant_topics[24:]})
        == 1
    )
    assert set(dominant_topics[-1].top_words) <= set(rare_words) and set(
        dominant_topics[0].top_words
    ) <= set(common_words)

    new_comments = [
        {"post_id": "q", "run_date": RUN_DATE, "body": " ".join(rare_words[:5])}
    ]
    lake.table("forum_comments").append(
        lake_of(forum_comments=new_comments).read("forum_comments")
    )
    assignments = collect_tuples(
        topics.assign_topics(lake).filter("weight > 0.5"), "post_id", "topic"
    )
    assert assignments[-1] == ("q", dominant_topics[-1].topic)


def test_recommendations_scale_to_many_countries(lake_of, monkeypatch):
    monkeypatch.setattr(recommendations, "TRACKS_PER_LANE", 2)
    chart = [
        {
            "country_code": f"c{n}",
            "track_id": f"t{n % 3}",
            "chart_date": date(2023, 1, 1 + n % 28),
        }
        for n in range(700)
    ]
    lake = lake_of(country_weekly_chart=chart)
    assert (
        recommendations.recommend_tracks(lake, RECOMMENDATION_TEST_FROM).count()
        == 1_400
    )


def test_reactions_count_each_text_once_per_thread_and_mentioned_artist(spark, lake_of):
    # The thread and artists are synthetic.
    bodies = [
        "MINA, I love Mina",
        "MINA, I love Mina",
        "Sol was not good",
        "[removed]",
        None,
    ]
    lake = lake_of(
        forum_posts=[post(1, "Mina and Sol", "new single")],
        forum_comments=[
            {"post_id": "p1", "run_date": RUN_DATE, "body": body} for body in bodies
        ],
        artist_data=[
            {"id": name[0], "name": name} for name in ("Mina", "Mina", "Sol", "Unsung")
        ],
    )
    mina, sol, unsung, thread = collect_tuples(
        forum_reaction_sentiment(spark, lake.root.path)
    )
    assert mina[:6] == ("artist", "M", 2, 1, 0, 1) and mina[6] > 0
    assert sol[:6] == ("artist", "S", 2, 0, 1, 1) and sol[6] < 0
    assert unsung == ("artist", "U", 0, 0, 0, 0, None)
    assert thread == ("thread", "p1", 4, 1, 1, 2, pytest.approx((mina[6] + sol[6]) / 2))
