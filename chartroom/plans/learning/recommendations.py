"""Recommend the tracks most likely to enter each country's chart next.

A score is the log of the product of two learned factors. The first is the odds of the track
entering any given new country within five weeks, from a logistic regression on its recent
diffusion. The second is the country's relative affinity for tracks of the same origin (the
country where a track first charted). Neither factor requires a cross join of tracks and
countries for training.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    desc,
    exp,
    explode,
    expr,
    get,
    lit,
    ln,
    log1p,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from chartroom.defaults import RECOMMENDATION_TEST_FROM
from chartroom.operators.joins import broadcast_if_small
from chartroom.operators.ranking import top_k_per_group
from chartroom.plans.charts.tracks import filter_valid_entries
from chartroom.plans.learning.linear import LinearModel
from chartroom.runtime import materialize, materialize_with_metrics
from chartroom.sources.lake import Lake
from chartroom.sources.table import TableSpec

SPREAD_MODEL = TableSpec("models", "track_spread")
RECOMMENDATIONS = TableSpec("analytics", "country_track_recommendations")

RECOMMENDED_TRACKS = 20
HORIZON_DAYS = 35

# Number of training snapshots, taken one horizon apart going back from the end of the history.
TRAINING_HORIZONS = 6

# Approximate number of tracks per hash bucket ("lane"). Each bucket is scored for all countries.
TRACKS_PER_LANE = 100_000

# Decay time constant: a country entry's contribution to a track's pace is 1/e after this many days.
PACE_DAYS = 21

# Pseudo-count added to each origin-destination pair so small samples cannot give a strong affinity.
ROUTE_PRIOR = 10

INPUTS = ("log_pace", "log_countries", "log_age", "log_idle")


def build_country_entry_sequences(history: DataFrame) -> DataFrame:
    """Return each track's ``countries`` and first-entry ``dates`` in chronological order."""
    return (
        history.groupBy("track_id", "country_code")
        .agg(F.min("chart_date").alias("arrival"))
        .groupBy("track_id")
        .agg(sort_array(collect_list(struct("arrival", "country_code"))).alias("stops"))
        .selectExpr(
            "track_id",
            "stops.country_code as countries",
            "stops.arrival as dates",
            "stops[0].country_code as origin",
        )
    )


def add_diffusion_features(tracks: DataFrame, cutoff: Column) -> DataFrame:
    """Add point-in-time features from entries before ``cutoff``, dropping tracks that have none.

    ``reached`` counts the countries entered before the cutoff, and ``gained`` counts those
    entered during the following horizon.
    """

    def add_decayed_entry(acc: Column, age: Column) -> Column:
        return acc + exp(-age / PACE_DAYS)

    horizon_entries = F.filter("ages", lambda age: age.between(1 - HORIZON_DAYS, 0))
    return (
        tracks.where(get("dates", 0) < cutoff)
        .withColumn(
            "ages", transform("dates", lambda entry_date: date_diff(cutoff, entry_date))
        )
        .withColumn("gained", size(horizon_entries))
        .withColumn("ages", F.filter("ages", lambda age: age > 0))
        .withColumns(
            {
                "reached": size("ages"),
                "log_pace": log1p(aggregate("ages", lit(0.0), add_decayed_entry)),
                "log_countries": log1p(size("ages")),
                "log_age": ln(array_max("ages")),
                "log_idle": ln(array_min("ages")),
            }
        )
    )


def _count_country_transitions(tracks: DataFrame) -> DataFrame:
    """Count the tracks that spread from origin to destination, for each observed country pair."""
    entries = tracks.select("origin", explode("countries").alias("country_code"))
    transition_count = count_if(col("origin") != col("country_code")).alias("moved")
    return entries.groupBy("origin", "country_code").agg(transition_count)


def _fit_diffusion_model(
    tracks: DataFrame, end: date, num_countries: int
) -> LinearModel:
    """Fit a binomial model on rows grouped by features: weight is trials, label is success rate."""
    cutoffs = [
        end - timedelta(HORIZON_DAYS * lag) for lag in range(1, TRAINING_HORIZONS + 1)
    ]
    training_df = (
        add_diffusion_features(
            tracks.withColumn("day", explode(lit(cutoffs))), col("day")
        )
        .withColumn("weight", num_countries - col("reached"))
        .where("weight > 0")
        .groupBy(*INPUTS)
        .agg(
            expr("sum(gained) / sum(weight) as label"), F.sum("weight").alias("weight")
        )
    )
    return LinearModel.fit("binomial", materialize(training_df), INPUTS)


def _select_top_candidates(
    tracks: DataFrame, transitions: DataFrame, num_buckets: int, k: int
) -> DataFrame:
    """Score every track and merge the per-bucket top ``k`` into each country's exact top ``k``."""

    def top_k_in_bucket(
        tracks_pdf: pd.DataFrame, transitions_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        tracks_pdf, results = tracks_pdf.sort_values("track_id", ignore_index=True), []
        outbound = transitions_pdf.groupby("origin")["moved"].sum()
        origin_idx = outbound.index.get_indexer(tracks_pdf["origin"])
        charted = tracks_pdf["countries"].explode()
        charted_idx = charted.groupby(charted.to_numpy()).groups
        for country, inbound in transitions_pdf.groupby("country_code"):
            observed = inbound.set_index("origin")["moved"].reindex(
                outbound.index, fill_value=0
            )
            expected = outbound * observed.sum() / max(outbound.sum(), 1)
            affinities = np.log(
                (observed + ROUTE_PRIOR) / (expected + ROUTE_PRIOR)
            ).to_numpy()
            scores = (tracks_pdf["log_odds"] + affinities[origin_idx]).drop(
                charted_idx.get(country, [])
            )
            top_scores = scores.nlargest(k)
            results += [
                (country, tracks_pdf["track_id"][idx], score)
                for idx, score in top_scores.items()
            ]
        return pd.DataFrame(results, columns=["country_code", "track_id", "score"])

    bucket_id = pmod(F.hash("track_id"), lit(num_buckets)).alias("lane")
    all_bucket_ids = explode(sequence(lit(0), lit(num_buckets - 1)))
    candidates = (
        tracks.select("track_id", "origin", "countries", "log_odds", bucket_id)
        .groupBy("lane")
        .cogroup(transitions.withColumn("lane", all_bucket_ids).groupBy("lane"))
        .applyInPandas(
            top_k_in_bucket, "country_code string, track_id string, score double"
        )
    )
    return top_k_per_group(candidates, ["country_code"], k, desc("score"), "track_id")


def recommend_tracks(
    lake: Lake, test_from: date, k: int = RECOMMENDED_TRACKS
) -> DataFrame:
    """Write and return each country's top ``k`` tracks, based on charts before ``test_from``.

    ``charted_later`` flags recommendations that charted in that country on or after that date.
    The overall precision is stored with the model.
    """
    entries = filter_valid_entries(lake.read("country_weekly_chart"))
    is_train = col("chart_date") < test_from
    tracks, metrics = materialize_with_metrics(
        build_country_entry_sequences(entries.where(is_train)), size=count("*")
    )

    transitions = materialize(_count_country_transitions(tracks))
    model = _fit_diffusion_model(
        tracks, test_from, transitions.select("country_code").distinct().count()
    )
    scored = add_diffusion_features(tracks, lit(test_from)).withColumn(
        "log_odds", model.value()
    )
    top_tracks = materialize(
        _select_top_candidates(
            scored, transitions, metrics["size"] // TRACKS_PER_LANE + 1, k
        )
    )

    join_keys = ["country_code", "track_id"]
    hits = entries.where(~is_train).join(
        broadcast_if_small(top_tracks), join_keys, "left_semi"
    )
    hits = hits.selectExpr(*join_keys, "true as seen")
    evaluated = top_tracks.join(hits.distinct(), join_keys, "left").selectExpr(
        "country_code",
        "place",
        "track_id",
        "score",
        "seen is not null as charted_later",
    )
    recommendations = lake.table(RECOMMENDATIONS).overwrite(evaluated).read()
    eval_metrics = recommendations.selectExpr(
        "count(*) as recommendations", "avg(int(charted_later)) as share_charted_later"
    )
    model.store(lake, SPREAD_MODEL, eval_metrics.first().asDict())
    return recommendations


def country_track_recommendations(
    spark: SparkSession, data_dir: str, test_from: date = RECOMMENDATION_TEST_FROM
) -> DataFrame:
    """Return the 20 tracks most likely to chart in each country, and whether they later did."""
    return recommend_tracks(Lake.sandbox(spark, data_dir), test_from)
