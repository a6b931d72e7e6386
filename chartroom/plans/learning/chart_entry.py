"""Predict whether a track enters a country chart, using only audio and catalog features."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p

from chartroom.functions.audio import FEATURES
from chartroom.functions.credits import lead_id
from chartroom.operators.joins import salted_join
from chartroom.plans.analytics.models import track_audio
from chartroom.plans.learning.linear import LinearModel, EvaluationMetrics
from chartroom.runtime import materialize
from chartroom.sources.lake import Lake
from chartroom.sources.table import TableSpec

ENTRY_MODEL = TableSpec("models", "chart_entry")

CATALOG_SOURCES = ("track_data", "audio_data", "artist_data", "album_data")

# Matches about a quarter of track ids, which are held out from training for evaluation.
HOLDOUT_ID_PATTERN = r"[0-9a-f]\z"

# Feature name -> (default for missing values, lower clipping bound, upper clipping bound).
NUMERIC_FEATURE_SPECS = {
    **{name: (0.5, 0, 3) for name in FEATURES},
    "minutes": (3.5, 0, 10),
    "track_number": (4, 1, 20),
    "credits": (1, 0, 5),
    "markets": (0, 0, 200),
    "explicit": (0, 0, 1),
    "popularity": (50, 0, 100),
    "log_followers": (10, 0, 25),
    "years_after_2020": (0, -10, 30),
    "album_tracks": (6, 1, 30),
    "single": (0, 0, 1),
}

# Nulls in these features are informative: each signals no matching row in a joined table.
MISSING_INDICATOR_FEATURES = ("energy", "popularity", "years_after_2020")

FEATURE_COLUMNS = (
    *NUMERIC_FEATURE_SPECS,
    *[f"no_{name}" for name in MISSING_INDICATOR_FEATURES],
)


def build_track_features(
    track_data: DataFrame,
    audio_data: DataFrame,
    artist_data: DataFrame,
    album_data: DataFrame,
) -> DataFrame:
    """Build one row of finite features per ``track_id``, imputing missing values."""
    artists = artist_data.groupBy(col("id").alias("lead")).agg(
        F.max("popularity").alias("popularity"),
        log1p(F.max("followers_total")).alias("log_followers"),
    )
    albums = album_data.selectExpr(
        "id as album_id",
        "date_diff(release_date, date'2020-01-01') / 365.25d as years_after_2020",
        "total_tracks as album_tracks",
        "album_type = 'single' as single",
    )
    imputed_features = [
        f"least(greatest(coalesce(nanvl(double({name}), null), {default}), {low}), {high}) as {name}"
        for name, (default, low, high) in NUMERIC_FEATURE_SPECS.items()
    ]
    missing_indicators = [
        f"double({name} is null) as no_{name}" for name in MISSING_INDICATOR_FEATURES
    ]
    return (
        track_data.withColumn("lead", lead_id())
        .selectExpr(
            "id as track_id",
            "album_id",
            "lead",
            "duration_ms / 60000 as minutes",
            "track_number",
            "array_size(artists) as credits",
            "array_size(available_markets) as markets",
            "explicit",
        )
        .transform(salted_join, artists, "lead", "left")
        .transform(salted_join, albums, "album_id", "left", keys_from=track_data)
        .join(track_audio(audio_data), "track_id", "left")
        .selectExpr("track_id", *imputed_features, *missing_indicators)
    )


def train_chart_entry_model(lake: Lake) -> DataFrame:
    """Fit and store a logistic regression; return every track's label, split and probability."""
    charted = (
        lake.read("country_weekly_chart")
        .selectExpr("track_id", "1d as label")
        .distinct()
    )
    tracks = materialize(
        build_track_features(*map(lake.read, CATALOG_SOURCES))
        .join(charted, "track_id", "left")
        .fillna(0, ["label"])
        .withColumn("held_out", col("track_id").rlike(HOLDOUT_ID_PATTERN))
    )
    model = LinearModel.fit("binomial", tracks.filter("not held_out"), FEATURE_COLUMNS)
    predictions = tracks.withColumn("probability", model.probability())
    model.store(lake, ENTRY_MODEL, _evaluate_model(predictions.filter("held_out")))
    return predictions.selectExpr(
        "track_id", "label = 1 as charted", "held_out", "probability"
    )


def score_tracks(lake: Lake, track_data: DataFrame) -> DataFrame:
    """Predict chart entry probability with the stored model for any tracks, e.g. new releases."""
    features = build_track_features(track_data, *map(lake.read, CATALOG_SOURCES[1:]))
    probability = LinearModel.load(lake, ENTRY_MODEL).probability()
    return features.select("track_id", probability.alias("probability"))


def _evaluate_model(holdout: DataFrame) -> EvaluationMetrics:
    num_tracks, num_charted = holdout.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(holdout) if 0 < num_charted < num_tracks else None
    return {
        "held_out_tracks": num_tracks,
        "held_out_charted": num_charted,
        "area_under_roc": auc,
    }


def chart_entry_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog track's predicted probability of entering a country chart."""
    return train_chart_entry_model(Lake.sandbox(spark, data_dir))
