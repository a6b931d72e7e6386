"""Nearest-neighbour search and style clustering of tracks by their audio features."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, expr

from chartroom.functions.audio import FEATURES, finite_or_null
from chartroom.operators.frames import create_report_df
from chartroom.operators.neighbours import find_nearest_neighbours
from chartroom.plans.analytics.models import scaled_audio
from chartroom.runtime import run_concurrently
from chartroom.sources.lake import Lake, read_tables
from chartroom.sources.table import TableSpec

STYLE_CENTROIDS = TableSpec("models", "audio_style_centres")

NUM_SIMILAR_TRACKS = 5
NUM_STYLES = 6

# k-means can converge to a poor local optimum, so it is run once per seed.
KMEANS_SEEDS = (1, 2, 3)

TRACKS_PER_TASK = 200_000
MIN_TASKS = 4


def get_complete_audio_features(audio_data: DataFrame) -> DataFrame:
    """Return scaled features for tracks whose eight features are all non-null and finite."""
    return (
        scaled_audio(audio_data)
        .withColumns({name: finite_or_null(name) for name in FEATURES})
        .dropna()
    )


def find_similar_tracks(
    audio_data: DataFrame, k: int = NUM_SIMILAR_TRACKS
) -> DataFrame:
    """Rank the approximate ``k`` nearest neighbours of each track with complete features."""
    vectors = get_complete_audio_features(audio_data).select(
        "id", array(*FEATURES).alias("vector")
    )
    return find_nearest_neighbours(vectors, k).selectExpr(
        "id as track_id", "place", "neighbour as neighbour_id", "distance"
    )


def train_style_clusters(lake: Lake, num_clusters: int = NUM_STYLES) -> None:
    """Cluster the lake's tracks with k-means and write the centroids, numbered in sorted order."""
    tracks = get_complete_audio_features(lake.read("audio_data"))
    num_tracks = tracks.count()
    centroids = (
        _fit_best_centroids(tracks, num_tracks, num_clusters) if num_tracks else []
    )
    records = [
        {"cluster": idx, "centre": centroid} for idx, centroid in enumerate(centroids)
    ]
    centroids_df = create_report_df(
        lake.spark, records, "cluster int, centre array<double>"
    )
    lake.table(STYLE_CENTROIDS).overwrite(centroids_df)


def _fit_best_centroids(
    tracks: DataFrame, num_tracks: int, num_clusters: int
) -> list[list[float]]:
    # Initialization samples by row position, so partition and sort independently of file layout.
    vectors = (
        tracks.repartition(MIN_TASKS + num_tracks // TRACKS_PER_TASK, "id")
        .sortWithinPartitions("id")
        .select(array_to_vector(array(*FEATURES)).alias("features"))
    )

    def fit_kmeans(
        seed: int, init_steps: int = 2
    ) -> tuple[int, float, list[list[float]]]:
        # The block solver fails when there are fewer distinct points than clusters.
        estimator = KMeans(
            k=num_clusters, seed=seed, initSteps=init_steps, tol=1e-3, solver="row"
        )
        model = estimator.fit(vectors)
        clusters = zip(model.clusterCenters(), model.summary.clusterSizes, strict=False)
        centroids = sorted(centroid.tolist() for centroid, size in clusters if size)
        return num_clusters - len(centroids), model.summary.trainingCost, centroids

    runs = run_concurrently(
        tracks.sparkSession, *[partial(fit_kmeans, seed) for seed in KMEANS_SEEDS]
    )
    if all(num_missing for num_missing, *_ in runs):
        # Retry with more initialization steps, since an extreme outlier uses up a whole step.
        runs.append(fit_kmeans(KMEANS_SEEDS[0], init_steps=2 * num_clusters))
    return min(runs)[-1]


def assign_styles(lake: Lake, audio_data: DataFrame) -> DataFrame:
    """Return the nearest stored cluster and its distance for each track with complete features."""
    distance_structs = [
        f"struct({_build_distance_expr(centroid)} as distance, {cluster} as cluster)"
        for cluster, centroid in lake.table(STYLE_CENTROIDS).read().collect()
    ]
    array_expr = f"cast(array({', '.join(distance_structs)}) as array<struct<distance: double, cluster: int>>)"
    return (
        get_complete_audio_features(audio_data)
        .withColumn("nearest", array_min(expr(array_expr)))
        .selectExpr("id as track_id", "nearest.cluster", "nearest.distance")
    )


def _build_distance_expr(centroid: list[float]) -> str:
    squared_diffs = [
        f"pow({name} - {value!r}d, 2)"
        for name, value in zip(FEATURES, centroid, strict=True)
    ]
    return f"sqrt({' + '.join(squared_diffs)})"


def approx_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog track's five approximate nearest neighbours by audio features."""
    return find_similar_tracks(*read_tables(spark, data_dir, "audio_data"))


def audio_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the catalog into six audio styles and return each track's assignment."""
    lake = Lake.sandbox(spark, data_dir)
    train_style_clusters(lake)
    return assign_styles(lake, lake.read("audio_data"))
