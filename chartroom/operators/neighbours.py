"""Approximate nearest neighbour search for low-dimensional vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    collect_list,
    count,
    flatten,
    percentile_approx,
    posexplode,
    sort_array,
)

Batches = Iterator[pa.RecordBatch]

# Each task needs enough rows to fill its search windows, but also has to sort them.
MIN_ROWS_PER_TASK = 8_192
MAX_ROWS_PER_TASK = 500_000

BLOCK = 128

# Maximum number of points added to the search buffer at a time, regardless of Arrow batch size.
CHUNK_ROWS = 10_000

# Fraction of points in each tail that is ignored when sizing the grids.
OUTLIER_FRACTION = 0.01

# Coordinates are clipped to this bound during candidate selection so squaring cannot overflow.
DISTANCE_SENTINEL = 1e100


def find_nearest_neighbours(
    points: DataFrame, k: int, num_curves: int = 12, window_radius: int = 384
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each (``id``, ``vector``) row.

    Points are sorted along ``num_curves`` Z-order curves, each over a differently rotated and
    shifted grid. The grids cover most of the points and have 2^32 cells per dimension, so they
    resolve dense clusters as well as sparse data. On each curve, a point is compared with at
    least ``window_radius`` points before and after it. The nearest candidates across all curves
    are returned with their exact Euclidean ``distance`` and their rank as ``place``.

    Work per point is constant, and rows are range-partitioned by curve position, so neither
    dense regions nor millions of identical points cause skew. The search buffers only a sliding
    segment of the curve, so its memory use is independent of the number of points.
    """
    num_points, low, high = points.agg(
        count("*"),
        percentile_approx(array_min("vector"), OUTLIER_FRACTION),
        percentile_approx(array_max("vector"), 1 - OUTLIER_FRACTION),
    ).first()
    num_rows = num_points * num_curves
    extent = (
        min(2 * (high - low), DISTANCE_SENTINEL) if num_points and high > low else 1.0
    )
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(num_cores, num_rows // MIN_ROWS_PER_TASK),
        math.ceil(num_rows / MAX_ROWS_PER_TASK),
    )
    sort_cols = ("curve", "cell", "id")
    candidates_df = (
        points.select("id", "vector")
        .mapInArrow(
            _make_z_order_mapper(num_curves, extent),
            "id string, vector array<double>, curve int, cell binary",
        )
        .repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("cell")
        .mapInArrow(
            _make_neighbour_search(k, window_radius),
            "id string, finds array<struct<distance double, neighbour string>>",
        )
    )
    top_k = F.slice(sort_array(array_distinct(flatten(collect_list("finds")))), 1, k)
    return (
        candidates_df.groupBy("id")
        .agg(top_k.alias("best"))
        .select("id", posexplode("best").alias("position", "find"))
        .selectExpr("id", "position + 1 as place", "find.neighbour", "find.distance")
    )


def _make_z_order_mapper(
    num_curves: int, extent: float
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that emits each point once per curve.

    ``cell`` is the point's Z-order index on that curve. The grid wraps around beyond its extent,
    so outliers cannot reduce its resolution.
    """

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            dimensions = vectors.shape[1]
            for curve in range(num_curves):
                rng = np.random.default_rng(curve)
                rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
                position = (vectors @ rotation / extent + rng.random(dimensions)) % 1
                coordinates = (position * (2**32 - 1)).astype(">u4")
                bits = np.unpackbits(coordinates.view(np.uint8)).reshape(
                    -1, dimensions, 32
                )
                interleaved = pa.py_buffer(np.packbits(bits.transpose(0, 2, 1)))
                cell_type = pa.binary(4 * dimensions)
                cell = pa.Array.from_buffers(cell_type, len(batch), [None, interleaved])
                curve_batch = batch.append_column(
                    "curve", np.full(len(batch), curve, np.int32)
                )
                yield curve_batch.append_column("cell", cell.cast(pa.binary()))

    return assign_cells


def _make_neighbour_search(k: int, window_radius: int) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that finds each point's ``k`` nearest candidates.

    Candidates come from a window around the point on the same curve.
    """
    margin = max(window_radius, k)

    def find_nearest_indices(vectors: np.ndarray, start: int, end: int) -> np.ndarray:
        num_neighbours = min(k, len(vectors) - 1)
        indices = np.empty((len(vectors), num_neighbours), np.int64)
        for block_start in range(start, end, BLOCK):
            window_start = max(block_start - window_radius, 0)
            block = vectors[block_start : block_start + BLOCK]
            window = vectors[window_start : block_start + BLOCK + window_radius]
            # Centre on the block median to avoid losing precision in dense clusters.
            centre = np.median(block, axis=0)
            block, window = block - centre, window - centre
            # Squared distances, omitting a term that is constant within each row.
            sq_distances = block @ (-2 * window.T)
            sq_distances += np.square(window).sum(axis=1)
            np.fill_diagonal(sq_distances[:, block_start - window_start :], np.inf)
            for rank in range(num_neighbours):
                closest = sq_distances.argmin(axis=1)
                indices[block_start : block_start + BLOCK, rank] = (
                    window_start + closest
                )
                sq_distances[np.arange(len(block)), closest] = np.inf
        return indices[start:end]

    def find_candidates(
        segment: pa.RecordBatch, start: int, end: int
    ) -> pa.RecordBatch:
        vectors = segment["vector"].flatten().to_numpy().reshape(len(segment), -1)
        indices = find_nearest_indices(
            vectors.clip(-DISTANCE_SENTINEL, DISTANCE_SENTINEL), start, end
        )
        distances = np.linalg.norm(vectors[indices] - vectors[start:end, None], axis=2)
        candidates = pa.StructArray.from_arrays(
            [distances.ravel(), segment["id"].take(indices.ravel())],
            ["distance", "neighbour"],
        )
        offsets = np.arange(len(indices) + 1, dtype=np.int32) * indices.shape[1]
        candidate_lists = pa.ListArray.from_arrays(offsets, candidates)
        return pa.record_batch(
            {"id": segment["id"][start:end], "finds": candidate_lists}
        )

    def search_curve(chunks: Batches) -> Batches:
        buffer, processed_end = next(chunks), 0
        for chunk in chunks:
            # Search a block only once its entire window is buffered.
            ready_end = (
                processed_end + (len(buffer) - margin - processed_end) // BLOCK * BLOCK
            )
            if ready_end > processed_end:
                yield find_candidates(buffer, processed_end, ready_end)
                processed_end = min(ready_end, margin)
                buffer = buffer.slice(ready_end - processed_end)
            buffer = pa.concat_batches([buffer, chunk])
        yield find_candidates(buffer, processed_end, len(buffer))

    def iter_chunks(batches: Batches) -> Batches:
        for batch in batches:
            _, starts, sizes = np.unique(
                batch["curve"], return_index=True, return_counts=True
            )
            for start, end in zip(starts, starts + sizes, strict=True):
                for offset in range(start, end, CHUNK_ROWS):
                    yield batch.slice(offset, min(end - offset, CHUNK_ROWS))

    def search_partition(batches: Batches) -> Batches:
        for _, chunks in groupby(
            iter_chunks(batches), lambda chunk: chunk["curve"][0].as_py()
        ):
            yield from search_curve(chunks)

    return search_partition
