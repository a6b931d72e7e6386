"""Spark session setup, shared scratch storage, and helpers for running jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from chartroom.errors import ChartroomError
from chartroom.sources.folder import Folder, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The usual size of a Parquet row group, the smallest part of a file that a task can read.
ROW_GROUP_BYTES = 128 << 20

# Minimum compressed input size that justifies a separate task.
MIN_TASK_BYTES = 256 << 10

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep hash-based partial aggregation of sets and sketches well past the default of 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

Metrics = dict[str, Any]

_probing_enabled = ContextVar("probing", default=True)
_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on this tuning."""
    builder = SparkSession.builder.appName("chartroom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory, which all executors can access.

    Falls back to a temporary directory only in local mode, where all tasks share one disk.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ChartroomError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartroom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a folder in shared storage that is deleted when its scope or the application ends."""
    folder = Folder(spark, get_shared_folder(spark)).make_temporary(
        f"chartroom-{uuid.uuid4().hex}"
    )
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created by the block and its concurrent jobs.

    Intended for frequently repeated steps that write out all their results, such as micro-batches.
    """
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so the result survives executor loss.

    This truncates the lineage like a checkpoint, but the result is columnar and has size
    statistics, so the planner can pick good join strategies even after many iterations.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession) / "rows")


def _write_and_reload(rows: DataFrame, target: Folder) -> DataFrame:
    rows.write.parquet(target.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(target.literal)


def observe_metrics(
    rows: DataFrame, /, **agg_exprs: Column
) -> tuple[DataFrame, Callable[[], Metrics]]:
    """Attach global numeric aggregates to be computed during the next action on ``rows``.

    Returns the observed DataFrame and a function that fetches the metrics after the action. All
    metrics are 0 for empty input, where Spark may skip the observation entirely.
    """
    observation = Observation()
    rows = rows.observe(
        observation, *[expr.alias(name) for name, expr in agg_exprs.items()]
    )

    def get_metrics() -> Metrics:
        # Observation.get fails on the empty row left by a skipped observation.
        observed = observation.get if observation._jo.getRow().size() else {}
        return {name: observed.get(name) or 0 for name in agg_exprs}

    return rows, get_metrics


def materialize_with_metrics(
    rows: DataFrame, /, **agg_exprs: Column
) -> tuple[DataFrame, Metrics]:
    """Materialize ``rows`` and compute aggregates over them in the same pass."""
    rows, get_metrics = observe_metrics(rows, **agg_exprs)
    return materialize(rows), get_metrics()


class ScratchTables:
    """Intermediate tables that are deleted when the ``with`` block exits, or earlier via ``free``.

    Any result that depends on them must be materialized before the block exits.
    """

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, ManagedFolder]] = []

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.free(*[rows for rows, _ in self._tables])

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a scratch table."""
        folder = create_scratch_folder(rows.sparkSession)
        materialized = _write_and_reload(rows, folder / "rows")
        self._tables.append((materialized, folder))
        return materialized

    def keep_and_count(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``rows`` as a scratch table and count them in the same pass."""
        rows, get_metrics = observe_metrics(rows, size=count("*"))
        return self.keep(rows), get_metrics()["size"]

    def free(self, *tables: DataFrame) -> None:
        """Delete the files backing the given scratch tables, which must not be read again."""
        ids_to_free = {id(rows) for rows in tables}
        for rows, folder in self._tables:
            if id(rows) in ids_to_free:
                folder.remove()
        self._tables = [
            entry for entry in self._tables if id(entry[0]) not in ids_to_free
        ]


@contextmanager
def shuffles_freed_early(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block.

    Otherwise the files remain until the next garbage collection, so a job with many write steps
    needs disk space for all of its shuffles at once.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    if previous_value == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total input file size of ``rows`` from plan statistics, without reading data."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


@contextmanager
def without_probing() -> Iterator[None]:
    """Treat all inputs as small so building a plan runs no jobs. Skew handling is left to Spark."""
    token = _probing_enabled.set(False)
    try:
        yield
    finally:
        _probing_enabled.reset(token)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the auto-broadcast threshold."""
    if not _probing_enabled.get():
        return True
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    return get_input_bytes(rows) <= int(number) * 1024 ** "bkmgtp".index(unit or "b")


def computed_once(rows: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless its input is so small that recomputing is cheaper."""
    return rows if is_broadcastable(rows) else materialize(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, before any AQE coalescing."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has too few input files to use all cores.

    Intended for use before expensive per-row work. A table that has many files, or is large
    enough to be split anyway, is returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    input_bytes = get_input_bytes(rows)
    num_partitions = min(num_cores, input_bytes // MIN_TASK_BYTES)
    if (
        input_bytes < num_cores * ROW_GROUP_BYTES
        and len(rows.inputFiles()) < num_partitions
    ):
        return rows.repartition(num_partitions)
    return rows


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all finish."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        targets = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
