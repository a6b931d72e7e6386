"""Publish files to fixed paths, for tools that cannot read the commit log.

Executors write all output to a staging folder. Each completed file is then moved to its target,
overwriting any previous version. The ``path`` column gives the target relative to the root.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, substring

from chartroom.runtime import get_shuffle_partitions
from chartroom.sources.folder import Folder
from chartroom.sources.formats import CSV_WITH_HEADER

# Moves block on storage I/O, so paths are published concurrently.
MAX_CONCURRENT_MOVES = 16


def publish_csv_folders(df: DataFrame, root: Folder, paths: Iterable[str]) -> None:
    """Overwrite each folder in ``paths`` with its rows, if any, as CSV part files with headers.

    Part files are numbered. Extra parts from a previous version are truncated to just the header.
    """
    header = ",".join(df.drop("path").columns) + "\n"
    with _staging_folder(root) as staging:
        CSV_WITH_HEADER.write(df.hint("rebalance", "path"), staging.path, ["path"])
        staged_folders = _folders_by_path(staging)

        def publish(path: str) -> None:
            _move_parts(
                staged_folders.get(path, staging / uuid.uuid4().hex),
                root / path,
                header,
            )

        _publish_concurrently(paths, publish)


def publish_csv_files(df: DataFrame, root: Folder) -> None:
    """Write one CSV file with a header for each distinct ``path``."""
    with _staging_folder(root) as staging:
        # Without a partition count, Spark coalesces by size and one task writes all the small files.
        CSV_WITH_HEADER.write(
            df.repartition(get_shuffle_partitions(df), "path"), staging.path, ["path"]
        )
        _move_single_files(staging, root)


def publish_bytes(files_df: DataFrame, root: Folder) -> None:
    """Write each row's non-empty binary ``content`` to its ``path``, byte for byte.

    Spark's text writer always appends a line separator, so each file's last byte is used as one.
    """
    last_byte_col = F.hex(substring("content", -1, 1))
    leading_bytes = substring("content", 1, length("content") - 1).cast("string")
    for (last_byte,) in files_df.select(last_byte_col).distinct().collect():
        with _staging_folder(root) as staging:
            writer = (
                files_df.filter(last_byte_col == last_byte)
                .select("path", leading_bytes)
                .write.partitionBy("path")
            )
            writer.options(lineSep=chr(int(last_byte, 16)), encoding="ISO-8859-1").text(
                staging.path
            )
            _move_single_files(staging, root)


@contextmanager
def _staging_folder(root: Folder) -> Iterator[Folder]:
    """Yield a temporary path on the same file system as ``root``, hidden from readers."""
    folder = root.make_temporary(f"_draft-{uuid.uuid4().hex}")
    try:
        yield folder / "files"
    finally:
        folder.remove()


def _folders_by_path(staging: Folder) -> dict[str, Folder]:
    return {
        unquote(name.removeprefix("path=")): staging / name
        for name in staging.children("path=*")
    }


def _move_parts(source: Folder, target: Folder, header: str) -> None:
    target_names = (f"part-{index:05}.csv" for index in count())
    header_only_parts = {"part-00000.csv", *target.children("part-*.csv")}
    for part, name in zip(source.children("part-*"), target_names, strict=False):
        (source / part).take_place_of(target / name)
        header_only_parts.discard(name)
    for name in header_only_parts:
        source.publish_text(name, header)
        (source / name).take_place_of(target / name)


def _move_single_files(staging: Folder, root: Folder) -> None:
    staged_folders = _folders_by_path(staging)

    def publish(path: str) -> None:
        (part,) = staged_folders[path].children("part-*")
        (staged_folders[path] / part).take_place_of(root / path)

    _publish_concurrently(staged_folders, publish)


def _publish_concurrently(paths: Iterable[str], publish: Callable[[str], None]) -> None:
    """Publish each distinct path once. Errors are raised only after in-flight moves finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(publish, set(paths)))
