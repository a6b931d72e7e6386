"""Test publishing CSV files to fixed paths by reading the output without Spark."""

import csv
from pathlib import Path

import pytest

from chartroom.sources.folder import Folder
from chartroom.sources.published import (
    MAX_CONCURRENT_MOVES,
    publish_csv_files,
    publish_csv_folders,
)
from tests.support import make_df

ROW_SCHEMA = "path string, value string"
PATHS = [f"day{i % 2}/chart {i}.csv" for i in range(MAX_CONCURRENT_MOVES + 4)]


def read_csv_values(*files: Path) -> list[str]:
    return [
        row["value"]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_concurrent_moves_overwrite_only_their_target_files(spark, tmp_path):
    root = Folder(spark, str(tmp_path))
    publish_csv_files(
        make_df(spark, ROW_SCHEMA, [(path, "old") for path in PATHS[:5]]), root
    )
    publish_csv_files(
        make_df(spark, ROW_SCHEMA, [(path, path) for path in PATHS[1:]]), root
    )
    assert read_csv_values(*[tmp_path / path for path in PATHS]) == ["old", *PATHS[1:]]
    assert sorted(child.name for child in tmp_path.iterdir()) == ["day0", "day1"]


def test_folders_without_rows_get_header_only_csv(spark, tmp_path):
    root, (emptied_path, populated_path, *_) = Folder(spark, str(tmp_path)), PATHS
    publish_csv_folders(
        make_df(spark, ROW_SCHEMA, [(emptied_path, "old")]), root, [emptied_path]
    )
    publish_csv_folders(
        make_df(spark, ROW_SCHEMA, [(populated_path, "new")]),
        root,
        [*PATHS, populated_path],
    )
    for path in PATHS:
        (part_file,) = (tmp_path / path).glob("part-*.csv")
        assert part_file.read_text() == (
            "value\nnew\n" if path == populated_path else "value\n"
        )


def test_failed_move_raises_and_cleans_up_staging_files(spark, tmp_path, monkeypatch):
    def fail_move(source: Folder, target: Folder) -> None:
        raise OSError("the storage is gone")

    monkeypatch.setattr(Folder, "take_place_of", fail_move)
    with pytest.raises(OSError, match="storage is gone"):
        publish_csv_files(
            make_df(spark, ROW_SCHEMA, [(PATHS[0], "new")]),
            Folder(spark, str(tmp_path)),
        )
    assert not list(tmp_path.iterdir())
