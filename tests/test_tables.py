"""Test tables, file formats, lakes and the scratch folder."""

from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count

from chartroom import Lake, schemas
from chartroom.errors import ChartroomError, ConcurrentWriteError, MissingInputError
from chartroom.runtime import (
    run_concurrently,
    materialize,
    observe_metrics,
    get_shared_folder,
)
from chartroom.sources.formats import CSV_WITH_HEADER
from chartroom.sources.table import TableSpec
from tests.support import make_df, collect_tuples

ONE, TWO = date(2023, 7, 6), date(2023, 7, 13)
CHART_TABLE = "global_weekly_chart"


def entries(spark, *rows):
    return make_df(spark, "chart_date date, rank int", rows).to(
        schemas.GLOBAL_WEEKLY_CHART
    )


def content(lake):
    return collect_tuples(lake.read(CHART_TABLE), "chart_date", "rank")


@pytest.fixture(params=["inherited", "written"])
def lake(request, spark, lake_of, tmp_path):
    """Return a lake with the same three rows, stored in a plain file or committed by an append."""
    rows = [(None, 0), (ONE, 1), (TWO, 2)]
    if request.param == "inherited":
        return lake_of(
            **{CHART_TABLE: [{"chart_date": day, "rank": rank} for day, rank in rows]}
        )
    lake = Lake(spark, tmp_path / "a lake {1}%")
    lake.table(CHART_TABLE).append(entries(spark, *rows))
    return lake


def test_replace_is_idempotent_and_preserves_other_and_null_partitions(spark, lake):
    for _ in range(2):
        lake.table(CHART_TABLE).replace([(ONE,)], entries(spark, (ONE, 7), (ONE, 7)))
        assert content(lake) == [(None, 0), (ONE, 7), (ONE, 7), (TWO, 2)]


def test_replace_with_empty_batch_clears_target_partitions(spark, lake):
    lake.table(CHART_TABLE).replace([(ONE,), (None,)], entries(spark))
    assert content(lake) == [(TWO, 2)]


def test_read_returns_only_requested_partitions(lake):
    assert collect_tuples(lake.table(CHART_TABLE).read([(TWO,), (None,)]), "rank") == [
        (0,),
        (2,),
    ]
    assert collect_tuples(lake.table(CHART_TABLE).read([])) == []


def test_table_can_be_overwritten_from_itself(lake):
    table = lake.table(CHART_TABLE)
    table.overwrite(table.read().filter("rank = 1"))
    assert content(lake) == [(ONE, 1)]


def test_interrupted_write_commits_no_rows_or_receipts(spark, lake, stopped_at):
    rows_before = content(lake)
    with stopped_at(f"tables/{CHART_TABLE}"):
        lake.table(CHART_TABLE).replace([(ONE,)], entries(spark, (ONE, 7)), {"load": 1})
    assert content(lake) == rows_before
    assert lake.table(CHART_TABLE).receipts == {}
    assert [Path(path).name for path in lake.table(CHART_TABLE).unused_folders()] == [
        f"chart_date={ONE}"
    ]


def test_read_snapshot_is_isolated_from_later_writes(spark, lake):
    snapshot_df = lake.read(CHART_TABLE)
    lake.table(CHART_TABLE).overwrite(entries(spark))
    assert snapshot_df.count() == 3
    assert content(lake) == []


def test_second_concurrent_writer_fails(spark, lake):
    first_writer = lake.table(CHART_TABLE)
    second_writer = lake.table(CHART_TABLE)
    first_writer.overwrite(entries(spark, (ONE, 8)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(entries(spark, (ONE, 9)))
    assert content(lake) == [(ONE, 8)]


def test_sandbox_reads_source_lake_without_modifying_it(spark, lake):
    files_before = sorted(Path(lake.root.path).rglob("*"))
    sandbox = Lake.sandbox(spark, lake.root.path)
    sandbox.table(CHART_TABLE).replace([(ONE,)], entries(spark, (ONE, 7)))
    assert content(sandbox) == [(None, 0), (ONE, 7), (TWO, 2)]
    assert sorted(Path(lake.root.path).rglob("*")) == files_before


def test_reading_missing_table_fails(spark, tmp_path):
    with pytest.raises(MissingInputError, match=CHART_TABLE):
        Lake(spark, tmp_path).read(CHART_TABLE)
    with pytest.raises(MissingInputError, match="not been built"):
        Lake(spark, tmp_path).table(TableSpec("analytics", "nothing")).read()


def test_csv_round_trip_is_lossless(spark, tmp_path):
    characters = 'a",\n\r\\\x00 \ufeff#'
    edge_cases = [
        "".join(chars) for n in range(4) for chars in product(characters, repeat=n)
    ]
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 1)
    df = make_df(
        spark,
        "first string, at timestamp_ntz, last string",
        [
            (text, timestamp, text)
            for text in (None, "NA", "null", "x" * 100_000, *edge_cases)
        ],
    )
    table = Lake(spark, tmp_path).table(
        TableSpec("staged", "t", df.schema, (), CSV_WITH_HEADER)
    )
    assert collect_tuples(table.overwrite(df).read()) == collect_tuples(df)


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(f"{shared_folder}/" in path for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(ChartroomError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("size", [0, 4])
def test_observed_metrics_are_available_even_if_spark_prunes_empty_stage(spark, size):
    observed_df, get_metrics = observe_metrics(
        spark.range(9).filter(f"id < {size}"), size=count("*")
    )
    materialize(observed_df.hint("rebalance"))
    assert get_metrics() == {"size": size}


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_cleanup_removes_only_expired_files_from_current_run(
    spark, lake, stopped_at, monkeypatch
):
    lake.table(CHART_TABLE).replace([(ONE,)], entries(spark, (ONE, 5)))
    monkeypatch.setattr("chartroom.sources.table._own_folders", {})
    lake.table(CHART_TABLE).replace([(ONE,)], entries(spark, (ONE, 6)))
    other_run_folders = lake.table(CHART_TABLE).expired_folders(timedelta(0))
    lake.table(CHART_TABLE).replace([(ONE,)], entries(spark, (ONE, 7)), {"load": 1})
    with stopped_at(f"tables/{CHART_TABLE}"):
        lake.table(CHART_TABLE).append(entries(spark, (TWO, 8)))

    table = lake.table(CHART_TABLE)
    assert [table.clean_up(timedelta(hours=hours)) for hours in (1, 0, 0)] == [0, 1, 0]
    assert table.expired_folders(timedelta(0)) == other_run_folders != []
    assert len(table.unused_folders()) == len(other_run_folders) + 1
    assert content(lake) == [(None, 0), (ONE, 7), (TWO, 2)] and table.receipts == {
        "load": 1
    }
