"""Tests for chart file loads, resumable backfills and the weekly refresh."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from chartroom.errors import MissingInputError
from chartroom.plans.analytics.refresh import WEEKLY_DASHBOARD, refresh_weekly
from chartroom.plans.analytics.tables import GLOBAL_WEEKLY_SUMMARY
from chartroom.plans.charts import sql
from chartroom.plans.charts.archive import archive_charts, list_archive
from chartroom.plans.charts.downloads import (
    COUNTRY_WEEKLY,
    GLOBAL_WEEKLY,
    GLOBAL_YEARLY,
)
from chartroom.plans.charts.loads import backfill_charts, catch_up_chart, load_chart
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import assert_same_rows, collect_records, run_sql, collect_tuples

RUN = date(2023, 7, 8)
WEEK = date(2023, 7, 6)
EARLIER = date(2023, 6, 29)


def download(chart_date, streams, hour=0, edition="global-weekly"):
    return {
        "file_name": f"regional-{edition}-{chart_date}.csv",
        "downloaded_at": datetime(2023, 7, 8, hour),
        "uri": "music:track:a",
        "streams": str(streams),
    }


def read_cleaned_files_directly(lake):
    """Read all cleaned CSV files as an external consumer would, bypassing the lake's readers."""
    files = Path(lake.root.path).glob("transformed_data/chart/*/*.csv/*.csv")
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(True))
    ]


@pytest.fixture
def folder(tmp_path):
    """Return a helper that writes a mapping of file names to contents to a download directory."""

    def write_files(files):
        for file_name, content in files.items():
            (tmp_path / file_name).write_text(content, newline="")
        return str(tmp_path)

    return write_files


@pytest.fixture
def lake(lake_of):
    existing_rows = [
        {"country_code": "DE", "chart_date": chart_date, "rank": 9}
        for chart_date in (EARLIER, WEEK)
    ]
    return lake_of(country_weekly_chart=existing_rows)


def test_load_maps_columns_by_name_and_writes_every_zone(lake, folder):
    download_dir = folder(
        {
            f"regional-kr-weekly-{WEEK}.csv": "rank,uri,track_name,streams\n"
            '1,music:track:a,"\'x ""q"",\ny\'",5\n'
            '2,music:track:b,bad,"1,234"\n',
            f"regional-FR-weekly-{WEEK}.csv": '\ufeff"streams",new,track_name,uri,rank\r\n'
            "7,?,NA,c,3\r\n",
            f"regional-kr-weekly-{WEEK} (1).csv": "rank,uri\n4,copy\n",
            f"regional-kr-weekly-{EARLIER}.csv": "rank,uri\n5,earlier\n",
        }
    )
    report = load_chart(lake, COUNTRY_WEEKLY, RUN, download_dir)

    expected_metrics = {
        "files": 2,
        "rows_loaded": 2,
        "rows_rejected": 1,
        "rows_replaced": 1,
    }
    assert expected_metrics.items() <= report.items()
    columns = (
        "rank",
        "track_id",
        "track_name",
        "streams",
        "country_code",
        "chart_date",
    )
    assert collect_tuples(lake.read("country_weekly_chart"), *columns) == [
        (1, "a", "x q,\ny", 5, "KR", WEEK),
        (3, "c", "NA", 7, "FR", WEEK),
        (9, None, None, None, "DE", EARLIER),
    ]
    archived_files = list(Path(lake.root.path).glob(f"raw_data/chart/{WEEK}/*.csv"))
    assert len(archived_files) == 2
    assert all(
        path.read_bytes() == Path(download_dir, path.name).read_bytes()
        for path in archived_files
    )
    quarantine_df = lake.table(COUNTRY_WEEKLY.quarantine).read()
    assert collect_tuples(quarantine_df, "track_name", "reason") == [
        ("bad", "bad_number")
    ]
    cleaned_rows = sorted(
        (row["track_id"], row["chart_date"])
        for row in read_cleaned_files_directly(lake)
    )
    assert cleaned_rows == [("a", str(WEEK)), ("c", str(WEEK))]


def test_header_only_file_clears_its_chart_date(lake, folder):
    load_chart(
        lake,
        COUNTRY_WEEKLY,
        RUN,
        folder({f"regional-kr-weekly-{WEEK}.csv": "rank,uri\n"}),
    )
    assert collect_tuples(lake.read("country_weekly_chart"), "chart_date") == [
        (EARLIER,)
    ]


@pytest.mark.parametrize("content", [None, "", "<html>please log in</html>"])
def test_missing_or_invalid_chart_file_fails_without_committing(lake, folder, content):
    files = {} if content is None else {f"regional-kr-weekly-{WEEK}.csv": content}
    with pytest.raises(MissingInputError):
        load_chart(lake, COUNTRY_WEEKLY, RUN, folder(files))
    with pytest.raises(MissingInputError):
        load_chart(lake, COUNTRY_WEEKLY, RUN)
    assert lake.table("country_weekly_chart").version == 0


def test_daily_chart_load_replaces_only_midnight_rows_and_is_idempotent(lake_of):
    midnight = datetime(2023, 7, 6)
    noon = datetime(2023, 7, 6, 12)
    counters = {"weeks_on_chart": "2", "days_on_chart": "3"}
    lake = lake_of(
        global_yearly_chart=[{"chart_date": midnight}, {"chart_date": noon}],
        chart_downloads=[download(WEEK, 5, edition="global-daily") | counters],
    )
    for _ in range(2):
        assert load_chart(lake, GLOBAL_YEARLY, RUN)["rows_replaced"] == 1
        loaded_rows = collect_tuples(
            lake.read("global_yearly_chart"), "chart_date", *counters
        )
        assert loaded_rows == [(midnight, None, 3), (noon, None, None)]
    assert len(read_cleaned_files_directly(lake)) == 1


def test_interrupted_backfill_resumes_at_first_uncommitted_date(lake_of, stopped_at):
    lake = lake_of(**EdgeCaseTableGenerator(seed=2).tables())
    downloads_df = lake.read("chart_downloads")
    data_dir = lake.root.path
    with stopped_at("tables/country_weekly_chart", commit=2):
        backfill_charts(lake, downloads_df, dates_per_commit=2)
    assert len(lake.table("country_weekly_chart").receipts) == 2

    report_df = backfill_charts(lake, downloads_df, dates_per_commit=1)

    assert lake.table("country_weekly_chart").version == 2
    assert lake.table("global_weekly_chart").version == 2
    assert_same_rows(
        collect_records(report_df), run_sql(sql.CHART_BACKFILL_RESUME, data_dir)
    )
    loaded_rows = collect_records(lake.read("country_weekly_chart"))
    assert_same_rows(loaded_rows, run_sql(sql.COUNTRY_WEEKLY_CHART_LOAD, data_dir))


def test_catch_up_respects_date_range_and_applies_corrections(lake_of):
    initial_rows = [download(EARLIER, 1), download(WEEK, 2)]
    lake = lake_of(chart_downloads=initial_rows)
    corrected_rows = [*initial_rows, download(WEEK, 3, hour=5)]
    catch_up_chart(lake, GLOBAL_WEEKLY, lake.read("chart_downloads"), RUN, RUN)
    assert collect_tuples(lake.read("global_weekly_chart"), "streams") == [(2,)]

    catch_up_chart(
        lake,
        GLOBAL_WEEKLY,
        lake_of(chart_downloads=corrected_rows).read("chart_downloads"),
    )
    assert collect_tuples(lake.read("global_weekly_chart"), "streams") == [(1,), (3,)]


def test_weekly_refresh_skips_completed_steps(lake_of, stopped_at):
    lake = lake_of(
        chart_downloads=[download(WEEK, 2)], track_data=[{"id": "a", "album_id": "l"}]
    )
    downloads_df = lake.read("chart_downloads")
    target_tables = (
        "global_weekly_chart",
        GLOBAL_WEEKLY_SUMMARY.spec,
        WEEKLY_DASHBOARD,
    )
    with stopped_at("dashboards/weekly_streams"):
        refresh_weekly(lake, downloads_df, RUN)

    for _ in range(2):
        assert collect_tuples(refresh_weekly(lake, downloads_df, RUN)) == [
            (WEEK, 1, 2, 2, True)
        ]
        assert [lake.table(table).version for table in target_tables] == [1, 1, 1]
    assert collect_tuples(refresh_weekly(lake, downloads_df, date(2025, 1, 1))) == []
    assert [lake.table(table).version for table in target_tables] == [1, 2, 2]


def test_backfill_ignores_invalid_file_names_and_clears_date_of_header_only_file(
    lake, folder
):
    invalid_names = [
        "notes.csv",
        "regional-kr-weekly-2023-02-30.csv",
        f"regional-kr-weekly-{WEEK} 2.csv",
    ]
    files = {f"regional-kr-weekly-{WEEK}.csv": "rank,uri\n"} | dict.fromkeys(
        invalid_names, "to do"
    )
    report_df = backfill_charts(lake, folder(files))
    assert collect_tuples(report_df) == [
        ("country_weekly_chart", WEEK, RUN, 1, 0, 0, 1)
    ]
    assert collect_tuples(lake.read("country_weekly_chart"), "chart_date") == [
        (EARLIER,)
    ]


def test_rows_replaced_counts_rows_present_before_first_load(lake_of):
    existing_rows = [{"chart_date": WEEK}] * 3
    lake = lake_of(
        global_weekly_chart=existing_rows, chart_downloads=[download(WEEK, 1)]
    )
    assert [
        load_chart(lake, GLOBAL_WEEKLY, RUN)["rows_replaced"] for _ in range(2)
    ] == [3, 3]


def test_archive_rerun_overwrites_only_selected_dates_and_preserves_raw_bytes(
    lake, folder
):
    earlier_file, later_file = (
        f"regional-global-weekly-{chart_date}.csv" for chart_date in (EARLIER, WEEK)
    )
    download_dir = folder(
        {
            earlier_file: "rank,uri\n",
            later_file: "rank,uri,streams\n1,a,5\n2,b,6\n3,c,7\n",
        }
    )
    lake.spark.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    try:
        archive_charts(lake, download_dir)
    finally:
        lake.spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    corrected_bytes = b"rank,uri,streams,source\r\nx,b,1,\r\n1,a,9,\xff\x00caf\xe9"
    Path(download_dir, later_file).write_bytes(corrected_bytes)
    archive_charts(lake, download_dir, first=WEEK)

    assert (
        Path(lake.root.path, f"raw_data/chart/{WEEK}/{later_file}").read_bytes()
        == corrected_bytes
    )
    assert [row["streams"] for row in read_cleaned_files_directly(lake)] == ["9"]
    assert [row[1:] for row in collect_tuples(list_archive(lake))] == [
        ("raw", EARLIER, 0, 0, None),
        ("raw", WEEK, 2, 1, None),
        ("cleaned", EARLIER, 0, 0, 0),
        ("cleaned", WEEK, 1, 0, 9),
    ]
