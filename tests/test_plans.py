"""Test physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from chartroom import Lake
from chartroom.defaults import AS_OF
from chartroom.plans.analytics import tables
from chartroom.plans.analytics.views import register_views
from chartroom.plans.catalog.responses import find_rejected_responses
from chartroom.plans.forum.attention import compute_comment_delays
from chartroom.plans.forum.records import get_latest_posts
from chartroom.queries import all_queries
from tests.support import get_physical_plan, sample_dir

QUERIES = all_queries()

# Modules whose queries are each (almost entirely) a single lazy plan of native Spark expressions.
REPORT_MODULES = re.compile(
    r"\.(profiles|artists|streams|attention|words|records|requests)$"
)
REPORTS = [
    name for name, query in QUERIES.items() if REPORT_MODULES.search(query.__module__)
]


@pytest.fixture
def plan(spark):
    return lambda name: get_physical_plan(QUERIES[name](spark, sample_dir("sf0.001")))


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_python_udfs_and_cross_joins(plan, name):
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan(name))


def test_scan_uses_column_pruning_and_predicate_pushdown(plan):
    physical_plan = plan("country_streams_by_week")
    assert "GreaterThanOrEqual(chart_date,2022-06-30)" in physical_plan
    assert (
        "ReadSchema: struct<streams:bigint,country_code:string,chart_date:date>"
        in physical_plan
    )


@pytest.mark.parametrize(
    "model", [tables.GLOBAL_WEEKLY_SUMMARY, tables.GLOBAL_YEARLY_SUMMARY]
)
def test_trailing_window_prunes_partitions_of_loaded_table(spark, model):
    lake, (source,) = Lake.sandbox(spark, sample_dir("sf0.001")), model.sources
    lake.table(source).overwrite(lake.read(source).where("chart_date > '2023-05-01'"))
    assert re.search(
        r"PartitionFilters: .*chart_date#\d+ >=",
        get_physical_plan(model.rows(lake, AS_OF)),
    )


def test_catalog_membership_uses_semi_join(spark):
    lake = Lake(spark, sample_dir("sf0.001"))
    assert "LeftSemi" in get_physical_plan(
        tables.POPULAR_CATALOG_AUDIO_SUMMARY.rows(lake, AS_OF)
    )


@pytest.mark.parametrize("name", ["forum_listing_limit", "forum_rising_words"])
def test_top_n_per_group_applies_partial_limit_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["global_top_tracks", "comment_top_words", "famous_track_ids"]
)
def test_global_top_n_avoids_full_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name)


def test_responses_are_parsed_after_repartitioning(spark):
    responses_df = (
        Lake(spark, sample_dir("sf0.001")).read("api_responses").repartition(4)
    )
    physical_plan = get_physical_plan(find_rejected_responses(responses_df))
    assert physical_plan.index("RoundRobinPartitioning") < physical_plan.index(
        "from_json"
    )


def get_comment_delays_plan(spark):
    lake = Lake(spark, sample_dir("sf0.001"))
    posts_df = get_latest_posts(lake.read("forum_posts"), "created")
    return get_physical_plan(
        compute_comment_delays(posts_df, lake.read("forum_comments"))
    )


def test_pinned_thread_is_salted_when_posts_cannot_be_broadcast(
    spark, without_broadcasts
):
    assert "salt" in get_comment_delays_plan(spark)


def test_small_inputs_are_joined_without_salting(spark):
    assert "salt" not in get_comment_delays_plan(spark)


@pytest.fixture
def actions(monkeypatch):
    """Record the columns and physical plan of each DataFrame written or collected in a test."""
    recorded = []
    write = DataFrameWriter.parquet
    collect = DataFrame.collect

    def record_action(df):
        recorded.append((df.columns, get_physical_plan(df)))

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: record_action(writer._df) or write(writer, path),
    )
    monkeypatch.setattr(
        DataFrame, "collect", lambda df: record_action(df) or collect(df)
    )
    return recorded


def count_table_scans(table, plans):
    return sum(
        len(re.findall(rf"Location: .*/{table}\.parquet", plan)) for plan in plans
    )


def test_history_scans_large_charts_twice_without_materializing_source_models(
    spark, without_broadcasts, actions
):
    history_df = tables.ARTIST_TRACK_CHART_SUMMARY.rows(
        Lake(spark, sample_dir("sf0.001")), AS_OF
    )
    plans = [get_physical_plan(history_df), *(plan for _, plan in actions)]
    assert (
        count_table_scans("global_weekly_chart", plans)
        == count_table_scans("global_yearly_chart", plans)
        == 2
    )
    assert not any("track_name" in columns for columns, _ in actions)


def test_rank_audit_scans_large_chart_twice(plan, without_broadcasts, actions):
    plans = [plan("chart_previous_rank_audit"), *(plan for _, plan in actions)]
    assert count_table_scans("country_weekly_chart", plans) == 2


def test_revision_diff_pushes_down_filter_on_downloaded_dates(plan):
    assert re.search(r"PushedFilters: \[In\(chart_date", plan("chart_revision_diff"))


def test_registering_views_of_large_tables_triggers_no_actions(
    spark, without_broadcasts, actions
):
    views = register_views(Lake(spark, sample_dir("sf0.001")), AS_OF)
    assert len(views) == 21 and "forum_rated_texts" in views
    assert actions == []
