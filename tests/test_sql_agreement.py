"""Compare each query with its reference SQL on sample data, edge-case rows and empty tables."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from chartroom.errors import MissingInputError
from chartroom.queries import Query, all_queries
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    assert_same_rows,
    collect_records,
    run_sql,
    sample_dir,
    write_tables,
)

QUERIES = all_queries()


def get_reference_sql(query: Query) -> str | None:
    """Return the constant named after the query in its sibling ``sql`` module, if any."""
    try:
        module = importlib.import_module("..sql", query.__module__)
    except ModuleNotFoundError:
        return None
    return getattr(module, query.__name__.upper(), None)


QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir("sf0.001"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(seed=1).tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases in a thread pool, since one query on tiny tables leaves cores idle."""
    # Disable auto-broadcast for the edge-case tables to exercise the salted shuffle joins.
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def run_query(name: str, data: str) -> list[dict]:
        return collect_records(
            QUERIES[name](no_broadcast_spark if data == "odd" else spark, folders[data])
        )

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    futures: dict[tuple[str, str], Future] = {
        case: pool.submit(run_query, *case) for case in cases
    }
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, data):
    if (
        name in ("famous_track_audio_load", "all_sources_to_analytics")
        and data == "empty"
    ):
        assert isinstance(results[name, data].exception(), MissingInputError)
    else:
        expected = run_sql(get_reference_sql(QUERIES[name]), folders[data])
        assert (
            expected or data != "odd"
        ), "the odd tables must give the query something to return"
        assert_same_rows(results[name, data].result(), expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_handles_empty_input(results, name, data):
    rows = results[name, data].result()
    if name == "replaced_files_cleanup":
        row_counts = [
            (row["rows_before"], row["table_rows"], row["file_rows"]) for row in rows
        ]
        assert row_counts == [(0, 0, 0)] * 4
    else:
        assert rows == []
