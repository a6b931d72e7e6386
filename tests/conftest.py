"""Shared Spark session and lake fixtures."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from chartroom import Lake, build_session
from chartroom.sources.folder import Folder
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving to expose time zone dependencies."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def nothing_fits(without_broadcasts, monkeypatch) -> None:
    """Disable both automatic broadcast joins and explicit broadcasts based on measured size."""
    monkeypatch.setattr("chartroom.operators.joins.BROADCAST_BYTES", -1)


@pytest.fixture
def lake_of(spark, tmp_path) -> Callable[..., Lake]:
    """Return a factory that builds a lake from the given rows, leaving all other tables empty."""
    lake_ids = count()
    return lambda **tables: Lake(
        spark, write_tables(tmp_path / f"lake{next(lake_ids)}", **tables)
    )


@pytest.fixture
def stopped_at(monkeypatch):
    """Inject and expect a failure after a table's files are written, just before its nth commit."""

    @contextmanager
    def fail_before_commit(table_path: str, commit: int = 1) -> Iterator[None]:
        original_publish = Folder.publish_text
        commit_counter = count(1)

        def publish_or_fail(folder: Folder, name: str, text: str) -> bool:
            if (
                folder.path.endswith(f"/{table_path}/_commits")
                and next(commit_counter) == commit
            ):
                raise RuntimeError("the cluster was lost")
            return original_publish(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="cluster was lost"
        ):
            patch.setattr(Folder, "publish_text", publish_or_fail)
            yield

    return fail_before_commit
