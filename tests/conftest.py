from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from wattmill.session import build_session
from wattmill.sources.stored import StoredTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session in a time zone with midnight DST transitions, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Duser.timezone=UTC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def no_real_database(monkeypatch: pytest.MonkeyPatch) -> None:
    """Unset database environment variables so tests do not connect to a developer's database."""
    for name in ("DB_URL", "DB_HOST", "DB_USER", "DB_PASS"):
        monkeypatch.delenv(name, raising=False)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark configuration for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def many_slices(configure: Callable[[str, object], None]) -> None:
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as they would at scale."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Simulate a crash by failing one commit to the named table after its data files are written."""
    original_commit = StoredTable._commit
    pending_failures = {}

    def failing_commit(table: StoredTable, *args: object) -> StoredTable:
        name = table.path.rsplit("/", 1)[-1]
        if name in pending_failures and table.version >= pending_failures[name]:
            del pending_failures[name]
            raise RuntimeError("stopped on purpose")
        return original_commit(table, *args)

    def inject_failure(name: str, after_version: int = 0) -> None:
        pending_failures[name] = after_version

    monkeypatch.setattr(StoredTable, "_commit", failing_commit)
    return inject_failure
