"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from feedmart.session import start_session
from feedmart.sources.warehouse import Warehouse
from tests.building import comic, make_todays_comic
from tests.hostile import generate_edge_case_tables, write_snapshot


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to verify that no result depends on it.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs span multiple partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins, as most tables on a cluster are too large for them."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session", params=["sample", "hostile", "empty"])
def snapshot_folder(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    tables = generate_edge_case_tables() if request.param == "hostile" else {}
    return str(write_snapshot(tmp_path_factory.mktemp(request.param), **tables))


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Inject a one-time failure after the next write that leaves a given table non-empty."""

    def inject_failure(target_table):
        pending_tables = [target_table]

        def wrap_write(write):
            def write_then_fail(warehouse, table, rows):
                result = write(warehouse, table, rows)
                if table in pending_tables and not warehouse.read(table).isEmpty():
                    pending_tables.clear()
                    raise InterruptedError(f"stopped after writing {table.name}")
                return result

            return write_then_fail

        monkeypatch.setattr(Warehouse, "append", wrap_write(Warehouse.append))
        monkeypatch.setattr(Warehouse, "replace", wrap_write(Warehouse.replace))

    return inject_failure


@pytest.fixture
def feed_folder(tmp_path) -> str:
    """Return the URI of a fake file-based feed with comics 1, 2, 3 and 5, the last dated today."""
    folder = tmp_path / "feed"
    folder.mkdir()
    latest_payload = make_todays_comic(5)
    payloads = {
        1: comic(1),
        2: comic(2),
        3: comic(3),
        5: latest_payload,
        "newest": latest_payload,
    }
    for name, payload in payloads.items():
        (folder / f"{name}.json").write_text(payload)
    return folder.as_uri()


@pytest.fixture
def jdbc_url(spark, tmp_path) -> str:
    """Return the JDBC URL of a new in-memory database on Spark's embedded Derby engine."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"
