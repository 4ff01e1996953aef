import os
from pathlib import Path

import pytest

from prospectra.session import SHARED_DIR_CONFIG_KEY, build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many tiny queries that finish too quickly to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        # A fractional UTC offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        SHARED_DIR_CONFIG_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 to run this test."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        files_per_table=3,
        **generate_edge_case_tables(seed=1),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def with_settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
