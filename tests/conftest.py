import os
from pathlib import Path

import pytest

from kilotrace import Study, build_session
from tests.awkward_study import generate_edge_case_tables
from tests.support import write_tables

SHORT_JOB_JVM_OPTIONS = "-XX:+UseParallelGC -Xms2g -Xmn400m -XX:MetaspaceSize=512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to catch any step that shifts wall-clock times.
            "spark.sql.session.timeZone": "Europe/Paris",
            # Small Arrow batches force the Python UDFs to carry state across batch boundaries.
            "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic sample study of about a hundred people."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def make_study(spark, tmp_path_factory):
    """Return a factory that builds a ``Study`` from lists of raw rows."""
    return lambda **tables: Study.from_tables(
        spark, write_tables(tmp_path_factory.mktemp("study"), **tables)
    )
