import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables, write_tables
from tests.comparing import assert_matches_sql
from tests.statements import STATEMENTS
from tokentrail.catalog import QUERIES
from tokentrail.session import ONE_TASK_SETTING, build_session

SAMPLE_DIR_ENV_VAR = "TEST_DATA_DIR"

# The tests run thousands of tiny jobs, so JIT optimization and checksum files are pure overhead.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def is_comparison(item) -> bool:
    return item.get_closest_marker("sql_comparison") is not None


def pytest_collection_modifyitems(items):
    """Order SQL comparison tests last, since their results are computed in the background."""
    items.sort(key=is_comparison)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        # Retry a failed task once to mimic cluster behaviour.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        ONE_TASK_SETTING: "100",
        # Job metrics are read later, after the background comparisons have run many more jobs.
        "spark.ui.retainedJobs": "10000",
        "spark.ui.retainedStages": "10000",
    }
    session = build_session("tokentrail-tests", FAST_STARTUP_CONF | conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def comparisons(request):
    """Run the selected SQL comparisons in a thread pool, since each leaves most cores idle."""
    cases = [
        item.callspec.params for item in request.session.items if is_comparison(item)
    ]
    isolated_session = request.getfixturevalue("spark").newSession() if cases else None

    def run_comparison(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](isolated_session, data_dir), STATEMENTS[name], data_dir
        )

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_comparison, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
        if case["tables"] != "sample_dir" or SAMPLE_DIR_ENV_VAR in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir():
    if SAMPLE_DIR_ENV_VAR not in os.environ:
        pytest.skip(f"{SAMPLE_DIR_ENV_VAR} does not name the sample tables")
    return str(Path(os.environ[SAMPLE_DIR_ENV_VAR], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
