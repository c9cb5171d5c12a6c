import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.support import Tables, conf
from tidemark.distributed.sizing import BROADCAST_ROWS, ROWS_PER_TASK
from tidemark.session import CHECKPOINT_DIR, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tidemark-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Disable the optimizing JIT compiler, which only slows down the suite's thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with a half-hour UTC offset and DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the task size and broadcast threshold so a few hundred rows exercise the large-table code paths."""
    with conf(spark, {ROWS_PER_TASK: 90, BROADCAST_ROWS: 20}):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def recorded(data_dir: Path) -> Tables:
    return Tables(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def recorded_dense(data_dir: Path) -> Tables:
    return Tables(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return Tables.write(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def odd_in_small_tasks(odd: Tables, small_tasks: None) -> Tables:
    return odd


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return Tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["recorded", "odd_in_small_tasks"])
def tables(request: pytest.FixtureRequest) -> Tables:
    return request.getfixturevalue(request.param)
