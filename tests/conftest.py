"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from rigwatch.registry import get_all_jobs
from rigwatch.session import build_session
from tests.builders import write_data_folder
from tests.hostile import generate_adversarial_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "rigwatch-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={spark_dir} -XX:+UseParallelGC",
            "spark.buffer.pageSize": "2m",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            # Far from UTC, with a half-hour offset and a DST transition within the sample period.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def answer(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that runs a job by name on a dataset containing only the given rows."""

    def run_job(
        name: str, events: list[dict] | None = None, **tables: list[dict]
    ) -> DataFrame:
        return get_all_jobs()[name](
            spark,
            write_data_folder(tmp_path / name, fleet_events=events or [], **tables),
        )

    return run_job
