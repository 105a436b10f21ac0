import os
from pathlib import Path

import pytest

from cutover import Output, Workspace, build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, too short to benefit from the optimizing JIT.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Resolve a scale factor or a ``tests.datasets`` dataset name to its data directory."""
    data_dirs = {}

    def get_data_dir(name: str) -> str:
        if name.startswith("sf"):
            return str(Path(os.environ["TEST_DATA_DIR"], name))
        if name not in data_dirs:
            data_dirs[name] = datasets.write(
                getattr(datasets, name)(), tmp_path_factory.mktemp(name)
            )
        return data_dirs[name]

    return get_data_dir


@pytest.fixture(scope="session")
def small(spark, folder_of) -> Workspace:
    return Workspace(spark, folder_of("small"))


@pytest.fixture(scope="session")
def odd(spark, folder_of) -> Workspace:
    return Workspace(spark, folder_of("odd"))


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "out put"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
