import os
from pathlib import Path

import pytest

from signalbox.session import build_session
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session with a half-hour UTC offset and DST to expose time zone dependencies."""
    session = build_session(
        "signalbox tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    yield session
    session.stop()


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
