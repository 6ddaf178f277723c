import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from claimwright.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import session_settings, treating_small_groups_as_hot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_dir_with_sound_amounts(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("sound")
    write_edge_case_tables(data_dir, sound_amounts=True)
    return str(data_dir)


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def small_groups_are_hot(spark):
    with treating_small_groups_as_hot(spark):
        yield
