from contextlib import ExitStack

import pytest

from airlattice.jobs.workspace import Workspace
from airlattice.runtime import session_builder, apply_session_defaults
from tests.awkward import write_edge_case_dataset, write_empty_dataset
from tests.support import huge_data_paths, setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "2g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a time zone with an unusual offset and DST to catch time-zone-dependent results.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return apply_session_defaults(session)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    with ExitStack() as stack:

        def override_settings(overrides):
            for name, value in overrides.items():
                stack.enter_context(setting(spark, name, value))

        yield override_settings


@pytest.fixture
def as_if_huge(spark):
    with huge_data_paths(spark):
        yield
