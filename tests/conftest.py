from __future__ import annotations

import pytest

from carelake.session import SHARED_FOLDER_SETTING, local_session
from tests.messy_feeds import write_messy_tables
from tests.support import write_access_lists, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving. Results must not depend on the session time zone."""
    settings = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return local_session(4, settings)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session configs for the duration of the test."""
    original_values = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_access_lists(folder, regional=[], community=[])
    return write_feeds(folder)
