"""Fixtures for the Spark session and test data folders."""

import os
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple

import pytest

from studymirror.runtime import SMALL_INPUT_SETTING, build_session
from tests.support.registry import EdgeCaseRegistry
from tests.support.tables import read_folder, write_folder

# Force small test tables to use the query plans intended for large inputs.
LARGE_INPUT_CONF = {
    SMALL_INPUT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


class DataFolder(NamedTuple):
    path: str
    tables: dict


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="session")
def data_folder(spark, tmp_path_factory):
    """Return a cached data folder loader for ``odd``, ``empty`` or a scale factor like ``sf0.01``."""

    @cache
    def load_data_folder(name):
        if name.startswith("sf"):
            path = os.path.join(os.environ["TEST_DATA_DIR"], name)
        else:
            tables = EdgeCaseRegistry(seed=1).tables() if name == "odd" else {}
            path = write_folder(tmp_path_factory.mktemp(name), tables)
        return DataFolder(path, read_folder(path))

    return load_data_folder


@pytest.fixture(params=["sf0.01", "odd", "empty"])
def data(request, data_folder):
    """Parametrize a test over realistic, edge-case (with large-input plans) and empty data."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return data_folder(request.param)
