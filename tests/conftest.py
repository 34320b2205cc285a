import os
from functools import partial
from pathlib import Path

import pytest

from cartlake.session import run_concurrently, start_session
from tests import awkward_shop
from tests.support import settings

# Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Deliberately use a time zone far from UTC: results must not depend on the session time zone.
    return start_session(
        "cartlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_shop.write(tmp_path_factory.mktemp("awkward"), awkward_shop.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return awkward_shop.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over the raw data directories. The edge-case ("awkward") dataset uses `LARGE_DATA_CONF`."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def on_every_data_dir(spark, sample_dir, awkward_dir, empty_dir):
    """Return a runner that calls `check(session, path)` on all three directories concurrently (faster than `data_dir`)."""
    sessions = {
        path: spark.newSession() for path in (sample_dir, awkward_dir, empty_dir)
    }
    for key, value in LARGE_DATA_CONF.items():
        sessions[awkward_dir].conf.set(key, value)
    return lambda check: run_concurrently(
        spark, *(partial(check, session, path) for path, session in sessions.items())
    )
