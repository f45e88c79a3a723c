import os
import uuid
from pathlib import Path

import pytest

from spendlens.plans.lookups import BROADCAST_LIMIT_SETTING
from spendlens.session import local_session
from spendlens.sources.namespace import Namespace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = local_session(cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def namespace(spark, tmp_path) -> Namespace:
    return Namespace(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "namespace"))


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small inputs stay in eight partitions and exercise partition boundaries."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def no_broadcasts(configure):
    """Disable broadcast joins to simulate large lookup tables."""
    configure(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
