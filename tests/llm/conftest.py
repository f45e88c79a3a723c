import pytest

from spendlens.plans.lookups import BROADCAST_LIMIT_SETTING


@pytest.fixture
def large_plan(configure, many_partitions):
    """Disable broadcasts to force the query plan used for a large corpus."""
    configure(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
