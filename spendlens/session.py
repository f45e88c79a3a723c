"""Session factories for running the library standalone. Any other ``SparkSession`` also works."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

APP_NAME = "spendlens"


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with a shuffle partition count suited to a single machine."""
    defaults = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Planning dominates runtime on small data. These settings let a job's many short queries reuse compiled code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName(APP_NAME)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def job_session() -> SparkSession:
    """Return the active session, falling back to one configured by ``spark-submit``, then to a local session."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.appName(APP_NAME).getOrCreate()
    return local_session(settings={"spark.driver.memory": "4g"})
