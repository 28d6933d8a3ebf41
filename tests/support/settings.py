"""Spark settings for the tests."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from fundatlas.operators import skew

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn384m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
)

# On small tables, code compilation and memory allocation cost more than processing the data.
SHORT_RUN_CONF = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def paths_for_huge_inputs(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths on small inputs by lowering the hot-key threshold and disabling table broadcasts."""
    with pytest.MonkeyPatch.context() as patch, changed_settings(
        spark, FORCE_SHUFFLE_CONF
    ):
        patch.setattr(skew, "HOT_KEY_ROWS", 1)
        patch.setattr(skew, "MAX_HOT_KEYS", 3)
        patch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
        yield
