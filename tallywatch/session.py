"""SparkSession factory with the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions Spark reports average block sizes, which would hide a skewed key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Running totals accept arbitrarily late data, so their state may outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tallywatch", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    Config precedence is ``overrides``, then cluster settings, then ``RECOMMENDED_SETTINGS``.
    If a session is already active, only ``overrides`` is applied.
    """
    builder = SparkSession.builder
    overrides = dict(overrides or {})
    if SparkSession.getActiveSession() is None:
        # Cluster settings can only be read after the JVM has started.
        SparkContext._ensure_initialized(
            conf=SparkConf().setAll(list(overrides.items()))
        )
        conf = SparkConf().setAppName(app_name)
        for key, value in RECOMMENDED_SETTINGS.items():
            conf.setIfMissing(key, value)
        builder = builder.config(conf=conf)
    return builder.config(map=overrides).getOrCreate()
