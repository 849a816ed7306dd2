"""Spark session setup for the CLI. The library itself accepts any session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that can only be applied at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller. Jobs that need SKETCH_SETTINGS or
# STATE_SETTINGS apply those themselves, since they may run in any session.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Trip data is 20% smaller than with Snappy and no slower to write.
    "spark.sql.parquet.compression.codec": "zstd",
}
# Sketch aggregations have a few hundred groups. Above its default of 128, Spark falls back to sorting every trip.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024"}
# Streaming aggregation state never expires because trips may arrive years late, so store it off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maps each Hadoop setting to the environment variables that can supply it, in order of precedence.
OBJECT_STORE_ENV_VARS = {
    "fs.s3a.endpoint": ("MINIO_ENDPOINT", "AWS_ENDPOINT_URL"),
    "fs.s3a.access.key": ("MINIO_ACCESS_KEY",),
    "fs.s3a.secret.key": ("MINIO_SECRET_KEY",),
}
HADOOP_PREFIX = "spark.hadoop."


def object_store_settings(environment: Mapping[str, str]) -> dict[str, str]:
    """Build Spark settings for an S3-compatible store from the environment variables that are set.

    There are no default credentials. Without keys, Hadoop's credential provider chain applies, which covers
    the standard AWS variables and instance roles.
    """
    settings = {}
    for key, env_vars in OBJECT_STORE_ENV_VARS.items():
        values = [environment[name] for name in env_vars if environment.get(name)]
        if values:
            settings[key] = values[0]
    if "fs.s3a.endpoint" in settings:
        settings["fs.s3a.path.style.access"] = "true"
    return {HADOOP_PREFIX + key: value for key, value in settings.items()}


def configure_object_store(spark: SparkSession) -> None:
    """Apply object store settings from the environment to a running session, skipping any set at startup."""
    startup_conf = spark.sparkContext.getConf()
    for key, value in object_store_settings(os.environ).items():
        if not startup_conf.contains(key):
            spark._jsc.hadoopConfiguration().set(key.removeprefix(HADOOP_PREFIX), value)


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each SQL setting unless the cluster or the caller has already set it."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the given `settings`, the lake's defaults and the environment's object store config."""
    builder = SparkSession.builder.appName("triplake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, SQL_DEFAULTS)
    configure_object_store(spark)
    return spark
