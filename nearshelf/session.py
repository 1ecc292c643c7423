"""SparkSession builders and default configuration for the jobs."""

from pyspark.sql import SparkSession

# Static settings that must be set before the session starts.
STARTUP_CONFIG = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that apply only if neither the cluster nor the caller has set a value.
DEFAULT_CONFIG = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The choice of cluster is left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName("nearshelf")
        .config(map=STARTUP_CONFIG | (overrides or {}))
        .getOrCreate()
    )
    for key, value in DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_local_session(
    cores: int, memory: str = "4g", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session sized for small data, with error-only logging and the web UI disabled."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.buffer.pageSize": "2m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session(local_config | (overrides or {}))
