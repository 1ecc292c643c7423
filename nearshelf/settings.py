"""Size limits read from the Spark session config. They tune execution and never affect results."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting with a default that may depend on the session."""

    key: str
    default: int | Callable[[SparkSession], int]

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if it is unset."""
        value = spark.conf.get(self.key, None)
        if value is not None:
            return int(value)
        return self.default(spark) if callable(self.default) else self.default


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def _default_shuffle_partitions(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism if is_local(spark) else 200


def _default_broadcast_bytes(spark: SparkSession) -> int:
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if not spark._jsc.sc().isLocal():
        heap_bytes = min(heap_bytes, spark._jsc.sc().executorMemory() * 2**20)
    return min(heap_bytes // 16, 256 * 2**20)


# Number of partitions for steps that repartition explicitly.
SHUFFLE_PARTITIONS = Setting(
    "spark.sql.shuffle.partitions", _default_shuffle_partitions
)

# Maximum size at which a table with a known row count is broadcast instead of shuffled.
BROADCAST_BYTES = Setting("spark.nearshelf.broadcastBytes", _default_broadcast_bytes)

# Target number of output rows per task when exploding lists.
TASK_ROWS = Setting("spark.nearshelf.taskRows", 400_000)

# Ratings per shard when there are too many to broadcast. Each task holds its shard as arrays.
SHARD_ROWS = Setting(
    "spark.nearshelf.shardRows", lambda spark: 16 * TASK_ROWS.of(spark)
)

# Number of items from one user or cart that are shuffled as a block when aggregating item pairs.
BLOCK_ROWS = Setting("spark.nearshelf.blockRows", 1024)

# Maximum ratings per row of the per-user table; larger profiles are split across multiple rows.
PROFILE_ROWS = Setting("spark.nearshelf.profileRows", 500_000)
