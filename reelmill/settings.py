"""Size thresholds for selecting an execution strategy. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Inputs up to this size may use the simpler execution strategies. The default is what a single task reads anyway.
SMALL_INPUT_BYTES = Setting("spark.reelmill.smallInputBytes", 4 * 1024 * 1024)

# Skew threshold: a join key or graph node with more rows than this is split across several tasks.
ROWS_PER_KEY = Setting("spark.reelmill.rowsPerKey", 50_000)

# A batch with at most this many distinct keys is joined to a stored table by broadcasting their 8-byte hashes.
BROADCAST_KEYS = Setting("spark.reelmill.broadcastKeys", 16_000_000)

# Approximate rows per side in each tile of a many-to-many join. Also the block size for long sequences.
TILE_ROWS = Setting("spark.reelmill.tileRows", 1_000)
