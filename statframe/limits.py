"""Size thresholds at which operators switch to a more distributed execution plan.

Thresholds never affect results. Each can be tuned through its Spark config key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default if unset."""
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be positive, not {value}")
        return value


# Maximum measured size of a table that is broadcast instead of shuffled.
BROADCAST_BYTES = Limit("spark.statframe.broadcastBytes", 64 * 1024 * 1024)

# Maximum consecutive positions (lines of a document, integers of a range) per block.
BLOCK_ROWS = Limit("spark.statframe.blockRows", 8192)

# Maximum rows per key processed by a single task.
GROUP_ROWS = Limit("spark.statframe.groupRows", 100_000)

# Maximum number of values near a quantile sorted by a single task.
SORTED_VALUES = Limit("spark.statframe.sortedValues", 1_000_000)

# Maximum bytes per input split of an uncompressed text file.
SPLIT_BYTES = Limit("spark.statframe.splitBytes", 8 * 1024 * 1024)
