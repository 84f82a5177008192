"""Size limits that keep every task, row and broadcast within memory.

Limits only affect how work is partitioned, never a job's results. Each can be overridden per
session, for example with ``--conf spark.samefolk.tileRows=32768``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Limit:
    """A Spark session config key and its default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the effective value in the Spark session of ``df``."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))

    def require(self, df: DataFrame, size: Column) -> None:
        """Raise ``ValueError`` if the sum of ``size`` over ``df`` exceeds the limit."""
        total = df.agg(F.sum(size)).first()[0] or 0
        if total > self.of(df):
            raise ValueError(f"this input needs {self.setting} to be at least {total}")


# Maximum vectors and bytes on one side of a search tile.
TILE_ROWS = Limit("spark.samefolk.tileRows", 65_536)
TILE_BYTES = Limit("spark.samefolk.tileBytes", 64 << 20)

# Maximum replicas of each vector per shuffle; a search that needs more runs in multiple passes.
WAVE_COPIES = Limit("spark.samefolk.waveCopies", 32)

# Maximum records in a connected component whose pairwise distances a task holds in memory.
COMPONENT_ROWS = Limit("spark.samefolk.componentRows", 4_096)

# Maximum duplicates of one vector in an index bucket before they are handled separately.
VECTOR_COPIES = Limit("spark.samefolk.vectorCopies", 256)

# Maximum rows of one group, or edges of one graph, assigned to a single task.
TASK_ROWS = Limit("spark.samefolk.taskRows", 500_000)

# Maximum bytes of large rows sorted per task, regardless of the shuffle partition count.
TASK_BYTES = Limit("spark.samefolk.taskBytes", 64 << 20)

# Maximum bytes of posts per task when nesting or embedding a hot account, or counting words.
PAGE_BYTES = Limit("spark.samefolk.pageBytes", 8 << 20)

# Maximum rows in a broadcast table.
BROADCAST_ROWS = Limit("spark.samefolk.broadcastRows", 50_000)

# Maximum bytes of a broadcast model or key list.
BROADCAST_BYTES = Limit("spark.samefolk.broadcastBytes", 64 << 20)

# Maximum bytes of a model fitted in a single process. A job that needs more raises an error.
MODEL_BYTES = Limit("spark.samefolk.modelBytes", 256 << 20)

# Above this many tasks per stage, scheduling overhead outweighs the benefit of smaller tasks.
MAX_TASKS = 200_000

# A Python worker holds several copies of each Arrow batch outside the JVM heap.
ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the Arrow batch size in the Spark session of ``df`` unless it is already configured."""
    if df.sparkSession.conf.get(ARROW_BATCH_CONF_KEY, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_CONF_KEY, BATCH_BYTES)
