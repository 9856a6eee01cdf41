"""Running a stream over all available input, and a sink that makes its output exactly-once.

Each micro-batch writes its own folder ``<sink>/tierline_batch=<id>``.  Structured
Streaming replays a batch with the same id and the same input after a failure,
and the replay overwrites that folder, so the sink holds every batch once
whatever the stops and restarts.  The sink is an ordinary Parquet table whose
``tierline_batch`` partition column records the micro-batch that wrote each row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "tierline_batch"

# State lies on the executors' disks and in the checkpoint, not in their heap.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class BatchFolders:
    """A Parquet table written one folder per micro-batch."""

    def __init__(self, location: str):
        self.location = location.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.location}/{BATCH}={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.location)

    def latest(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """The row that each key has since the last micro-batch that wrote one."""
        rows = self.read(spark)
        row = F.struct(*[c for c in rows.columns if c not in keys and c != BATCH])
        return rows.groupBy(*keys).agg(F.max_by(row, BATCH).alias("row")).select(*keys, "row.*")


def run_available(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append"
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop.

    Progress and state are checkpointed per micro-batch; starting again with the
    same checkpoint resumes after the last committed batch.
    """
    conf = stream.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, _ROCKSDB)
    try:
        writer = stream.writeStream.foreachBatch(handle).outputMode(output_mode)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(_STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
