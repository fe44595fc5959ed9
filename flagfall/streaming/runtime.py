"""Configuration and helpers for starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flagfall.sources import files

# Deduplication state grows with the number of distinct IDs, so use RocksDB to keep it on disk and off the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class MicroBatchId(NamedTuple):
    """A micro-batch identifier that stays the same when the batch is replayed after a failure."""

    stream_id: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream_id}-{self.number}"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, such as ``"1 minute"``, the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def append_to(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append deduplicated rows to a Parquet table. Spark's file sink commits each batch exactly once."""
        conf = df.sparkSession.conf
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if conf.get(key, None) is None
        ]
        for key in unset_keys:
            conf.set(key, STATE_STORE_SETTINGS[key])
        try:
            return self._start(df.writeStream.format("parquet").option("path", path))
        finally:
            # The query copies the session config on start, so it is safe to restore it here.
            for key in unset_keys:
                conf.unset(key)

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, MicroBatchId], object]
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch's new or updated rows. It must be idempotent to allow replays."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            stream_id = files.read_json(
                batch_df.sparkSession, f"{self.checkpoint}/metadata"
            )["id"]
            handler(batch_df, MicroBatchId(stream_id, batch_number))

        return self._start(
            df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
