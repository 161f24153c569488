"""Run checkpointed streaming queries with a `foreachBatch` handler."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedmill.session import run_in_parallel, override_settings
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.storage import Folder

# State is never evicted, so it is stored off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every state partition preallocates megabytes of disk on each start, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# On a `file:` path, Spark's default checkpoint file manager forks several processes for each file.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream of `updates`, its micro-batch writer, and a reader for the resulting table.

    `write` receives the batch and a label that stays the same when Spark replays that batch. It must be
    idempotent, and it must consume every row of a stateful stream, since that is what commits the state.
    """

    updates: DataFrame
    write: Callable[[DataFrame, str], None]
    result: Callable[[], DataFrame]
    work: Folder

    @classmethod
    def mirror(cls, aggregate_df: DataFrame, key: str, work: Folder) -> StreamJob:
        """Create a job that upserts a streaming aggregate into a table, writing only the keys each batch updates."""
        table = KeyedTable(work / "table", aggregate_df.schema, key)
        return cls(
            aggregate_df, lambda batch_df, _: table.put(batch_df), table.read, work
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running with the trigger interval `every`, e.g. "1 minute".

        State is stored in RocksDB. Its partition count is fixed by the session's shuffle partitions on first start.
        """
        writer = (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", (self.work / "checkpoint").path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(
                lambda batch_df, batch_id: self.write(batch_df, f"{batch_id:08d}")
            )
        )
        with _QUERY_START_LOCK, override_settings(self.work.spark, self._settings()):
            return writer.start()

    def drain(self) -> StreamJob:
        """Process all available data, blocking until the query terminates."""
        self.start().awaitTermination()
        return self

    def _settings(self) -> dict[str, str]:
        """Return the settings the query captures at startup. Values set on the session take precedence."""
        defaults = _ROCKSDB_STATE_SETTINGS | (
            _MOUNTED_CHECKPOINT_SETTINGS if self.work.uri.startswith("file:") else {}
        )
        return {
            name: self.work.spark.conf.get(name, None) or value
            for name, value in defaults.items()
        }


def append_once(work: Folder, label: str, **tables: DataFrame) -> None:
    """Append the partition `batch=<label>` to each named table under `work`, unless it already exists."""
    appends = (
        partial((work / name / f"batch={label}").publish_once, df.write.parquet)
        for name, df in tables.items()
    )
    run_in_parallel(work.spark, *appends)
