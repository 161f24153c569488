"""Replay stored tables through a streaming job, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from feedmill.session import run_in_parallel
from feedmill.sources.tables import read_table
from feedmill.storage import HIGH_COMPRESSION_CODEC, Folder, scratch_folder
from feedmill.streaming.runner import StreamJob

NUM_BATCHES = 3


class TableReplay:
    """Streams a table unchanged, in batches of consecutive ranges of the non-null numeric column `order_col`."""

    def __init__(
        self,
        rows: DataFrame,
        order_col: Column,
        folder: Folder,
        n_batches: int = NUM_BATCHES,
    ) -> None:
        self._waiting = folder / "waiting"
        self._inbox = (folder / "inbox").create()
        df = rows.withColumn("_order", order_col)
        low, high = df.selectExpr("nvl(min(_order), 0)", "nvl(max(_order), 0)").first()
        fraction = f"(_order - {low}D) / {high - low + 1}D"
        batched_df = df.selectExpr(
            *rows.columns,
            f"least(int({fraction} * {n_batches}), {n_batches - 1}) AS delivery",
        )
        batched_df.write.partitionBy("delivery").parquet(
            self._waiting.path, compression=HIGH_COMPRESSION_CODEC
        )
        reader = rows.sparkSession.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._inbox.path)

    def deliver(self, batch_index: int) -> None:
        """Move a whole batch into the stream's source directory. `batch_index` is zero-based."""
        batch_dir = self._waiting / f"delivery={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(self._inbox / str(batch_index))


def replay_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    make_job: Callable[..., StreamJob],
) -> DataFrame:
    """Run `make_job(*streams, work=folder)` over entire tables and return its result.

    Each table is split into `NUM_BATCHES` batches, ordered by its first column. As it would under a scheduler,
    the job stops after each batch and resumes from its checkpoint for the next.
    """
    work = scratch_folder(spark, "stream")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    replays = run_in_parallel(
        spark,
        *(partial(TableReplay, df, df[0], work / name) for name, df in tables.items()),
    )
    job = make_job(*(replay.stream for replay in replays), work=work / "job")
    for batch_index in range(NUM_BATCHES):
        for replay in replays:
            replay.deliver(batch_index)
        job.drain()
    return job.result()
