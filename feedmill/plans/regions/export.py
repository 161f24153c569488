"""Daily statistics job: flatten feed documents into a current CSV export and daily snapshots.

An export folder contains:

* `current/`: the latest valid series of every feed. Rows are in date order when the files are read in name
  order. A hidden file stores the watermark, the latest fetch time that the export covers.
* `snapshots/snapshot_date=<day>/`: the series as fetched on that day.
* `invalid/`: a Parquet report of the documents that failed validation in the last export.

A feed without a valid document keeps its existing rows, so a bad fetch never causes data loss.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedmill.functions.dates import timestamp_ntz_lit
from feedmill.operators.joins import lookup_join
from feedmill.plans.regions.documents import (
    INVALID_SCHEMA,
    decode_latest,
    estimate_task_count,
    flatten_documents,
    get_invalid_documents,
    get_valid_documents,
    drop_superseded,
)
from feedmill.session import run_in_parallel
from feedmill.sinks.csv_export import csv_writer, read_csv_export
from feedmill.sources.landing import read_landed
from feedmill.sources.tables import table_path
from feedmill.storage import Folder, materialize, scratch_folder

EXPORT_SCHEMA = "feed_id bigint, date string, infected bigint, recovered bigint, dead bigint, region string"
_LAST_FETCH_FILE = "_last_fetch.txt"


@dataclass(frozen=True)
class SeriesExporter:
    """Exports documents from the landing path `source` to `folder`."""

    source: str
    folder: Folder

    def run(self, run_date: date) -> None:
        """Run the daily job: overwrite the current export and write the snapshot for `run_date`.

        Only documents fetched after the watermark or since the start of `run_date` are parsed, each once.
        """
        watermark = self._last_fetch()
        since = watermark and min(
            watermark + timedelta.resolution, datetime.combine(run_date, time.min)
        )
        docs = self._documents(since)
        tasks = estimate_task_count(docs)
        latest_docs = materialize(_decode_latest_per_day(docs, tasks))
        run_date_docs = latest_docs.filter(
            col("snapshot_date") == run_date
        ).repartition(tasks, "feed_id", "doc_id")
        run_in_parallel(
            self.folder.spark,
            partial(self._replace_current, drop_superseded(latest_docs, "feed_id")),
            partial(self._replace_snapshots, run_date_docs),
        )

    def write_current(self, since: date | None = None) -> None:
        """Atomically replace the current export, using all documents or those fetched on or after `since`."""
        self._replace_current(
            materialize(decode_latest(self._documents(since), "feed_id"))
        )

    def write_snapshots(self, run_date: date | None = None) -> None:
        """Write the snapshot for `run_date`, or for every day with documents. Other partitions are unchanged."""
        docs = self._documents(run_date, run_date and run_date + timedelta(days=1))
        tasks = estimate_task_count(docs)
        latest_docs = _decode_latest_per_day(docs, tasks)
        if (self.folder / "snapshots").exists():
            latest_docs = materialize(latest_docs).repartition(
                tasks, "feed_id", "doc_id"
            )
        self._replace_snapshots(latest_docs)

    def read_current(self) -> DataFrame | None:
        """Read the current export, or return `None` if it does not exist yet."""
        return self._read("current", EXPORT_SCHEMA)

    def read_snapshots(self) -> DataFrame | None:
        """Read all snapshots with their `snapshot_date`, or return `None` if none exist yet."""
        df = self._read("snapshots", f"{EXPORT_SCHEMA}, snapshot_date date")
        return (
            None
            if df is None
            else df.selectExpr("snapshot_date", "* EXCEPT (snapshot_date)")
        )

    def read_invalid(self) -> DataFrame:
        """Read the report of documents that failed validation in the last export."""
        return (self.folder / "invalid").latest().read_table(INVALID_SCHEMA)

    def _replace_current(self, latest_docs: DataFrame) -> None:
        self.folder.finish_swaps()
        merged = _replace_feeds(self.read_current(), latest_docs, ["feed_id"]).orderBy(
            "date", "region", "feed_id"
        )
        staging = self.folder.draft()
        *_, (last_fetch,) = run_in_parallel(
            self.folder.spark,
            partial(csv_writer(merged).save, staging.path),
            partial(
                (self.folder / "invalid").publish,
                get_invalid_documents(latest_docs).write.parquet,
            ),
            latest_docs.agg(F.max("fetched_at")).first,
        )
        if watermark := last_fetch or self._last_fetch():
            staging.publish_text(_LAST_FETCH_FILE, watermark.isoformat())
        staging.move_to(self.folder / "current")

    def _replace_snapshots(self, latest_docs: DataFrame) -> None:
        (self.folder / "snapshots").finish_swaps()
        existing, snapshot_dates = self.read_snapshots(), []
        if existing is not None:
            snapshot_dates = [
                row.snapshot_date
                for row in get_valid_documents(latest_docs)
                .select("snapshot_date")
                .distinct()
                .collect()
            ]
            existing = existing.filter(col("snapshot_date").isin(snapshot_dates))
        merged = _replace_feeds(existing, latest_docs, ["snapshot_date", "feed_id"])
        (self.folder / "snapshots").publish_partitions(
            csv_writer(merged).partitionBy("snapshot_date").save,
            (f"snapshot_date={day}" for day in snapshot_dates),
        )

    def _last_fetch(self) -> datetime | None:
        current = (self.folder / "current").latest()
        return (
            datetime.fromisoformat(current.read_text(_LAST_FETCH_FILE))
            if current.has_text(_LAST_FETCH_FILE)
            else None
        )

    def _read(self, name: str, schema: str) -> DataFrame | None:
        folder = (self.folder / name).latest()
        return read_csv_export(folder, schema) if folder.exists() else None

    def _documents(self, since: date | None, before: date | None = None) -> DataFrame:
        docs = read_landed(self.folder.spark, self.source, "region_docs")
        docs = (
            docs.filter(col("fetched_at") >= timestamp_ntz_lit(since))
            if since
            else docs
        )
        return (
            docs.filter(col("fetched_at") < timestamp_ntz_lit(before))
            if before
            else docs
        )


def _decode_latest_per_day(docs: DataFrame, tasks: int) -> DataFrame:
    with_snapshot_date = docs.selectExpr("*", "date(fetched_at) AS snapshot_date")
    return decode_latest(with_snapshot_date, "snapshot_date", "feed_id", tasks=tasks)


def _replace_feeds(
    existing: DataFrame | None, latest_docs: DataFrame, keys: list[str]
) -> DataFrame:
    """Flatten the valid documents in `latest_docs`, keeping the `existing` rows for `keys` that have none."""
    valid_docs = get_valid_documents(latest_docs)
    updates = flatten_documents(valid_docs, *keys)
    return (
        updates
        if existing is None
        else updates.unionByName(lookup_join(existing, valid_docs, keys, "left_anti"))
    )


def regional_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each feed's latest series to CSV, one row per region and date, and read it back."""
    exporter = SeriesExporter(
        table_path(data_dir, "region_docs"), scratch_folder(spark, "series")
    )
    exporter.write_current()
    return exporter.read_current()


def regional_series_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each feed's series as CSV snapshots partitioned by fetch date, and read them back."""
    exporter = SeriesExporter(
        table_path(data_dir, "region_docs"), scratch_folder(spark, "series")
    )
    exporter.write_snapshots()
    return exporter.read_snapshots()
