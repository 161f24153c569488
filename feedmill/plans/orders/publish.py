"""The four-hourly orders job: stage inputs, run the quality gate, build the batch, validate keys and upsert.

The job's work folder contains:

* `staging/`: each run's inputs, rejected records and batch. Both the quality gate and the load read from here.
* `alerts/`: a table with one row per run that failed the quality gate, for a notifier to consume.
* `quarantine/`: orders excluded while repairing a rejected run, with the reason.
* `runs/`: one JSON report per finished run, written last as a completion marker. A run without a report
  resumes from its staged inputs, and a run with one is not repeated.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.functions.dates import format_run_label, timestamp_ntz_lit
from feedmill.functions.text import is_uuid
from feedmill.operators.merge import UpsertCounts
from feedmill.operators.quality import (
    InputCheck,
    check_input,
    hold_back,
    key_violations,
)
from feedmill.operators.reshape import union_by_name
from feedmill.plans.orders.batch import match_orders, to_target_rows
from feedmill.plans.orders.dataset import OrderInputs
from feedmill.plans.orders.ingest import (
    SHOP_TABLES,
    runs_in,
    stage_order_export,
    stage_orders,
    stage_payment_extract,
    stage_payments,
    stage_shop,
)
from feedmill.plans.orders.target import UPDATE_COLUMNS, Target, copy_of_target
from feedmill.session import run_in_parallel
from feedmill.sinks.staging import Staging
from feedmill.sources.database import Database
from feedmill.sources.landing import read_landed
from feedmill.sources.tables import DEFAULT_RUN_AT, table_path
from feedmill.storage import Folder, materialize, scratch_folder

log = logging.getLogger(__name__)

INPUT_NAMES = tuple(sorted(OrderInputs._fields))
REPORT_SCHEMA = (
    "run_at timestamp_ntz, outcome string, failed_inputs string, inserted bigint, changed bigint, "
    "target_rows bigint, alert string, bad_keys bigint, "
    "inputs array<struct<name: string, present: boolean, has_rows: boolean>>"
)
ALERT_SCHEMA = "run_at timestamp_ntz, job string, step string, failed_inputs string, message string"


class FileExtract(Folder):
    """A single large file that a run reads in full, in parallel splits: CSV for orders, JSON Lines for payments."""


@dataclass(frozen=True)
class OrderSources:
    """Order and payment sources, each a landing folder or a `FileExtract`, plus the shop's database or data folder."""

    order_files: Folder
    payment_docs: Folder
    shop: Database | Folder

    @classmethod
    def in_data_folder(cls, spark: SparkSession, data_dir: str) -> OrderSources:
        order_files, payment_docs = (
            Folder(spark, table_path(data_dir, name))
            for name in ("order_files", "payment_docs")
        )
        return cls(order_files, payment_docs, Folder(spark, str(data_dir)))

    def reachable(self) -> bool:
        return all(
            source.reachable()
            for source in (self.order_files, self.payment_docs, self.shop)
        )

    def runs(self, since: datetime | None = None) -> list[datetime]:
        """List the runs that have landed data. If `since` is set, documents from earlier runs are not read."""
        sources = {"order_files": self.order_files, "payment_docs": self.payment_docs}
        landed_dfs = [
            read_landed(source.spark, source.path, name)
            for name, source in sources.items()
            if not isinstance(source, FileExtract)
        ]
        if not landed_dfs:
            raise ValueError("Extracts belong to no run, so the run time must be given")
        return runs_in(
            *(
                df.filter(col("run_at") >= timestamp_ntz_lit(since)) if since else df
                for df in landed_dfs
            )
        )

    def stage(self, staging: Staging, runs: Sequence[datetime]) -> None:
        """Extract the four inputs for `runs` into the staging area in parallel."""

        def stage_feed(source: Folder, name: str, stage_landed, stage_extract) -> None:
            if isinstance(source, FileExtract):
                for run_at in runs:
                    stage_extract(source, staging, run_at)
            else:
                stage_landed(
                    read_landed(source.spark, source.path, name), staging, runs
                )

        if runs:
            run_in_parallel(
                self.shop.spark,
                partial(
                    stage_feed,
                    self.order_files,
                    "order_files",
                    stage_orders,
                    stage_order_export,
                ),
                partial(
                    stage_feed,
                    self.payment_docs,
                    "payment_docs",
                    stage_payments,
                    stage_payment_extract,
                ),
                partial(stage_shop, self.shop, staging, runs),
            )


@dataclass(frozen=True)
class RunReport:
    """The outcome of a run. Only `published` and `repaired` runs modify the target.

    `alerted` means the quality gate failed, `rejected` means the batch had `bad_keys`, and `skipped` means a
    source or the target was unreachable. Reports for skipped runs are not persisted.
    """

    run_at: datetime
    outcome: str
    failed_inputs: str | None = None
    inserted: int = 0
    changed: int = 0
    target_rows: int | None = None
    alert: str | None = None
    bad_keys: int = 0
    inputs: tuple[InputCheck, ...] = ()

    @property
    def accepted(self) -> bool:
        return self.outcome in ("published", "repaired")

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=datetime.isoformat)

    @classmethod
    def from_json(cls, text: str) -> RunReport:
        fields = json.loads(text)
        fields["run_at"] = datetime.fromisoformat(fields["run_at"])
        fields["inputs"] = tuple(InputCheck(**check) for check in fields["inputs"])
        return cls(**fields)


class OrdersJob:
    """Publishes runs from `sources` to `target`.

    A `guarded` job publishes a run only if all four inputs are non-empty and raises an alert otherwise. It also
    skips runs while a source or the target is unreachable, and reports the target's row count.
    """

    def __init__(
        self,
        sources: OrderSources,
        target: Target,
        work: Folder,
        guarded: bool = True,
        name: str = "orders",
    ) -> None:
        self.sources = sources
        self.target = target
        self.work = work
        self.guarded = guarded
        self.name = name
        self.staging = Staging(work / "staging")

    def run(self, run_at: datetime, retry: bool = False) -> RunReport:
        """Process a single run. With `retry`, an alerted or rejected run is re-extracted and reprocessed.

        An out-of-order run skips orders already published by later runs, because its statuses for them are stale.
        """
        return self.catch_up([run_at], retry)[0]

    def catch_up(
        self,
        runs: Sequence[datetime] | None = None,
        retry: bool = False,
        since: datetime | None = None,
    ) -> list[RunReport]:
        """Process multiple runs (all landed runs by default), with the same result as processing them sequentially.

        Staging, batch building and key validation cover all runs in one pass; only the commits are sequential.
        `since` limits run discovery to that time onward, which avoids scanning the full history.
        """
        if self.guarded and not (self.sources.reachable() and self.target.reachable()):
            log.warning(
                "Job %s is skipped: a source or the target is unreachable", self.name
            )
            return [RunReport(run_at, "skipped") for run_at in sorted(runs or [])]
        runs = self.sources.runs(since) if runs is None else sorted(set(runs))

        reports = {run_at: self._recorded(run_at) for run_at in runs}
        pending_runs = [
            run
            for run, report in reports.items()
            if not report or (retry and not report.accepted)
        ]
        self.target.create()
        self.sources.stage(
            self.staging,
            [run_at for run_at in pending_runs if retry or not self._is_staged(run_at)],
        )
        checks = self._gate(pending_runs)
        bad_key_counts = self._compile(
            [
                run_at
                for run_at in pending_runs
                if all(c.has_rows for c in checks[run_at])
            ]
        )
        for run_at in pending_runs:
            reports[run_at] = self._record(
                self._finish(run_at, checks[run_at], bad_key_counts.get(run_at, 0))
            )
        return list(reports.values())

    def repair(self, run_at: datetime, retry_at: datetime) -> RunReport:
        """Publish a rejected run from its staged inputs, quarantining orders with a malformed or duplicate uuid.

        New orders get their age and `last_modified_at` as of `retry_at`. Final statuses are the same as if the
        run had been accepted on time. Idempotent: an interrupted or completed repair is safe to rerun.
        """
        report = self._recorded(run_at)
        if not report or report.outcome not in ("rejected", "repaired"):
            raise ValueError(f"The run of {run_at} was not rejected")
        if report.accepted:
            return report
        batch = materialize(self._batches([run_at], retry_at))
        valid_rows, quarantined_rows = hold_back(
            batch, materialize(_find_invalid_keys(batch)), ["run_at", "uuid"]
        )
        run_in_parallel(
            self.work.spark,
            partial(
                (self.work / "quarantine" / f"run={format_run_label(run_at)}").publish,
                quarantined_rows.write.parquet,
            ),
            partial(self.staging.save, "batch", valid_rows, [run_at]),
        )
        return self._record(
            replace(report, outcome="repaired", **self._publish(run_at)._asdict())
        )

    def reports(self) -> DataFrame:
        """Return the reports of all finished runs."""
        return self._read_json("runs", REPORT_SCHEMA)

    def alerts(self) -> DataFrame:
        """Return the alerts from all runs."""
        return self._read_json("alerts", ALERT_SCHEMA)

    def _read_json(self, name: str, schema: str) -> DataFrame:
        return self.work.spark.read.schema(schema).json(
            (self.work / name).create().path
        )

    def _recorded(self, run_at: datetime) -> RunReport | None:
        folder = self.work / "runs"
        name = f"{format_run_label(run_at)}.json"
        return (
            RunReport.from_json(folder.read_text(name))
            if folder.has_text(name)
            else None
        )

    def _record(self, report: RunReport) -> RunReport:
        report = (
            replace(report, target_rows=self.target.count()) if self.guarded else report
        )
        (self.work / "runs").publish_text(
            f"{format_run_label(report.run_at)}.json", report.to_json()
        )
        log.info("Job %s: %s", self.name, report)
        return report

    def _is_staged(self, run_at: datetime) -> bool:
        return all(
            self.staging.place(name, run_at)
            for name in (*INPUT_NAMES, "order_rejects", "payment_rejects")
        )

    def _accepted_after(self, run_at: datetime) -> list[datetime]:
        folder = self.work / "runs"
        folder.finish_swaps()
        file_names = (
            name
            for name in folder.names()
            if name.removesuffix(".json") > format_run_label(run_at)
        )
        later_reports = (
            RunReport.from_json(folder.read_text(name)) for name in file_names
        )
        return [report.run_at for report in later_reports if report.accepted]

    def _gate(self, runs: Sequence[datetime]) -> dict[datetime, tuple[InputCheck, ...]]:
        """Run the input quality checks for each run. An unguarded job skips them."""

        def check_inputs(run_at: datetime) -> tuple[InputCheck, ...]:
            return tuple(
                check_input(name, self.staging.load(name, [run_at]))
                for name in INPUT_NAMES
            )

        if not self.guarded:
            return dict.fromkeys(runs, ())
        return dict(
            zip(
                runs,
                run_in_parallel(
                    self.work.spark, *(partial(check_inputs, run_at) for run_at in runs)
                ),
            )
        )

    def _compile(self, runs: Sequence[datetime]) -> dict[datetime, int]:
        """Build and stage each run's `batch`. Return malformed or duplicate uuid counts for runs that have any."""
        if not runs:
            return {}
        self.staging.save("batch", self._batches(runs, col("run_at")), runs)
        return dict(
            _find_invalid_keys(self.staging.require("batch", runs))
            .groupBy("run_at")
            .count()
            .collect()
        )

    def _batches(
        self, runs: Sequence[datetime], modified_at: datetime | Column
    ) -> DataFrame:
        """Build each run's target rows. A shared email or title increases `matches` instead of duplicating rows."""
        runs_by_shop_snapshot = defaultdict(list)
        for run_at in runs:
            runs_by_shop_snapshot[
                tuple(self.staging.place(name, run_at) for name in SHOP_TABLES)
            ].append(run_at)
        inputs = (
            OrderInputs(
                *(
                    self.staging.require(name, snapshot_runs)
                    for name in OrderInputs._fields
                )
            )
            for snapshot_runs in runs_by_shop_snapshot.values()
        )
        return union_by_name(
            *(
                to_target_rows(match_orders(staged, "run_at"), modified_at, "run_at")
                for staged in inputs
            )
        )

    def _finish(
        self, run_at: datetime, checks: tuple[InputCheck, ...], bad_key_count: int
    ) -> RunReport:
        """Alert on, reject or publish one staged run."""
        if failed_inputs := ",".join(
            check.name for check in checks if not check.has_rows
        ):
            return RunReport(
                run_at,
                "alerted",
                failed_inputs,
                alert=self._raise_alert(run_at, failed_inputs),
                inputs=checks,
            )
        if bad_key_count:
            return RunReport(run_at, "rejected", bad_keys=bad_key_count, inputs=checks)
        return RunReport(
            run_at, "published", None, *self._publish(run_at), inputs=checks
        )

    def _publish(self, run_at: datetime) -> UpsertCounts:
        """Upsert a run's staged batch. The commit label is job-specific, since other jobs may share the target."""
        batch = self.staging.require("batch", [run_at])
        if later_runs := self._accepted_after(run_at):
            batch = materialize(
                batch.join(
                    self.staging.require("batch", later_runs), "uuid", "left_anti"
                )
            )
        return self.target.upsert(
            batch, UPDATE_COLUMNS, f"{self.work.tag}-{format_run_label(run_at)}"
        )

    def _raise_alert(self, run_at: datetime, failed_inputs: str) -> str:
        """Add the run's row to the alerts table. The file is named after the run to prevent duplicate alerts."""
        step = "check_inputs"
        message = f"Job {self.name} did not publish the run of {run_at}: step {step} found no rows in {failed_inputs}"
        row = {
            "run_at": run_at,
            "job": self.name,
            "step": step,
            "failed_inputs": failed_inputs,
            "message": message,
        }
        alerts_folder = self.work / "alerts"
        name = f"{format_run_label(run_at)}.json"
        if not (alerts_folder / name).exists():
            alerts_folder.publish_text(
                name, json.dumps(row, default=datetime.isoformat)
            )
        return message


def _find_invalid_keys(batches: DataFrame) -> DataFrame:
    return key_violations(
        batches, ["run_at", "uuid"], is_uuid("uuid"), weight="matches"
    )


def _create_job_on_target_copy(
    spark: SparkSession, data_dir: str, guarded: bool
) -> OrdersJob:
    work = scratch_folder(spark, "orders")
    return OrdersJob(
        OrderSources.in_data_folder(spark, data_dir),
        copy_of_target(data_dir, work),
        work,
        guarded,
    )


def orders_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all landed runs and return the target table. One invalid uuid rejects its entire batch."""
    job = _create_job_on_target_copy(spark, data_dir, guarded=False)
    job.catch_up()
    return job.target.read()


def orders_publish_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all landed runs with the quality gate enabled and return each run's outcome and row counts."""
    job = _create_job_on_target_copy(spark, data_dir, guarded=True)
    job.catch_up()
    return job.reports().drop("bad_keys", "inputs")


def orders_publish_retry(
    spark: SparkSession,
    data_dir: str,
    retry_at: datetime = DEFAULT_RUN_AT + timedelta(hours=1),
) -> DataFrame:
    """Process all landed runs, repair the rejected ones and return the target table."""
    job = _create_job_on_target_copy(spark, data_dir, guarded=False)
    for report in job.catch_up():
        if report.outcome == "rejected":
            job.repair(report.run_at, retry_at)
    return job.target.read()
