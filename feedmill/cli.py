"""Run the jobs and queries from a shell or a scheduler."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from feedmill import queries
from feedmill.plans.orders.publish import FileExtract, OrdersJob, OrderSources
from feedmill.plans.orders.target import database_target, folder_target
from feedmill.plans.portal.records import WIFI_CATEGORY, WIFI_KEYWORD
from feedmill.plans.portal.streets import check_datasets, report_top_streets
from feedmill.plans.regions.export import SeriesExporter
from feedmill.session import build_session
from feedmill.sources.database import Database
from feedmill.storage import Folder


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name in queries.__all__:
            print(f"{name}: {getattr(queries, name).__doc__.splitlines()[0]}")
        return 0
    return args.run(SparkSession.getActiveSession() or build_session(), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    result_df = getattr(queries, args.name)(spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
    return 0


def _publish_orders(spark: SparkSession, args: argparse.Namespace) -> int:
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )

    def resolve_storage(role: str) -> Database | Folder:
        uri = getattr(args, role)
        return (
            Database(spark, uri, properties.get(role, {}))
            if uri.startswith("jdbc:")
            else Folder(spark, uri)
        )

    orders = (
        FileExtract(spark, args.order_export)
        if args.order_export
        else Folder(spark, args.order_files)
    )
    payments = (
        FileExtract(spark, args.payment_extract)
        if args.payment_extract
        else Folder(spark, args.payment_docs)
    )
    sources = OrderSources(orders, payments, resolve_storage("shop"))
    storage = resolve_storage("target")
    target = (
        database_target(storage, args.table)
        if isinstance(storage, Database)
        else folder_target(storage)
    )
    job = OrdersJob(
        sources, target, Folder(spark, args.work), guarded=not args.unguarded
    )
    reports = job.catch_up(args.run_at, args.retry, args.since)
    if args.repair_at:
        reports = [
            job.repair(r.run_at, args.repair_at) if r.outcome == "rejected" else r
            for r in reports
        ]
    for report in reports:
        print(report.to_json())
    return int(any(report.outcome in ("alerted", "rejected") for report in reports))


def _export_series(spark: SparkSession, args: argparse.Namespace) -> int:
    exporter = SeriesExporter(args.documents, Folder(spark, args.folder))
    exporter.run(args.run_date)
    exporter.read_invalid().groupBy("verdict").count().show()
    return 0


def _top_streets(spark: SparkSession, args: argparse.Namespace) -> int:
    report = report_top_streets(
        args.catalog,
        args.pages,
        Folder(spark, args.folder),
        args.category,
        args.word,
        args.k,
    )
    report.ranking.orderBy("place").show(args.k, truncate=False)
    return 0


def _check_datasets(spark: SparkSession, args: argparse.Namespace) -> int:
    report_df = check_datasets(
        spark, args.catalog, args.pages, args.category, args.word
    )
    (Folder(spark, args.folder) / "datasets").publish_table(report_df).orderBy(
        "catalog_pos"
    ).show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedmill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    query = commands.add_parser("query", help="run a query on a data folder")
    query.add_argument(
        "name", choices=queries.__all__, metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="folder of Parquet tables")
    query.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, some rows are shown",
    )
    query.set_defaults(run=_run_query)

    orders = commands.add_parser(
        "publish-orders",
        help="the orders job; exits with 1 if a run is alerted or rejected",
    )
    order_input, payment_input = (
        orders.add_mutually_exclusive_group(required=True) for _ in range(2)
    )
    order_input.add_argument("--order-files", help="landing place of the CSV files")
    order_input.add_argument("--order-export", help="one CSV file of any size")
    payment_input.add_argument(
        "--payment-docs", help="landing place of the JSON documents"
    )
    payment_input.add_argument(
        "--payment-extract", help="one JSON Lines file of any size"
    )
    orders.add_argument(
        "--shop", required=True, help="JDBC URL or data folder with customers and goods"
    )
    orders.add_argument(
        "--target", required=True, help="JDBC URL or folder of the published table"
    )
    orders.add_argument(
        "--table", default="dataset", help="name of the published table in a database"
    )
    orders.add_argument(
        "--jdbc-properties",
        type=Path,
        help='JSON file like {"shop": {"user": ...}, "target": {...}}',
    )
    orders.add_argument(
        "--work", required=True, help="folder for staging, alerts and run reports"
    )
    runs = orders.add_mutually_exclusive_group()
    runs.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        nargs="+",
        help="default: all landed runs",
    )
    runs.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="do the landed runs from this time on",
    )
    orders.add_argument(
        "--retry", action="store_true", help="try alerted and rejected runs again"
    )
    orders.add_argument(
        "--repair-at",
        type=datetime.fromisoformat,
        help="repair rejected runs as of this time",
    )
    orders.add_argument(
        "--unguarded", action="store_true", help="publish without the quality gate"
    )
    orders.set_defaults(run=_publish_orders)

    series = commands.add_parser("export-series", help="the daily statistics job")
    series.add_argument(
        "--documents", required=True, help="landing place of the JSON documents"
    )
    series.add_argument("--folder", required=True, help="export folder")
    series.add_argument(
        "--run-date", type=date.fromisoformat, required=True, help="day of the snapshot"
    )
    series.set_defaults(run=_export_series)

    streets = commands.add_parser(
        "top-streets", help="rank streets by Wi-Fi access points"
    )
    datasets = commands.add_parser(
        "check-datasets", help="report what the street ranking loses of each dataset"
    )
    for subparser in (streets, datasets):
        subparser.add_argument(
            "--catalog",
            required=True,
            help="the catalog as a JSON file or Parquet table",
        )
        subparser.add_argument(
            "--pages", required=True, help="landing place of the JSON pages"
        )
        subparser.add_argument("--folder", required=True, help="folder for the reports")
        subparser.add_argument(
            "--category",
            type=int,
            default=WIFI_CATEGORY,
            help="category of the datasets to use",
        )
        subparser.add_argument(
            "--word", default=WIFI_KEYWORD, help="word that their captions must contain"
        )
    datasets.set_defaults(run=_check_datasets)
    streets.add_argument("-k", type=int, default=5, help="number of streets")
    streets.set_defaults(run=_top_streets)
    return parser
