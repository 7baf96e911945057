"""Load a warehouse and run reports from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketry.dataset import SilverDataset, StoredStarSchema
from basketry.plans import bronze, daily, dashboards, explore, gold, reconciliation
from basketry.queries import all_queries
from basketry.session import build_session
from basketry.sources.drops import route_files
from basketry.sources.warehouse import Warehouse
from basketry.streaming.drops import stream_inbound_files, poll_inbound_files


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = options.run(build_session(options.master), options)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=60)


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest and cast new CSV files, then rebuild the star schema and the product pair table."""
    return daily.run_daily(spark, options.inbound, options.warehouse)


def _run_rebuild(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild one layer from its stored upstream layer, leaving all other tables unchanged."""
    return daily.rebuild_layer(spark, options.warehouse, options.layer, options.inbound)


def _run_dashboards(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Refresh the dashboard report tables from the gold layer."""
    warehouse = Warehouse(spark, options.warehouse)
    dashboards.refresh_dashboards(warehouse.gold, warehouse.reports, options.product)
    return dashboards.summarise_reports(warehouse.reports)


def _run_reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reconcile order header and line counts for each source file."""
    return reconciliation.reconcile_loads(Warehouse(spark, options.warehouse)).orderBy(
        "dropped_at", "file_name"
    )


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stream inbound CSV files into the bronze tables."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.every:
        poll_inbound_files(options.inbound, warehouse, options.every)
    stream_inbound_files(options.inbound, warehouse)
    return bronze.file_log(warehouse)


def _run_gold_v1(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the v1 star schema from the silver tables, alongside the current schema."""
    warehouse = Warehouse(spark, options.warehouse)
    gold.refresh_gold_v1(SilverDataset(warehouse.silver), warehouse.gold_v1)
    return gold.flatten_v1(warehouse.gold_v1)


def _files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the pending files in an inbound folder and their target tables."""
    return route_files(spark, options.inbound)


def _run_profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Profile the pending CSV files: infer each column's type and count its values."""
    return explore.profile_inputs(spark, options.inbound).orderBy(
        "file_name", "dropped_at", "column_no"
    )


def _run_related(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Look up the items bought together with a product in the stored pair table."""
    star = StoredStarSchema(Warehouse(spark, options.warehouse).gold)
    return dashboards.related_items(star, options.product).orderBy("rank_no")


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement on the gold tables."""
    store = Warehouse(spark, options.warehouse).gold
    for table in store.tables():
        store.read(table).createOrReplaceTempView(table)
    return spark.sql(options.statement)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the listed queries on a warehouse or on a folder of Parquet tables."""
    query = all_queries()[options.name]
    if not options.store:
        return query(spark, options.data)
    if "store_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} keeps no tables; use --output to save its result"
        )
    return query(spark, options.data, store_dir=options.store)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    common.add_argument("--rows", type=int, default=20, help="how many rows to show")

    parser = argparse.ArgumentParser(prog="basketry", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(name: str, run, *arguments: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    add_command("daily", _run_daily, "inbound", "warehouse")
    watch = add_command("watch", _run_watch, "inbound", "warehouse")
    watch.add_argument(
        "--every",
        type=float,
        help="seconds between passes; without it, stop when all has been loaded",
    )
    rebuild = add_command("rebuild", _run_rebuild, "warehouse")
    rebuild.add_argument("layer", choices=daily.LAYERS)
    rebuild.add_argument("--inbound", help="the folder from which bronze is loaded")
    reports = add_command("dashboards", _run_dashboards, "warehouse")
    reports.add_argument(
        "--product",
        default=dashboards.FEATURED_PRODUCT,
        help="whose companions the dashboard shows",
    )
    add_command("reconcile", _run_reconcile, "warehouse")
    add_command("gold-v1", _run_gold_v1, "warehouse")
    add_command("files", _files, "inbound")
    add_command("profile", _run_profile, "inbound")
    add_command("related", _run_related, "warehouse", "product")
    add_command("sql", _run_sql, "warehouse", "statement")
    query = add_command("query", _run_query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data")
    query.add_argument(
        "--store",
        help="a folder of its own in which a job keeps its tables between runs",
    )
    return parser
