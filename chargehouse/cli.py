"""Load the lake, build the warehouse and run reports from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chargehouse.lake import loads
from chargehouse.lake.reader import Lake, SchemaError
from chargehouse.plans.catalogue import PLANS
from chargehouse.reports.views import publish_views
from chargehouse.session import build_session
from chargehouse.sources.landing import FolderLanding, open_landing
from chargehouse.storage.compaction import compact
from chargehouse.storage.store import MissingTableError, TableStore
from chargehouse.streaming.sinks import StreamSink
from chargehouse.streaming.status_jobs import ingest_polls
from chargehouse.warehouse.build import build_warehouse
from chargehouse.warehouse.incremental import refresh_warehouse

_PATH_OPTIONS = {
    "landing": "folder with the landed files",
    "lake": "folder of the lake",
    "warehouse": "folder of the warehouse",
    "checkpoint": "folder in which the stream keeps its progress",
    "data": "folder with the lake tables or landed files that the plan reads",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chargehouse").setLevel(logging.INFO)
    try:
        result = options.action(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (MissingTableError, SchemaError) as exc:
        raise SystemExit(str(exc)) from exc
    if result is None:
        return
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load landed files into the lake."""
    landing = open_landing(spark, options.landing)
    lake = TableStore(spark, options.lake)
    loads.load(landing, lake, options.only)
    return loads.build_load_audit(landing, lake, options.only)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream status polls from the landing zone's status folder into the lake."""
    sink = StreamSink(
        TableStore(spark, options.lake), options.checkpoint, options.interval
    )
    ingest_polls(
        FolderLanding(spark, options.landing).stream("status"), sink
    ).awaitTermination()


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the warehouse from the lake, or resume an interrupted build."""
    warehouse = TableStore(spark, options.warehouse)
    return build_warehouse(Lake(spark, options.lake), warehouse, options.rebuild)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the lake's register, locations and new polls into the warehouse."""
    refresh_warehouse(Lake(spark, options.lake), TableStore(spark, options.warehouse))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in the status history's closed date partitions."""
    compact(TableStore(spark, options.lake), loads.STATUS_HISTORY)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run SQL over the warehouse's report views."""
    publish_views(TableStore(spark, options.warehouse))
    return spark.sql(options.statement)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one plan by name."""
    plan = PLANS[options.plan]
    if options.output is None:
        return plan(spark, options.data)
    if "output_dir" not in inspect.signature(plan).parameters:
        raise SystemExit(
            f"{options.plan} takes no --output; use --save to keep its result."
        )
    return plan(spark, options.data, output_dir=options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chargehouse", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder instead"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_OPTIONS[option]
            )
        subparser.set_defaults(action=action)
        return subparser

    load = add_command("load", _load, "landing", "lake")
    datasets = list(loads.DATASET_LOADERS)
    load.add_argument(
        "--only", nargs="+", choices=datasets, default=datasets, help="data sets"
    )
    ingest = add_command("ingest", _ingest, "landing", "lake", "checkpoint")
    ingest.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )
    build = add_command("build", _build, "lake", "warehouse")
    build.add_argument(
        "--rebuild", action="store_true", help="also write tables that are current"
    )
    add_command("refresh", _refresh, "lake", "warehouse")
    add_command("compact", _compact, "lake")
    add_command("sql", _sql, "warehouse").add_argument("statement")
    run = add_command("run", _run, "data")
    run.formatter_class, run.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_plan_list(),
    )
    run.add_argument(
        "plan", choices=PLANS, metavar="plan", help="one of the plans listed below"
    )
    run.add_argument("--output", help="folder for the tables that the plan stores")
    return parser


def _format_plan_list() -> str:
    entries = (
        f"  {name}\n      {plan.__doc__.splitlines()[0]}"
        for name, plan in PLANS.items()
    )
    return "\n".join(["plans:", *entries])
