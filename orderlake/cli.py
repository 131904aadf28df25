"""Command-line interface. Each command is one schedulable job and exits with 1 if a batch is blocked."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

import yaml

from orderlake.catalog import discover_queries
from orderlake.config import DEFAULT_SETTINGS, Settings
from orderlake.functions.dates import batch_date, build_date_glob, date_range
from orderlake.maintenance.erasure import erase_from_lake
from orderlake.plans import daily_run
from orderlake.plans.bronze import ingest
from orderlake.plans.extra_tables import build_table
from orderlake.plans.lake import Lake
from orderlake.plans.marts import MARTS
from orderlake.plans.recovery import recover_held_batches
from orderlake.plans.silver import build_silver
from orderlake.plans.trade_desk import run_trade_desk
from orderlake.quality.gate import gate_failures, gate_report
from orderlake.session import get_session
from orderlake.sources.csv_files import export_csv
from orderlake.sources.files import Folder
from orderlake.sources.order_files import OrderFiles

log = logging.getLogger("orderlake")


def _run(lake: Lake, dates: list[date]) -> list[Exception]:
    """Run the full pipeline for the given dates: Bronze, Silver, quality gate and Gold."""
    return daily_run.run_batches(lake, dates[0], dates[-1]).errors


def _run_bronze(lake: Lake, dates: list[date]) -> list[Exception]:
    """Ingest the raw files for the given dates into Bronze."""
    ingest(lake, dates)
    return []


def _run_silver(lake: Lake, dates: list[date]) -> list[Exception]:
    """Build Silver from Bronze for the dates that pass the quality gate."""
    extra_results = {
        table.name: build_table(lake, table, dates)
        for table in lake.settings.extra_tables
    }
    return daily_run.RunReport(
        build_silver(lake, dates), extra_tables=extra_results
    ).errors


def _run_quality_gate(lake: Lake, dates: list[date]) -> list[Exception]:
    """Run the quality gate checks on dates already in Silver."""
    checks = lake.settings.gate_checks
    tables = {
        name: lake.silver[name].read(dates)
        for name in {check.table for check in checks}
    }
    return gate_failures(gate_report(tables, checks)) if checks else []


def _run_gold(lake: Lake, _: list[date]) -> list[Exception]:
    """Rebuild the marts from all of Silver."""
    daily_run.refresh_gold(lake)
    return []


def _run_replay(lake: Lake, dates: list[date]) -> list[Exception]:
    """Rebuild Silver from Bronze for the given dates with the current settings, then refresh Gold."""
    return daily_run.publish(lake, dates).errors


def _run_catch_up(lake: Lake, dates: list[date]) -> list[Exception]:
    """Backfill the given dates that are in Bronze but not yet in Silver."""
    return daily_run.catch_up(lake, dates).errors


def _run_trade_desk(lake: Lake, dates: list[date]) -> list[Exception]:
    """Publish the given dates from the order files in the lake's trade_desk folder."""
    folder = Folder(lake.spark, f"{lake.root}/trade_desk")
    if not folder.holds(build_date_glob(dates)):
        raise FileNotFoundError(f"{folder.path} has no files for these dates")
    return run_trade_desk(
        lake, OrderFiles(lake.spark, folder / build_date_glob(dates))
    ).errors


def _run_recovery(lake: Lake, _: list[date]) -> list[Exception]:
    """Quarantine the invalid orders in blocked batches and publish the remaining rows."""
    return recover_held_batches(lake).errors


def _run_erasure(lake: Lake, _: list[date]) -> list[Exception]:
    """Permanently erase the personal data of closed accounts from Bronze, Silver and Gold."""
    erase_from_lake(lake)
    return []


_UNDATED_JOBS = {"gold": _run_gold, "recover": _run_recovery, "erase": _run_erasure}
_LAKE_JOBS = {
    "run": _run,
    "bronze": _run_bronze,
    "silver": _run_silver,
    "gate": _run_quality_gate,
    "replay": _run_replay,
    "catch-up": _run_catch_up,
    "trade-desk": _run_trade_desk,
    **_UNDATED_JOBS,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.until and args.until < args.date:
        parser.error("--until lies before --date")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        errors = args.handler(args) or []
    except (FileNotFoundError, FileExistsError) as error:
        errors = [error]
    for error in errors:
        log.error("%s", error)
    return 1 if errors else 0


def _run_lake_job(args: argparse.Namespace) -> list[Exception]:
    dates = date_range(args.date, args.until or args.date) if args.date else []
    return _LAKE_JOBS[args.command](
        Lake(get_session(), args.lake, args.settings), dates
    )


def _export(args: argparse.Namespace) -> None:
    """Export a published mart as sorted CSV, overwriting any previous export in the output folder."""
    mart_df = Lake(get_session(), args.lake).gold.read(args.mart)
    export_csv(MARTS[args.mart].present(mart_df), args.output, args.single_file)


def _list_queries(_: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a query over a folder of landing tables."""
    result_df = discover_queries()[args.name](get_session(), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _read_settings(path: str) -> Settings:
    try:
        return Settings.from_mapping(
            yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        )
    except (OSError, ValueError, yaml.YAMLError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    parser.set_defaults(date=None, until=None)
    subparsers = parser.add_subparsers(dest="command", required=True)
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--lake", required=True, help="folder that holds raw, bronze, silver and gold"
    )

    for name, job in _LAKE_JOBS.items():
        job_parser = subparsers.add_parser(
            name, parents=[lake_parser], help=job.__doc__
        )
        job_parser.set_defaults(handler=_run_lake_job)
        job_parser.add_argument(
            "--settings",
            type=_read_settings,
            default=DEFAULT_SETTINGS,
            help="YAML file",
        )
        if name not in _UNDATED_JOBS:
            job_parser.add_argument(
                "--date",
                required=True,
                type=batch_date,
                help="batch date, as yyyy-MM-dd",
            )
            job_parser.add_argument(
                "--until", type=batch_date, help="last batch date of a range"
            )

    export_parser = subparsers.add_parser(
        "export", parents=[lake_parser], help=_export.__doc__
    )
    export_parser.set_defaults(handler=_export)
    export_parser.add_argument("mart", choices=MARTS)
    export_parser.add_argument(
        "--output", required=True, help="folder for the CSV files"
    )
    export_parser.add_argument(
        "--single-file",
        action="store_true",
        help="write one file, for a mart small enough to open",
    )

    subparsers.add_parser("list", help=_list_queries.__doc__).set_defaults(
        handler=_list_queries
    )

    query_parser = subparsers.add_parser("query", help=_run_query.__doc__)
    query_parser.set_defaults(handler=_run_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--tables", required=True, help="folder of landing tables"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, some rows are shown",
    )
    return parser
