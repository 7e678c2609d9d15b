"""Command-line interface to validate feed files, publish the report, or run a query on tables."""

import argparse
import logging
from collections.abc import Sequence
from pathlib import Path

import yaml
from pyspark.sql import DataFrame

from orderlens.catalog import QUERIES
from orderlens.plans.ingest.loading import run_permissive_report_job
from orderlens.plans.quality.rules import QualityError, check_feeds, require_passed
from orderlens.plans.report.declined import PREVIEW_ROWS, preview
from orderlens.plans.report.job import read_feeds, run_report_job
from orderlens.plans.report.settings import ReportSettings, SettingsError
from orderlens.session import build_session
from orderlens.sources.filesystem import require_inputs_outside_output
from orderlens.sources.parquet import write_parquet
from orderlens.sources.scratch import staged
from orderlens.streaming.report import run_incremental_report_job


def _show_preview(rows: DataFrame) -> None:
    rows.show(PREVIEW_ROWS, truncate=False)


def _load_settings(path: Path) -> ReportSettings:
    try:
        raw_settings = yaml.safe_load(path.read_text(encoding="utf-8"))
    except (OSError, yaml.YAMLError) as error:
        raise SettingsError(f"cannot read {path}: {error}") from error
    return ReportSettings.from_mapping(raw_settings)


def _publish_report(arguments: argparse.Namespace) -> None:
    settings = _load_settings(arguments.settings)
    spark = build_session(settings.app_name)
    if arguments.quarantine:
        _show_preview(
            preview(run_permissive_report_job(spark, settings, arguments.quarantine))
        )
    elif arguments.state:
        _show_preview(
            preview(run_incremental_report_job(spark, settings, arguments.state))
        )
    else:
        run_report_job(spark, settings, show_preview=_show_preview)


def _check_feeds(arguments: argparse.Namespace) -> None:
    settings = _load_settings(arguments.settings)
    with staged(
        check_feeds(*read_feeds(build_session(settings.app_name), settings))
    ) as results:
        _show_preview(results)
        require_passed(results)


def _run_query(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.query)
    if arguments.output:
        require_inputs_outside_output(spark, arguments.output, [arguments.tables])
        write_parquet(
            QUERIES[arguments.query](spark, arguments.tables), arguments.output
        )
    else:
        _show_preview(QUERIES[arguments.query](spark, arguments.tables))


def _list_queries(_: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    report = subparsers.add_parser(
        "report", help="publish the report from CSV and JSON folders"
    )
    report.add_argument(
        "settings", type=Path, help="a YAML file like config/report.example.yaml"
    )
    mode = report.add_mutually_exclusive_group()
    mode.add_argument(
        "--quarantine", metavar="DIR", help="put malformed records here and go on"
    )
    mode.add_argument(
        "--state", metavar="DIR", help="keep state here and read only new files"
    )
    report.set_defaults(handler=_publish_report)

    check = subparsers.add_parser(
        "check", help="fail if the feeds are too dirty to publish from"
    )
    check.add_argument("settings", type=Path, help="the same file as for `report`")
    check.set_defaults(handler=_check_feeds)

    run = subparsers.add_parser("run", help="run a query on a folder of Parquet tables")
    run.add_argument(
        "query", choices=QUERIES, metavar="query", help="a name from `list`"
    )
    run.add_argument(
        "tables", help="the folder that holds pedidos.parquet and the other tables"
    )
    run.add_argument(
        "--output", help="a folder to replace with the result; otherwise it is shown"
    )
    run.set_defaults(handler=_run_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        handler=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark job errors propagate to the caller unchanged."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlens").setLevel(logging.INFO)
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.handler(arguments)
    except SettingsError as error:
        parser.error(str(error))
    except QualityError as error:
        parser.exit(1, f"{error}\n")
