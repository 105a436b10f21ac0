"""Command-line interface: ``reports`` runs the full job and ``query`` runs one named query."""

import argparse
import logging
import sys
import tomllib
from collections.abc import Sequence
from pathlib import Path

from cutover.errors import InputError
from cutover.jobs import reports
from cutover.jobs.inputs import InputPaths, read_progress
from cutover.queries import all_queries
from cutover.session import build_session
from cutover.storage.outputs import Output
from cutover.workspace import OUTPUT_SETTING, STRICT_SETTING, Workspace

_REQUIRED_SETTINGS = ("catalog", "template", "output")
_OPTIONAL_SETTINGS = {
    "statuses": [],
    "inspect_product": None,
    "inspect_source": None,
    "workbooks": False,
    "strict": False,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 2 for invalid input."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(arguments)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cutover")
    subparsers = parser.add_subparsers(required=True)
    strict_help = "fail on input that would otherwise be quarantined"

    reports_parser = subparsers.add_parser(
        "reports",
        help="write all views and reports",
        argument_default=argparse.SUPPRESS,
    )
    reports_parser.add_argument(
        "--config", type=Path, help="TOML file with any of the settings below"
    )
    reports_parser.add_argument(
        "--catalog", help="table, .xlsx file or <folder>/*.xlsx"
    )
    reports_parser.add_argument("--template", help="table or .json file")
    reports_parser.add_argument(
        "--statuses", nargs="*", help="tables, .xlsx files or <folder>/*.xlsx"
    )
    reports_parser.add_argument("--output", help="folder for the results")
    reports_parser.add_argument(
        "--inspect-product", help="id of the product to draw on its own"
    )
    reports_parser.add_argument(
        "--inspect-source", help="name of a source to draw on its own"
    )
    reports_parser.add_argument(
        "--workbooks", action="store_true", help="also write the report as .xlsx"
    )
    reports_parser.add_argument("--strict", action="store_true", help=strict_help)
    reports_parser.set_defaults(run=_run_reports)

    query_parser = subparsers.add_parser(
        "query", help="run one named query on a folder of tables"
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    query_parser.add_argument(
        "--output", help="folder for the results; without it, some rows are shown"
    )
    query_parser.add_argument("--strict", action="store_true", help=strict_help)
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        run=_list_queries
    )
    return parser


def _run_reports(arguments: argparse.Namespace) -> None:
    settings = _resolve_report_settings(arguments)
    output = Output(build_session(), settings.output, settings.strict)
    input_paths = InputPaths(settings.catalog, settings.template, settings.statuses)
    progress = read_progress(input_paths, output)
    sizes_df = reports.run_reports(progress, output, settings.inspect_product)
    if settings.inspect_source is not None:
        reports.write_source_view(progress, settings.inspect_source, output)
    if settings.workbooks:
        reports.write_report_workbooks(output.read("task_report"), output)
    sizes_df.show(truncate=False)


def _resolve_report_settings(arguments: argparse.Namespace) -> argparse.Namespace:
    """Merge and validate settings. CLI arguments override the config file, then the defaults."""
    try:
        file_config = (
            tomllib.loads(arguments.config.read_text("utf-8"))
            if "config" in arguments
            else {}
        )
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise InputError(f"cannot read {arguments.config}: {error}") from error
    if unknown := file_config.keys() - {*_REQUIRED_SETTINGS, *_OPTIONAL_SETTINGS}:
        raise InputError(f"unknown setting(s) {', '.join(sorted(unknown))}")
    settings = _OPTIONAL_SETTINGS | file_config | vars(arguments)
    if missing := [name for name in _REQUIRED_SETTINGS if name not in settings]:
        raise InputError(f"missing setting(s) {', '.join(missing)}")
    if not isinstance(settings["statuses"], list):
        raise InputError("statuses must be a list of paths")
    return argparse.Namespace(**settings)


def _run_query(arguments: argparse.Namespace) -> None:
    settings = {
        OUTPUT_SETTING: arguments.output or "",
        STRICT_SETTING: str(arguments.strict),
    }
    spark = build_session(settings=settings)
    result_df = all_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        Workspace(spark, arguments.data).output(arguments.name).write(
            "result", result_df
        )
    else:
        result_df.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:26}{query.__doc__}")
