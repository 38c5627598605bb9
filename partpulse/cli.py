"""Command-line interface for running a job, stream, report or model by name."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import SparkSession

from partpulse.operators.baselines import ShortHistoryError
from partpulse.registry import QUERIES, Query
from partpulse.session import build_session
from partpulse.settings import Settings
from partpulse.sources.exports import Export
from partpulse.sources.store import Store
from partpulse.sources.tables import MissingColumnError
from partpulse.streaming.runner import Pace

_UNUSED_PATHS_COMMAND = "unused-paths"

# Help text for query-specific timestamp options, keyed by parameter name.
_TIMESTAMP_OPTIONS = {
    "moment": "the time to travel back to",
    "since": "skip what arrived before this and is known to be merged",
    "first_run": "the first missed hour (default: 23 hours before the last)",
    "last_run": "the last missed hour (default: the run time's)",
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("partpulse").setLevel(logging.INFO)
    spark = build_session(options.master)
    if options.command == _UNUSED_PATHS_COMMAND:
        parent, _, name = options.folder.rstrip("/").rpartition("/")
        print(*Store(spark, parent or ".", name).unused_paths(), sep="\n")
        return 0
    try:
        _run_query(spark, QUERIES[options.command], vars(options))
    except (FileNotFoundError, MissingColumnError, ShortHistoryError) as error:
        print(f"partpulse: {error}", file=sys.stderr)
        return 1
    return 0


def _run_query(spark: SparkSession, query: Query, options: dict[str, Any]) -> None:
    settings = Settings(**_get_provided_options(options, Settings))
    available_args = {
        **options,
        "settings": settings,
        "pace": Pace(**_get_provided_options(options, Pace)),
    }
    parameters = inspect.signature(query).parameters
    result = query(
        spark,
        **{name: available_args[name] for name in parameters if name in available_args},
    )
    if "output_dir" in parameters:
        print(f"{query.__name__} is up to date in {options['output_dir']}")
    elif options["output_dir"]:
        name = f"{query.__name__}/run_id={settings.calendar.run_id}"
        export = Export(spark, options["output_dir"], name)
        export.write({"result": lambda: result}, options["format"])
        print(f"{options['output_dir']}/{name}/result")
    if options["show"] or not options["output_dir"]:
        result.show()


def _get_provided_options(options: dict[str, Any], config_cls: type) -> dict[str, Any]:
    values = {field.name: options.get(field.name) for field in fields(config_cls)}
    provided = {name: value for name, value in values.items() if value is not None}
    return {
        name: tuple(value) if type(value) is list else value
        for name, value in provided.items()
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="partpulse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), query
        )
    unused_paths_parser = subparsers.add_parser(
        _UNUSED_PATHS_COMMAND, help="List replaced and unfinished output folders."
    )
    unused_paths_parser.add_argument("folder", help="a folder that has an _index")
    return parser


def _add_options(parser: argparse.ArgumentParser, query: Query) -> None:
    parameters = inspect.signature(query).parameters
    writes_output = "output_dir" in parameters
    parser.add_argument(
        "--input",
        dest="data_dir",
        required=True,
        help="a folder, or catalog:<database>",
    )
    parser.add_argument(
        "--output", dest="output_dir", required=writes_output, help="where to write"
    )
    parser.add_argument(
        "--run-time",
        type=_instant,
        default=datetime.now(UTC),
        help="ISO 8601 (default: now)",
    )
    parser.add_argument(
        "--show", action="store_true", help="also print the first result rows"
    )
    if not writes_output:
        parser.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
    for name, help_text in _TIMESTAMP_OPTIONS.items():
        if name in parameters:
            required = name == "moment"
            parser.add_argument(
                _format_flag(name), type=_instant, required=required, help=help_text
            )
    if "cutoffs" in parameters:
        help_text = "arrival times at which to split the merge into steps"
        parser.add_argument(
            "--cutoffs", type=_instant, nargs="+", default=(), help=help_text
        )
    if "run_times" in parameters:
        help_text = "several runs to make in turn (default: the one at the run time)"
        parser.add_argument(
            "--run-times", type=_instant, nargs="+", default=(), help=help_text
        )
    if "sql" in parameters:
        help_text = "a query over the views (default: who is in either alert)"
        parser.add_argument("--sql", default=parameters["sql"].default, help=help_text)
    if "reports" in parameters:
        report_names = parameters["reports"].default
        parser.add_argument(
            "--reports", nargs="+", choices=report_names, default=report_names
        )
    if "pace" in parameters:
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all new files"
        )
        parser.add_argument(
            "--interval", help="such as '5 minutes'; default: end when caught up"
        )
    if "settings" in parameters:
        _add_settings(parser)


def _add_settings(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("settings")
    for field in fields(Settings):
        if field.type in (str, int, float):
            group.add_argument(
                _format_flag(field.name),
                type=field.type,
                help=f"default: {field.default}",
            )
        elif field.type is bool:
            action = argparse.BooleanOptionalAction
            group.add_argument(
                _format_flag(field.name),
                action=action,
                help=f"default: {field.default}",
            )
    group.add_argument("--sales-through", type=date.fromisoformat, metavar="YYYY-MM-DD")
    group.add_argument(
        "--regions", nargs="+", help=f"default: {' '.join(Settings.regions)}"
    )
    group.add_argument("--custom-months", type=_month, nargs=2, metavar="YYYY-MM")


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()
