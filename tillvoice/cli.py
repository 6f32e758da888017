"""Command-line interface: one subcommand per query, with the query's parameters as options."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import SparkSession

from tillvoice.catalog import Query, all_queries
from tillvoice.session import build_session
from tillvoice.settings import Settings
from tillvoice.sources.raw import SCHEMAS, SourceError, Sources
from tillvoice.sources.tables import Table
from tillvoice.streaming.job import IngestionPolicy

_COMMON_PARAMETERS = ("spark", "source", "settings", "output_dir")
# argparse options for query-specific parameters, keyed by type annotation.
_OPTION_TYPES = {
    bool: {"action": "store_true"},
    str: {"metavar": "NAME"},
    int: {"type": int, "help": "default: %(default)s"},
    date: {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "default: %(default)s",
    },
    Sequence[date]: {"type": date.fromisoformat, "metavar": "DATE", "nargs": "+"},
    IngestionPolicy: {
        "type": lambda interval: IngestionPolicy(interval=interval),
        "metavar": "INTERVAL",
        "help": "such as '5 minutes', to keep polling; by default the job ends once caught up",
    },
}


def read_settings(path: str) -> Settings:
    """Load `Settings` from a TOML file of overrides."""
    try:
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        return Settings(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def read_table_name(text: str) -> tuple[str, str]:
    raw_table, _, catalog_table = text.partition("=")
    if raw_table not in SCHEMAS or not catalog_table:
        raise argparse.ArgumentTypeError(
            f"must be RAW=NAME, with RAW one of {', '.join(SCHEMAS)}"
        )
    return raw_table, catalog_table


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillvoice", description="Net promoter analytics."
    )
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, function in all_queries().items():
        docstring = inspect.getdoc(function)
        summary = docstring.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=docstring), function
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, function: Query) -> None:
    parameters = inspect.signature(function).parameters
    subparser.add_argument("--source-dir", help="the folder with the raw tables")
    subparser.add_argument(
        "--table",
        type=read_table_name,
        action="append",
        default=[],
        metavar="RAW=NAME",
        help="read a raw table from the catalog instead, such as order_lines=pos.lines",
    )
    if "output_dir" in parameters:
        subparser.add_argument(
            "--output-dir", required=True, help="where the job keeps its tables"
        )
    subparser.add_argument(
        "--save", metavar="TABLE", help="store the result instead of showing it"
    )
    subparser.add_argument(
        "--settings", type=read_settings, metavar="TOML", help="business rules"
    )
    subparser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="default: now, on the chain's clock",
    )
    for name, parameter in parameters.items():
        if name not in _COMMON_PARAMETERS:
            option_kwargs = _OPTION_TYPES[parameter.annotation]
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                **option_kwargs,
            )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected query and save or display the result."""
    options = dict(vars(args))
    query_name, save_path, run_time = (
        options.pop(key) for key in ("query", "save", "run_time")
    )
    settings = options.pop("settings") or Settings()
    if run_time:
        settings = replace(settings, run_time=run_time)
    sources = Sources(
        spark, options.pop("source_dir"), dict(options.pop("table")), strict=True
    )
    result_df = all_queries()[query_name](spark, sources, settings, **options)
    if save_path:
        Table(spark, save_path).replace(result_df)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillvoice").setLevel(logging.INFO)
    try:
        run(build_session(), args)
    except SourceError as error:
        raise SystemExit(f"tillvoice: {error}") from error
