"""Command-line interface: one subcommand per job, plus commands that read downloaded files or stored bills."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.geo import Bounds
from millage.jobs import find_jobs
from millage.plans.billing.publishing import refresh_from_files
from millage.plans.ingest.downloads import load_csv_file
from millage.plans.maps.bill_store import fetch_box, fetch_keys
from millage.plans.maps.layer import DEFAULT_MAP, MapView
from millage.plans.search.serving import serve_stored_bills
from millage.session import build_session
from millage.sources.warehouse import Warehouse

# Argparse converters for scalar job parameters, keyed by type annotation.
_SCALAR_TYPES = {"int": int, "float": float, "str": str, "Decimal": Decimal}

# Commands whose input is not a directory of source tables.
_OTHER_COMMANDS = {
    "refresh": refresh_from_files,
    "load": load_csv_file,
    "serve": serve_stored_bills,
    "fetch_box": fetch_box,
    "fetch_keys": fetch_keys,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands and options from the job signatures."""
    parser = argparse.ArgumentParser(
        prog="millage", description="Property-tax analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (_OTHER_COMMANDS | find_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="the folder or file to read from")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job with the parsed command-line arguments."""
    kwargs = {
        parameter.name: _resolve_argument(spark, parameter.name, args)
        for parameter in _get_job_parameters(args.job)
    }
    return args.job(spark, args.folder, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result or show its first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("millage").setLevel(logging.INFO)
    result_df = run_job(build_session(), args)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    match parameter.name:
        case "config":
            parser.add_argument(
                "--run-time",
                type=_parse_timestamp,
                default=DEFAULT_RUN.run_time,
                help="ISO 8601, or 'now'",
            )
            parser.add_argument("--roll-year", default=DEFAULT_RUN.roll_year)
            parser.add_argument("--roll-period", default=DEFAULT_RUN.roll_period)
            parser.add_argument(
                "--tax-year",
                help="of the abatements; by default the year before the run",
            )
            parser.add_argument(
                "--abatement-period", default=DEFAULT_RUN.abatement_period
            )
            parser.add_argument(
                "--rate",
                type=_parse_class_rate,
                action="append",
                default=[],
                metavar="CLASS=RATE",
            )
            parser.add_argument(
                "--require-latitude",
                action="store_true",
                help="drop bills with half a location",
            )
            parser.add_argument(
                "--stored-bills",
                metavar="FOLDER",
                help="read the bills from this stored table",
            )
        case "warehouse":
            parser.add_argument(
                "--warehouse",
                metavar="FOLDER",
                help="by default a new one in the scratch space",
            )
            parser.add_argument(
                "--namespace", help="under which the tables appear in the catalog"
            )
        case "tables":
            parser.add_argument(
                "--table",
                type=_parse_table_name,
                action="append",
                default=[],
                metavar="DATASET=NAME",
            )
        case "view":
            parser.add_argument(
                "--bounds",
                type=float,
                nargs=4,
                metavar=("SOUTH", "NORTH", "WEST", "EAST"),
            )
            parser.add_argument("--zoom", type=float, default=DEFAULT_MAP.zoom)
            parser.add_argument(
                "--no-touchscreen", dest="touchscreen", action="store_false"
            )
            parser.add_argument(
                "--selected", default=DEFAULT_MAP.selected, metavar="KEY"
            )
        case name:
            flag = f"--{name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                default=parameter.default,
                required=required,
                **_get_argparse_kwargs(parameter.annotation),
            )


def _get_argparse_kwargs(annotation: str) -> dict[str, object]:
    if annotation == "bool":
        return {"action": "store_true"}
    if annotation == "Sequence[str]":
        return {"nargs": "*"}
    return {"type": _SCALAR_TYPES[annotation.removesuffix(" | None")]}


def _resolve_argument(
    spark: SparkSession, name: str, args: argparse.Namespace
) -> object:
    match name:
        case "config":
            return RunConfig(
                run_time=args.run_time,
                roll_year=args.roll_year,
                roll_period=args.roll_period,
                tax_year=args.tax_year,
                abatement_period=args.abatement_period,
                class_rates={**DEFAULT_RUN.class_rates, **dict(args.rate)},
                require_latitude=args.require_latitude,
                stored_bills=args.stored_bills,
            )
        case "warehouse":
            return Warehouse(spark, args.warehouse, args.namespace)
        case "tables":
            return dict(args.table)
        case "view":
            bounds = Bounds(*args.bounds) if args.bounds else DEFAULT_MAP.bounds
            return MapView(
                bounds,
                zoom=args.zoom,
                touchscreen=args.touchscreen,
                selected=args.selected,
            )
        case _:
            return getattr(args, name)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_class_rate(text: str) -> tuple[int, Decimal]:
    tax_class, rate = text.split("=")
    try:
        return int(tax_class), Decimal(rate)
    except InvalidOperation as error:
        raise argparse.ArgumentTypeError(f"{rate!r} is not a number") from error


def _parse_table_name(text: str) -> tuple[str, str]:
    dataset, name = text.split("=")
    return dataset, name
