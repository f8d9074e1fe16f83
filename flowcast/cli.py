"""Command-line interface: ``python -m flowcast <command> ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NoReturn

from flowcast.arguments import ForecastArgs, InvalidArgumentsError, TrainArgs
from flowcast.catalog import QUERIES
from flowcast.operators.training import STANDARD_CONFIG, TrainingConfig
from flowcast.plans.forecasting.job import forecast_from_databases, run_forecast
from flowcast.plans.training.job import run_training
from flowcast.plans.training.resumable import get_models_for_run, train_in_batches
from flowcast.session import build_session
from flowcast.sources import stores, tables
from flowcast.sources.current import (
    RAW,
    READING_SOURCES,
    read_current_models,
    read_current_readings,
)
from flowcast.sources.databases import LiveSystems

_IO_USAGE = "(--data DIR [--readings SOURCE] | --databases FILE) --out DIR"
_TRAIN_USAGE = f"%(prog)s <model> <startDate> <granule> {_IO_USAGE} [--units N N] [--epochs N] [--run-name NAME]"
_FORECAST_USAGE = (
    f"%(prog)s <model> <num> <endDate> <granule> {_IO_USAGE} [--feed-latest]"
)
_DATA_HELP = "folder with the input tables"
_READINGS_HELP = "the raw table of --data, or the day archive or the merged readings that ingestion keeps in --out"
_OUT_HELP = "folder for the stored tables: models, forecasts, reports and so on"


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        """Print the usage and exit with status 1, which schedulers interpret as invalid arguments."""
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _load_live_systems(path: str) -> LiveSystems:
    try:
        return LiveSystems.from_settings(
            **json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot use {path}: {error}") from error


def _run_train(options: argparse.Namespace) -> None:
    args = TrainArgs.parse(options.arguments)
    spark = build_session()
    if options.databases:
        readings = options.databases.readings(spark)
    else:
        readings = read_current_readings(
            spark, options.data, options.out, options.readings
        )
    config = TrainingConfig(tuple(options.units), options.epochs)
    if options.run_name:
        store = stores.model_store(spark, options.out)
        train_in_batches(readings, args, store, options.run_name, config)
        training_results = get_models_for_run(store, args, options.run_name)
    else:
        training_results = run_training(readings, args, options.out, config)
    training_results.groupBy("status").count().show()


def _run_forecast(options: argparse.Namespace) -> None:
    args = ForecastArgs.parse(options.arguments)
    args = args._replace(feed_latest=options.feed_latest)
    spark = build_session()
    if options.databases:
        models = stores.model_store(spark, options.out).read_target(args.target)
        published = forecast_from_databases(
            options.databases, models, args, options.out
        )
    else:
        readings = read_current_readings(
            spark, options.data, options.out, options.readings
        )
        models = read_current_models(spark, options.data, options.out)
        stations = tables.read_stations(spark, options.data)
        published = run_forecast(readings, models, stations, args, options.out)
    print(f"{published.count()} rows written to {args.target.name}")


def _run_query(options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    if options.out and not accepts_out_dir:
        options.parser.error(
            f"{options.name} keeps no tables of its own; use --result to save what it returns"
        )
    result = query(
        build_session(),
        options.data,
        **({"out_dir": options.out} if accepts_out_dir else {}),
    )
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=60)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_compact(options: argparse.Namespace) -> None:
    spark = build_session()
    stores.compact_all(spark, options.out)
    for folder in stores.list_superseded_folders(spark, options.out):
        print(folder)


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "arguments",
        nargs="*",
        help="model: stationIn or stationOut; dates: yyyyMMdd; granule: ten, fifteen, thirty or sixty",
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", metavar="DIR", help=_DATA_HELP)
    source_group.add_argument(
        "--databases",
        metavar="FILE",
        type=_load_live_systems,
        help="JSON file with connection settings",
    )
    parser.add_argument(
        "--readings", choices=READING_SOURCES, default=RAW, help=_READINGS_HELP
    )
    parser.add_argument("--out", required=True, metavar="DIR", help=_OUT_HELP)


def _build_parser() -> _Parser:
    parser = _Parser(
        prog="flowcast", description="Passenger-flow forecasting for rail stations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, summary: str, usage: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, usage=usage
        )
        subparser.set_defaults(action=action, parser=subparser)
        return subparser

    train = add_command(
        "train", _run_train, "train and save one network per station", _TRAIN_USAGE
    )
    _add_job_arguments(train)
    train.add_argument(
        "--units",
        nargs=2,
        type=_parse_positive_int,
        default=STANDARD_CONFIG.units,
        metavar="N",
        help="layer sizes",
    )
    train.add_argument(
        "--epochs",
        type=_parse_positive_int,
        default=STANDARD_CONFIG.epochs,
        metavar="N",
        help="passes over each series",
    )
    train.add_argument(
        "--run-name",
        metavar="NAME",
        help="save in waves; a rerun under this name does only the rest",
    )

    forecast = add_command(
        "forecast",
        _run_forecast,
        "publish each open station's next buckets",
        _FORECAST_USAGE,
    )
    _add_job_arguments(forecast)
    forecast.add_argument(
        "--feed-latest",
        action="store_true",
        help="feed each network its latest total too",
    )

    run = add_command(
        "run", _run_query, "run any job or report with its default settings"
    )
    run.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    run.add_argument("--data", required=True, metavar="DIR", help=_DATA_HELP)
    run.add_argument("--out", metavar="DIR", help=_OUT_HELP)
    run.add_argument(
        "--result",
        metavar="DIR",
        help="new folder for the result as Parquet; else some rows are printed",
    )

    compact = add_command(
        "compact",
        _run_compact,
        "compact the stored tables and list the folders that are no longer needed",
    )
    compact.add_argument("--out", required=True, metavar="DIR", help=_OUT_HELP)

    add_command("list", _list_queries, "list the jobs and reports")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid arguments, exit with status 1 before starting Spark."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowcast").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except InvalidArgumentsError as error:
        options.parser.error(str(error))
