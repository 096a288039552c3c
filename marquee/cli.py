"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from threading import Thread

from pyspark.sql import SparkSession

from marquee.plans import (
    backtest,
    collaborative,
    content,
    history,
    loading,
    lookups,
    maintenance,
    pages,
    refresh,
    search,
    statistics,
    storage,
    writes,
)
from marquee.session import build_session
from marquee.sources.feeds import Feed
from marquee.streaming import log, queues, ratings, recommender, requests

DEFAULT_INTERVAL_SECONDS = 2.0

_JOB_MODULES = (
    loading,
    storage,
    statistics,
    lookups,
    collaborative,
    content,
    search,
    maintenance,
    writes,
    history,
    backtest,
    pages,
    refresh,
    log,
    recommender,
    queues,
    ratings,
    requests,
)

_OPTIONS = {
    "delivery": ("--delivery", "folder with the text files movies, ratings and tags"),
    "run_id": (
        "--run-id",
        "name of this run; a restart under it skips the finished stages",
    ),
    "time_zone": ("--time-zone", "zone in which months begin (default: UTC)"),
}


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions whose first parameters are ``spark, inputs``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "inputs"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marquee", description="Run a movie recommendation job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, list(inspect.signature(job).parameters))
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job. Report jobs publish no table, so save their result by job name."""
    job = discover_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        k: v for k, v in vars(options).items() if k in parameters and v is not None
    }
    if "feed" in parameters:
        job_kwargs["feed"] = feed_from_options(options)
    result_df = job(spark, **job_kwargs)
    if "output" not in parameters and options.output:
        path = f"{options.output}/{options.job}.parquet"
        result_df.write.mode("overwrite").parquet(path)
        result_df = spark.read.parquet(path)
    if options.show:
        result_df.show(options.show)


def feed_from_options(options: argparse.Namespace) -> Feed:
    interval = None if options.once else options.interval
    return Feed(options.format, options.path, dict(options.option), interval)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("marquee").setLevel(logging.INFO)
    spark = build_session(f"marquee {options.job}", options.master, dict(options.conf))
    if "once" in options:
        _register_signal_handlers(spark)
    try:
        run(spark, options)
    finally:
        spark.stop()


def _register_signal_handlers(spark: SparkSession) -> None:
    """Stop streams gracefully on SIGINT or SIGTERM, from outside the blocked main thread."""

    def shutdown() -> None:
        for query_or_session in spark.streams.active or [spark]:
            query_or_session.stop()

    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: Thread(target=shutdown).start())


def _add_options(parser: argparse.ArgumentParser, parameters: Sequence[str]) -> None:
    add = parser.add_argument
    kv_args = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    add(
        "--input",
        dest="inputs",
        nargs="+",
        required=True,
        help="table locations, in search order",
    )
    add("--output", required="output" in parameters, help="where to publish")
    add(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="result rows to print (default: 20)",
    )
    add("--master", help="Spark master; leave it out under spark-submit")
    add("--conf", help="a Spark setting", **kv_args)
    for parameter, (flag, help_text) in _OPTIONS.items():
        if parameter in parameters:
            add(flag, dest=parameter, help=help_text)
    if "feed" in parameters:
        add("--once", action="store_true", help="work off what has arrived, then stop")
        add(
            "--interval",
            type=float,
            default=DEFAULT_INTERVAL_SECONDS,
            help="seconds per batch",
        )
        add(
            "--format",
            default="parquet",
            help="parquet, orc, json, text, kafka or payloads",
        )
        add("--path", help="the feed's files, if they are not in the input location")
        add("--option", help="an option of the stream reader", **kv_args)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
