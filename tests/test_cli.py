"""Tests for the command-line interface."""

import pytest

from marquee import cli
from marquee.sources.warehouse import Warehouse


def parse_cli_args(*args: str):
    return cli.build_parser().parse_args(args)


def test_streaming_job_writes_to_output_directory(spark, odd_site, output):
    cli.run(
        spark,
        parse_cli_args(
            "rating_event_stream", "--input", odd_site, "--output", output, "--once"
        ),
    )
    assert Warehouse(spark, output).read("parsed_events").count() > 0
