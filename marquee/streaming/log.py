"""Streaming jobs that extract rating events from the web server log."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.feeds import PAYLOAD_SCHEMA, Feed
from marquee.sources.records import (
    filter_valid_lines,
    parse_log,
    extract_rating_payloads,
    filter_rejected_lines,
)
from marquee.sources.warehouse import Inputs, Warehouse
from marquee.streaming.batches import MicroBatch, run_batches, run_query

PAYLOAD_FOLDER = "rating_payloads"


def log_filter_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Write the payload of every rating log line to a directory for downstream streams.

    Any job that reads rating events can consume that directory as a feed with format 'payloads'.
    """
    warehouse = Warehouse(spark, inputs, output)
    payloads = extract_rating_payloads(feed.read(warehouse, "app_log"))
    payload_dir = warehouse.output / PAYLOAD_FOLDER

    def write_payloads(batch: MicroBatch) -> None:
        staging_dir = payload_dir / f"_draft-{uuid4().hex}"
        batch_dir = payload_dir / f"batch-{batch.position.offset}"
        if not batch_dir.exists():
            batch.rows.write.parquet(staging_dir.path)
            staging_dir.rename_to(batch_dir)

    if feed.format == "text":
        # Text lines are assigned sequence numbers per batch, which Spark's file sink cannot do.
        payload_dir.create()
        run_batches(payloads, write_payloads, warehouse, "log_filter", feed)
    else:
        writer = payloads.writeStream.format("parquet").option("path", payload_dir.path)
        run_query(writer, warehouse, "log_filter", feed)
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(
        payload_dir.path, recursiveFileLookup=True
    )


def rating_event_stream(
    spark: SparkSession, inputs: Inputs, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Parse the log into a table of typed rating events, quarantining malformed payloads."""
    warehouse = Warehouse(spark, inputs, output)
    events = warehouse.table("parsed_events")
    quarantine = warehouse.table("rejected_payloads")

    def write_events(batch: MicroBatch) -> None:
        events.append(filter_valid_lines(batch.rows), batch.position)
        quarantine.append(filter_rejected_lines(batch.rows), batch.position)

    run_batches(
        parse_log(feed.read(warehouse, "app_log")),
        write_events,
        warehouse,
        "events",
        feed,
    )
    valid = events.read().selectExpr(
        "seq", "'ok' as status", "uid", "mid", "score", "ts"
    )
    rejected = quarantine.read().selectExpr("seq", "reason as status")
    return valid.unionByName(rejected, allowMissingColumns=True)
