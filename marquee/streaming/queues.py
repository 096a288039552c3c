"""Maintain a per-user queue of the most recent live ratings."""

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.priority import QUEUE_LENGTH, newest_events
from marquee.operators.statistics import filter_finite_scores
from marquee.sources.feeds import Feed
from marquee.sources.warehouse import Inputs, Warehouse
from marquee.streaming.batches import MicroBatch, run_batches


def recent_ratings_stream(
    spark: SparkSession, inputs: Inputs, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain and publish each user's queue of the 40 most recent live ratings.

    The published queues are the only state. Each batch merges its events into the affected users'
    queues and truncates them, so late events are ordered correctly without a watermark.
    """
    warehouse = Warehouse(spark, inputs, output)
    queues = warehouse.table("rating_queues")

    def update_queues(batch: MicroBatch) -> None:
        queued_events = queues.read(batch.position, batch.touched("uid")).drop(
            "position"
        )
        recent_events = newest_events(
            queued_events.unionByName(batch.rows), QUEUE_LENGTH
        )
        queues.replace(
            recent_events.withColumnRenamed("rank", "position"), batch.position
        )

    events = filter_finite_scores(feed.read(warehouse, "rating_events"))
    run_batches(events, update_queues, warehouse, "queues", feed)
    return queues.read()
