"""Streaming jobs that update the ratings table and its derived statistics from live ratings.

No watermark is set, so events are processed no matter how late they arrive. This requires one row
of state per (user, movie) pair.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import union_all
from marquee.operators.ratings import RATING_KEY, upsert_ratings, get_latest_events
from marquee.operators.statistics import filter_finite_scores
from marquee.plans.statistics import publish_charts
from marquee.runtime import run_concurrently, materialize
from marquee.sources.feeds import Feed
from marquee.sources.layouts import HashPartitionedCopy, StoredRatings
from marquee.sources.warehouse import Inputs, Warehouse
from marquee.streaming.batches import MicroBatch, run_batches
from marquee.streaming.figures import (
    MonthlyCountsUpdater,
    MovieStatsUpdater,
    compute_count_deltas,
)


def rating_upsert_stream(
    spark: SparkSession, inputs: Inputs, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Upsert live ratings into the ratings table, using each key's latest event by event time.

    A streaming aggregation tracks each (uid, mid) key, and a batch rewrites only the affected keys.
    """
    warehouse = Warehouse(spark, inputs, output)
    initial_ratings = warehouse.starting_rows("ratings")
    init_tasks = [
        partial(StoredRatings, warehouse),
        lambda: HashPartitionedCopy(initial_ratings, initial_ratings.count()),
    ]
    ratings, history = run_concurrently(spark, init_tasks)

    def upsert_batch(batch: MicroBatch) -> None:
        changes = batch.rows.selectExpr(
            *RATING_KEY, "score as new_score", "first_ts as new_ts", "false as removed"
        )
        matched_history = materialize(history.rows_of(batch.rows.select(RATING_KEY)))
        ratings.replace(upsert_ratings(matched_history, changes), batch.position)

    run_batches(
        get_latest_events(_events(warehouse, feed)),
        upsert_batch,
        warehouse,
        "rating_upsert",
        feed,
    )
    return ratings.read()


def movie_statistics_stream(
    spark: SparkSession, inputs: Inputs, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain each movie's live rater count and mean score; a re-rating replaces the old score.

    The mean is derived from rater counts per score, so retracting a score is exact and a popular
    movie's ratings never need to be rescanned.
    """
    warehouse = Warehouse(spark, inputs, output)
    scores = warehouse.table("live_scores")
    statistics = warehouse.table("live_statistics")
    score_counts = warehouse.table("live_score_counts")

    def update_statistics(batch: MicroBatch) -> None:
        position = batch.position
        before = materialize(scores.read(position, batch.touched(*RATING_KEY)))
        after = materialize(get_latest_events(before.unionByName(batch.rows)))
        deltas = compute_count_deltas(before, after, ["mid", "score"], "n_raters")
        partial_counts = [
            batch.add_counts(score_counts, deltas, ["mid"]),
            statistics.read(position, batch.touched("mid")).select("mid", "n_events"),
            batch.rows.selectExpr("mid", "1L as n_events"),
        ]
        updated_stats = (
            union_all(partial_counts)
            .groupBy("mid")
            .agg(
                F.sum("n_events").alias("n_events"),
                F.sum("n_raters").alias("n_raters"),
                F.expr("sum(score * n_raters) / sum(n_raters) as avg_score"),
            )
        )
        writes = [
            partial(statistics.replace, updated_stats, position),
            partial(scores.replace, after, position),
        ]
        run_concurrently(spark, writes)

    run_batches(
        _events(warehouse, feed), update_statistics, warehouse, "movie_statistics", feed
    )
    return statistics.read()


def monthly_counts_stream(
    spark: SparkSession, inputs: Inputs, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain the monthly rating counts used by the trending chart.

    A (uid, mid) pair with no historical rating is counted once, in the month of its earliest event.
    A late event can move it to an earlier month.
    """
    warehouse = Warehouse(spark, inputs, output)
    initial_ratings = warehouse.starting_rows("ratings")
    history = HashPartitionedCopy(
        initial_ratings.select(RATING_KEY), initial_ratings.count()
    )
    updater = MonthlyCountsUpdater(warehouse)

    def update_counts(batch: MicroBatch) -> None:
        key_filter = batch.touched(*RATING_KEY)
        updater.update(batch, key_filter, key_filter(history.near(batch.rows)))

    run_batches(
        _events(warehouse, feed), update_counts, warehouse, "monthly_counts", feed
    )
    return warehouse.read("monthly_counts")


def live_charts_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain the rating statistics and the trending, most-rated and genre charts.

    Each batch updates the statistics of the affected movies. Because a movie can also drop out of
    a chart, the charts are then recomputed from the stored statistics and published in one commit.
    """
    warehouse = Warehouse(spark, inputs, output)
    initial_ratings = warehouse.starting_rows("ratings")
    charts = warehouse.table("live_charts")
    init_tasks = [
        lambda: HashPartitionedCopy(
            initial_ratings.select(*RATING_KEY, "score"), initial_ratings.count()
        ),
        partial(MonthlyCountsUpdater, warehouse),
        partial(MovieStatsUpdater, warehouse),
    ]
    history, *updaters = run_concurrently(spark, init_tasks)
    if not charts.exists():
        publish_charts(warehouse)

    def update_charts(batch: MicroBatch) -> None:
        key_filter = batch.touched(*RATING_KEY)
        matched_history = materialize(key_filter(history.near(batch.rows)))
        run_concurrently(
            spark,
            [
                partial(updater.update, batch, key_filter, matched_history)
                for updater in updaters
            ],
        )
        publish_charts(warehouse)

    run_batches(_events(warehouse, feed), update_charts, warehouse, "live_charts", feed)
    return charts.read()


def _events(warehouse: Warehouse, feed: Feed) -> DataFrame:
    return filter_finite_scores(feed.read(warehouse, "rating_events"))
