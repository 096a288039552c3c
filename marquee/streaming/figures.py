"""Incrementally update the stored statistics over all ratings from a stream's micro-batches.

Each ``update`` takes a batch, a filter on its (uid, mid) keys, and the matching historical ratings.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import to_year_month
from marquee.functions.numbers import finite_or_null
from marquee.operators.joins import RowFilter, lookup_join, anti_join
from marquee.operators.ratings import RATING_KEY, get_latest_events
from marquee.operators.statistics import rollup_monthly_counts, compute_monthly_totals
from marquee.runtime import run_concurrently, materialize
from marquee.sources.layouts import range_partition_by_key
from marquee.sources.warehouse import Warehouse
from marquee.streaming.batches import MicroBatch


class MonthlyCountsUpdater:
    """Maintains ``monthly_counts``.

    A (uid, mid) pair with no historical rating is counted in the month of its earliest event.
    """

    def __init__(self, warehouse: Warehouse):
        initial_counts = rollup_monthly_counts(
            compute_monthly_totals(warehouse.starting_rows("ratings"))
        )
        self._counts = warehouse.started_from("monthly_counts", initial_counts)
        self._first_times = warehouse.table("live_first_times")

    def update(
        self, batch: MicroBatch, key_filter: RowFilter, history: DataFrame
    ) -> None:
        before = materialize(self._first_times.read(batch.position, key_filter))
        new_ratings = anti_join(batch.rows.select(before.columns), history, RATING_KEY)
        after = materialize(
            before.union(new_ratings).groupBy(RATING_KEY).agg(F.min("ts").alias("ts"))
        )
        self._first_times.replace(after, batch.position)
        group_cols = [to_year_month(F.col("ts")).alias("yearmonth"), "mid"]
        deltas = compute_count_deltas(before, after, group_cols, "n_ratings").where(
            "yearmonth is not null"
        )
        batch.add_counts(self._counts, deltas, ["mid", "yearmonth"])


class MovieStatsUpdater:
    """Maintains ``rating_counts`` and ``mean_scores``.

    All rows of a (uid, mid) pair take the score of its latest event. Both tables are derived from
    each movie's row count per score, so retracting a score is exact even if it was far out of
    range, and a popular movie's ratings never need to be rescanned.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._events = warehouse.table("counted_events")
        counts = _count_ratings_by_score(warehouse.starting_rows("ratings"))
        self._counts = warehouse.started_from(
            "score_counts", range_partition_by_key(counts, "score_counts")
        )
        stats = _aggregate_movie_stats(self._counts.read())
        self._published = [
            warehouse.started_from("rating_counts", stats),
            warehouse.started_from("mean_scores", stats.where("avg_score is not null")),
        ]

    def update(
        self, batch: MicroBatch, key_filter: RowFilter, history: DataFrame
    ) -> None:
        position = batch.position
        before = materialize(self._events.read(position, key_filter))
        after = materialize(get_latest_events(before.unionByName(batch.rows)))
        pair_deltas = compute_count_deltas(
            before, after, [*RATING_KEY, "score"], "step"
        )
        weighted_deltas = lookup_join(
            pair_deltas, history.groupBy(RATING_KEY).count(), RATING_KEY, "left"
        ).selectExpr("mid", "score", "step * coalesce(count, 1) as n_ratings")
        superseded_counts = _count_ratings_by_score(
            anti_join(history, before, RATING_KEY)
        )
        deltas = weighted_deltas.union(
            superseded_counts.selectExpr("mid", "score", "-n_ratings")
        )
        stats = materialize(
            _aggregate_movie_stats(batch.add_counts(self._counts, deltas, ["mid"]))
        )
        writes = [partial(table.replace, stats, position) for table in self._published]
        run_concurrently(
            self._spark, [*writes, partial(self._events.replace, after, position)]
        )


def compute_count_deltas(
    before: DataFrame, after: DataFrame, group_cols: list, count_col: str
) -> DataFrame:
    """Emit ``group_cols`` with a delta of -1 per row in ``before`` and +1 per row in ``after``."""
    return before.select(*group_cols, F.lit(-1).alias(count_col)).union(
        after.select(*group_cols, F.lit(1))
    )


def _count_ratings_by_score(ratings: DataFrame) -> DataFrame:
    grouped = ratings.groupBy("mid", finite_or_null("score").alias("score"))
    return grouped.agg(F.count("*").alias("n_ratings"))


def _aggregate_movie_stats(counts: DataFrame) -> DataFrame:
    mean_expr = (
        "sum(score * n_ratings) / sum(n_ratings) filter (where score is not null)"
    )
    return counts.groupBy("mid").agg(
        F.sum("n_ratings").alias("n_ratings"), F.expr(mean_expr).alias("avg_score")
    )
