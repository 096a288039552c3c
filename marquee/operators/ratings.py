"""Lookups, upserts and deletes on the ratings table.

A batch of requests is first reduced to one *change* record per user and movie:

- ``new_score``: the pair's final score, or null if it ends up deleted;
- ``new_ts``: the timestamp to use if a row has to be inserted;
- ``removed``: whether the pair's existing rows are deleted at any point in the batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import to_epoch_seconds, millis_to_seconds
from marquee.functions.numbers import finite_or_null, to_stars
from marquee.operators.joins import lookup_join, semi_join, anti_join
from marquee.operators.requests import (
    REQUEST_ORDER,
    get_latest_removals,
    filter_by_route,
    filter_after_removals,
)

RATING_KEY = ["uid", "mid"]


def get_latest_scores(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest (uid, mid, score) per pair, breaking ties by highest score."""
    latest = F.max(F.struct(to_epoch_seconds("ts").alias("seconds"), "score"))
    return ratings.groupBy(RATING_KEY).agg(latest["score"].alias("score"))


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return each pair's latest event by time, then arrival; ``first_ts`` is its earliest time."""
    return (
        events.groupBy(RATING_KEY)
        .agg(
            F.expr("max(struct(ts, seq, score)) as event"),
            F.min("ts").alias("first_ts"),
        )
        .select("event.seq", *RATING_KEY, "event.score", "event.ts", "first_ts")
    )


def requests_to_ratings(submissions: DataFrame) -> DataFrame:
    """Convert accepted 'rate' requests to ratings with ``score`` in stars and ``ts`` in seconds."""
    return submissions.withColumns(
        {"score": to_stars("score"), "ts": millis_to_seconds("ts_ms")}
    )


def changes_from_submissions(submissions: DataFrame) -> DataFrame:
    """Reduce accepted 'rate' requests to one change per pair: latest score, earliest timestamp."""
    return (
        requests_to_ratings(submissions)
        .groupBy(RATING_KEY)
        .agg(
            F.max_by("score", F.struct(*REQUEST_ORDER)).alias("new_score"),
            F.min("ts").alias("new_ts"),
        )
        .withColumn("removed", F.lit(False))
    )


def replay_rating_changes(requests: DataFrame) -> DataFrame:
    """Replay accepted 'rate' and 'remove_rating' requests in order into one change per pair.

    A removal supersedes all earlier requests, so only the latest one and what follows it matter.
    """
    removals = get_latest_removals(requests, "remove_rating", RATING_KEY)
    submissions = filter_after_removals(
        filter_by_route(requests, "rate"), removals, RATING_KEY
    )
    return (
        changes_from_submissions(submissions)
        .join(removals, RATING_KEY, "full")
        .selectExpr(
            *RATING_KEY, "new_score", "new_ts", "removed_at is not null as removed"
        )
    )


def upsert_ratings(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes to the ratings, adding a ``status`` of 'kept', 'updated' or 'inserted'.

    Updated rows keep their timestamp, and duplicates are preserved. A full outer join would shuffle
    all ratings; these two one-sided joins avoid that shuffle when there are few changes.
    """
    existing = (
        lookup_join(ratings, changes, RATING_KEY, "left")
        .where("removed is not true")
        .selectExpr(
            *RATING_KEY,
            "coalesce(new_score, score) as score",
            "ts",
            "if(new_score is null, 'kept', 'updated') as status",
        )
    )
    updated_pairs = lookup_join(
        ratings, changes.where("not removed"), RATING_KEY, "left_semi"
    )
    inserted = anti_join(
        changes.where("new_score is not null"), updated_pairs, RATING_KEY
    )
    return existing.unionByName(
        inserted.selectExpr(
            *RATING_KEY, "new_score as score", "new_ts as ts", "'inserted' as status"
        )
    )


def compute_stats_before_after(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each movie's count and mean score before and after ``changes_from_submissions``."""
    # Pre-aggregate existing rows to one total per changed pair, plus one per movie for the rest.
    totals = (
        lookup_join(semi_join(ratings, changes, "mid"), changes, RATING_KEY, "left")
        .groupBy(F.expr("if(new_score is null, null, uid) as uid"), "mid")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(finite_or_null("score")).alias("n_scores"),
            F.sum(finite_or_null("score")).alias("score_sum"),
        )
    )
    return (
        totals.join(changes, RATING_KEY, "full")
        .withColumn("n_kept", F.expr("coalesce(n_rows, 1)"))
        .groupBy("mid")
        .agg(
            F.expr("coalesce(sum(n_rows), 0) as n_before"),
            F.expr("try_divide(sum(score_sum), sum(n_scores)) as avg_before"),
            F.expr("sum(n_kept) as n_after"),
            F.expr("""sum(coalesce(new_score * n_kept, score_sum))
                   / sum(if(new_score is null, n_scores, n_kept)) as avg_after"""),
        )
    )
