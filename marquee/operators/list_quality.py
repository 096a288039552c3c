"""Evaluation of ranked lists against the movies that their users later liked."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import lookup_join, union_all, semi_join, anti_join
from marquee.operators.priority import LIKE_ABOVE
from marquee.operators.ratings import RATING_KEY, get_latest_events
from marquee.operators.statistics import filter_finite_scores


def get_new_likes(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the (uid, mid) pairs not in ``ratings`` whose latest finite-score event is a like."""
    likes = (
        get_latest_events(filter_finite_scores(events))
        .where(f"score > {LIKE_ABOVE}")
        .select(RATING_KEY)
    )
    return anti_join(likes, semi_join(ratings, likes, RATING_KEY), RATING_KEY)


def count_likes_per_user(likes: DataFrame) -> DataFrame:
    """Return (uid, n_likes) for the users who can be evaluated: those with at least one like."""
    return likes.groupBy("uid").agg(F.count("*").alias("n_likes"))


def compute_ranking_metrics(
    recs: DataFrame, likes: DataFrame, users: DataFrame, k: int
) -> DataFrame:
    """Return one row of coverage, hits, and mean precision, recall and NDCG at ``k`` for ``users``.

    ``recs`` is (uid, mid, rank), or (mid, rank) for a global chart, which is not replicated per
    user. ``users`` is the output of ``count_likes_per_user``. A user without a list scores zero,
    and the means are null if there are no users. Every metric is a sum over hits, so no per-user
    grouping is needed.
    """
    top_k = recs.where(f"rank <= {k}")
    if "uid" in recs.columns:
        top_k = semi_join(top_k, users, "uid")
        join_keys = RATING_KEY
        coverage = top_k.selectExpr(
            "count(distinct uid) as n_served", "count(distinct mid) as listed"
        )
        n_served = "sum(n_served)"
    else:
        coverage = top_k.selectExpr("count(distinct mid) as listed")
        join_keys = ["mid"]
        n_served = "if(sum(listed) > 0, count(uid), 0)"
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    idcg = F.element_at(ideal_dcgs, F.expr(f"int(least(n_likes, {k}))"))
    hits = lookup_join(
        lookup_join(likes, top_k.select(*join_keys, "rank"), join_keys), users, "uid"
    ).select(
        F.expr("1 / n_likes as recall"),
        (F.expr("1 / log2(rank + 1)") / idcg).alias("gain"),
    )
    return union_all([users.select("uid"), coverage, hits]).selectExpr(
        "count(uid) as n_users",
        f"{n_served} as n_served",
        "if(count(uid) > 0, sum(listed), 0) as n_movies",
        "count(gain) as n_hits",
        f"try_divide(count(gain) / {k}, count(uid)) as mean_precision",
        "try_divide(coalesce(sum(recall), 0), count(uid)) as mean_recall",
        "try_divide(coalesce(sum(gain), 0), count(uid)) as mean_ndcg",
    )
