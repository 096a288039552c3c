"""Validation of write requests while sign-ups and removals change which profiles exist.

A profile is valid from its sign-up, or from the start of the batch if it is already stored, until
the next removal of its username. Once these lifetimes are known, each request is validated
independently, so a busy account's requests are never processed sequentially in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import name_hash
from marquee.operators.joins import lookup_join, union_all, semi_join
from marquee.operators.ranking import with_running_extreme
from marquee.operators.requests import REQUEST_ORDER, filter_by_route, rejection_reason
from marquee.runtime import materialize, materialize_all

ACCOUNT_ROUTES = ("register", "remove_user")


def build_account_lifetimes(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Return (username, uid, opened, closed) for stored profiles and those created by requests.

    ``opened`` and ``closed`` are the order keys of the sign-up and the removal, or null if absent.
    """
    events = requests.where("username is not null").select(
        "route", "username", _request_order_key("moment")
    )
    removals = filter_by_route(events, "remove_user").select("username", "moment")
    first_removals = removals.groupBy("username").agg(F.min("moment").alias("closed"))
    existing = profiles.select("username", "uid").join(
        first_removals, "username", "left"
    )
    signups = filter_by_route(events, "register").select(
        "username", name_hash("username"), "moment"
    )
    available = signups.toDF("username", "uid", "moment")
    for key in ("username", "uid"):
        available = _filter_available_signups(available, existing, key)
    candidates = materialize(
        _with_next_event(available, removals, "username", "closed")
    )
    return union_all(
        [
            existing,
            _resolve_signup_chains(candidates).withColumnRenamed("moment", "opened"),
        ]
    )


def validate_writes_by_lifetime(requests: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Add the username's ``uid`` as of each request, and the rejection ``reason`` if any."""
    open_events = semi_join(lifetimes, requests, "username").selectExpr(
        "username", "opened as moment", "struct(opened, closed, uid) as life"
    )
    timeline = materialize(
        union_all([requests.select("*", _request_order_key("moment")), open_events])
    )
    signup_reason = F.expr("""case when username is null then 'invalid'
                when life.opened = moment then null
                when uid is not null then 'name_taken'
                else 'uid_taken' end""")
    reason = F.when(F.col("route") == "register", signup_reason).otherwise(
        rejection_reason()
    )
    return (
        with_running_extreme(timeline, "username", ["moment"], "life", F.max)
        .where("request_id is not null")
        .withColumn("uid", F.expr("if(life.closed < moment, null, life.uid)"))
        .select(*requests.columns, "uid", reason.alias("reason"))
    )


def _request_order_key(alias: str) -> Column:
    return F.struct(*REQUEST_ORDER).alias(alias)


def _filter_available_signups(
    signups: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the sign-ups whose ``key`` is not in use by a stored profile at sign-up time."""
    conflicts = semi_join(existing, signups, key).groupBy(key)
    taken_keys = conflicts.agg(
        F.expr("any(closed is null) as for_good"), F.max("closed").alias("until")
    )
    is_available = "for_good is null or (not for_good and until < moment)"
    return materialize(
        lookup_join(signups, taken_keys, key, "left")
        .where(is_available)
        .select(signups.columns)
    )


def _with_next_event(
    df: DataFrame, events: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the ``moment`` of the next event with the same key to each row, as ``output_col``."""
    markers = events.selectExpr(
        key, "moment", f"moment as {output_col}", "true as mark"
    )
    backfilled = with_running_extreme(
        union_all([df, markers]), key, [F.desc("moment")], output_col, F.min
    )
    return backfilled.where("mark is null").drop("mark")


def _resolve_signup_chains(candidates: DataFrame) -> DataFrame:
    """Keep each uid's first sign-up, then the first after that account's removal, and so on.

    The chains are traversed by pointer doubling, so even a long one takes few iterations.
    """
    closures = candidates.where("closed is not null").selectExpr(
        "uid", "moment as holder", "closed as moment"
    )
    successors = _with_next_event(closures, candidates, "uid", "heir").where(
        "heir is not null"
    )
    first_signups = candidates.groupBy("uid").agg(F.min("moment").alias("moment"))
    reached, pointers = materialize_all(
        first_signups.selectExpr("moment.request_id as holder"),
        successors.selectExpr("holder.request_id as holder", "heir.request_id as heir"),
    )
    while not pointers.isEmpty():
        doubled = lookup_join(pointers, pointers.toDF("heir", "further"), "heir")
        reached, pointers = materialize_all(
            reached.union(semi_join(pointers, reached, "holder").select("heir")),
            doubled.selectExpr("holder", "further as heir"),
        )
    with_ids = candidates.withColumn("holder", F.col("moment.request_id"))
    return semi_join(with_ids, reached, "holder").drop("holder")
