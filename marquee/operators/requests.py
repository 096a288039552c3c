"""Filtering service requests, resolving their users and validating their parameters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import finite_or_null
from marquee.operators.joins import lookup_join

# Requests are applied in this order, regardless of arrival order.
REQUEST_ORDER = ("ts_ms", "request_id")


def filter_by_route(requests: DataFrame, *routes: str) -> DataFrame:
    """Return the requests for the given routes."""
    return requests.where(F.col("route").isin(*routes))


def join_profiles(
    requests: DataFrame,
    profiles: DataFrame,
    *columns: str,
    on: str = "username",
    how: str = "inner",
) -> DataFrame:
    """Add the profile's username, uid and ``columns``, joining on exact username or on uid."""
    return lookup_join(requests, profiles.select("username", "uid", *columns), on, how)


def get_list_requests(
    requests: DataFrame, profiles: DataFrame, route: str
) -> DataFrame:
    """Return known users' list requests for at least one movie, with their genre preferences."""
    non_empty = filter_by_route(requests, route).where("num > 0")
    list_requests = non_empty.select("request_id", "username", "mid", "num")
    return join_profiles(list_requests, profiles, "pref_genres")


def max_requested_length(requests: DataFrame) -> int:
    """Return the largest requested list length, and at least 1."""
    return max(requests.agg(F.max("num")).first()[0] or 1, 1)


def rejection_reason() -> Column:
    """Return the rejection reason for a write request with a resolved ``uid``, or null if valid."""
    route = F.col("route")
    return (
        F.when((route != "remove_movie") & F.isnull("uid"), "unknown_user")
        .when(~route.isin("pref", "remove_user") & F.isnull("mid"), "missing_movie")
        .when((route == "rate") & F.isnull(finite_or_null("score")), "bad_score")
        .when(
            route.isin("newtag", "remove_tag", "pref") & F.isnull("text"),
            "missing_text",
        )
    )


def validate_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each write request's ``uid`` and, if it is invalid, the rejection ``reason``."""
    return join_profiles(requests, profiles, how="left").withColumn(
        "reason", rejection_reason()
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.where("reason is null").drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation."""
    return validated.where("reason is not null")


def get_latest_removals(requests: DataFrame, route: str, keys: list[str]) -> DataFrame:
    """Return the order key of the latest removal per key on this route, as ``removed_at``."""
    latest = F.max(F.struct(*REQUEST_ORDER))
    return (
        filter_by_route(requests, route).groupBy(keys).agg(latest.alias("removed_at"))
    )


def filter_after_removals(
    requests: DataFrame, removals: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the requests made after their key's removal, if any; see ``get_latest_removals``."""
    is_after_removal = F.isnull("removed_at") | (
        F.struct(*REQUEST_ORDER) > F.col("removed_at")
    )
    return (
        lookup_join(requests, removals, keys, "left")
        .where(is_after_removal)
        .drop("removed_at")
    )
