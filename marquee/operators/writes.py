"""Apply accepted write and delete requests to stored tables in timestamp order.

A delete supersedes all earlier changes to its key, so only the latest delete and subsequent
writes affect the result.
"""

from pyspark.sql import DataFrame

from marquee.operators.accounts import merge_preferences, build_new_profiles
from marquee.operators.joins import anti_join
from marquee.operators.ratings import RATING_KEY, upsert_ratings, replay_rating_changes
from marquee.operators.requests import (
    get_latest_removals,
    filter_by_route,
    filter_after_removals,
)
from marquee.operators.tags import requests_to_tags


def profiles_after(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply 'register', 'pref' and 'remove_user' requests. Re-registering creates a new profile."""
    removals = get_latest_removals(requests, "remove_user", ["username"])
    effective_requests = filter_after_removals(requests, removals, ["username"])
    new_profiles = build_new_profiles(
        filter_by_route(effective_requests, "register").selectExpr(
            "*", "'accepted' as outcome"
        )
    )
    current_profiles = anti_join(profiles, removals, "username").unionByName(
        new_profiles
    )
    return merge_preferences(
        current_profiles, filter_by_route(effective_requests, "pref")
    )


def ratings_after(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply 'rate' and 'remove_rating' requests."""
    return upsert_ratings(ratings, replay_rating_changes(requests)).drop("status")


def tags_after(tags: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply 'newtag' and 'remove_tag' requests. A tag re-added after its removal is kept."""
    removals = get_latest_removals(requests, "remove_tag", [*RATING_KEY, "text"])
    inserts = filter_after_removals(
        filter_by_route(requests, "newtag"), removals, [*RATING_KEY, "text"]
    )
    remaining_tags = anti_join(
        tags, removals.withColumnRenamed("text", "tag"), [*RATING_KEY, "tag"]
    )
    return remaining_tags.unionByName(requests_to_tags(inserts))


def movies_after(movies: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply 'remove_movie' requests."""
    return anti_join(movies, filter_by_route(requests, "remove_movie"), "mid")
