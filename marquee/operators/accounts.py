"""User registration and genre preference updates."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import split_on_commas, name_hash
from marquee.operators.joins import lookup_join, semi_join, anti_join
from marquee.operators.requests import REQUEST_ORDER, filter_by_route
from marquee.runtime import materialize


def validate_signups(signups: DataFrame, profiles: DataFrame) -> DataFrame:
    """Assign each sign-up a ``uid`` and an ``outcome``, as if they were processed sequentially.

    Identical usernames hash to the same uid, and a rejected sign-up reserves neither. Among the
    sign-ups that conflict with no existing profile, only the earliest per uid is therefore
    accepted, so no iteration is needed.
    """
    hashed = signups.select(
        *REQUEST_ORDER, "username", name_hash("username").alias("uid")
    )
    existing_names = profiles.selectExpr("username", "true as name_stored")
    existing_uids = profiles.selectExpr("uid", "true as uid_stored").distinct()
    flagged = lookup_join(
        lookup_join(hashed, existing_names, "username", "left"),
        existing_uids,
        "uid",
        "left",
    )
    earliest_per_uid = (
        flagged.where(
            "username is not null and name_stored is null and uid_stored is null"
        )
        .groupBy("uid")
        .agg(F.min(F.struct(*REQUEST_ORDER, "username")).alias("winner"))
    )
    outcome_expr = """case when username is null then 'invalid'
                      when request_id = winner.request_id then 'accepted'
                      when name_stored or username = winner.username then 'name_taken'
                      else 'uid_taken' end as outcome"""
    return lookup_join(flagged, earliest_per_uid, "uid", "left").selectExpr(
        *hashed.columns, outcome_expr
    )


def build_new_profiles(validated_signups: DataFrame) -> DataFrame:
    """Build profiles for accepted sign-ups, with ``is_first`` set and no preferred genres."""
    return validated_signups.where("outcome = 'accepted'").selectExpr(
        "username",
        "uid",
        "true as is_first",
        "ts_ms as created_ms",
        "cast(array() as array<string>) as pref_genres",
    )


class SignupResults(NamedTuple):
    """Validated sign-ups, the profiles to upsert, and the usernames whose old profiles to delete."""

    judged: DataFrame
    changed: DataFrame
    revoked: DataFrame


def reconcile_signups(
    signups: DataFrame, previous_signups: DataFrame, profiles: DataFrame
) -> SignupResults:
    """Validate new sign-ups together with any ``previous_signups`` that share a uid with them.

    Profiles created by those previous sign-ups are re-evaluated. A username that retains its
    profile also retains the genre preferences recorded since it signed up.
    """
    incoming = signups.select(
        *REQUEST_ORDER, "username", name_hash("username").alias("uid")
    )
    conflicts = anti_join(
        semi_join(previous_signups, incoming, "uid"), incoming, "request_id"
    ).select(incoming.columns)
    conflict_keys = conflicts.withColumnRenamed("ts_ms", "created_ms")
    affected_profiles = materialize(
        semi_join(profiles, conflict_keys, ["username", "uid", "created_ms"])
    )
    unaffected_profiles = anti_join(profiles, affected_profiles, "username")
    validated = materialize(
        validate_signups(incoming.union(conflicts), unaffected_profiles)
    )
    previous_state = affected_profiles.selectExpr(
        "username", "is_first as was_first", "pref_genres as chosen"
    )
    upserts = (
        build_new_profiles(validated)
        .join(previous_state, "username", "left")
        .withColumn("is_first", F.coalesce("was_first", "is_first"))
        .withColumn("pref_genres", F.coalesce("chosen", "pref_genres"))
    )
    return SignupResults(
        validated,
        upserts.select(profiles.columns),
        affected_profiles.select("username"),
    )


def merge_preferences(profiles: DataFrame, pref_requests: DataFrame) -> DataFrame:
    """Append the genres from 'pref' requests to each profile in request order, keeping duplicates.

    Any request clears ``is_first``, even one with no genres. Other profiles are unchanged.
    """
    genres = split_on_commas("text")
    preference = F.when(
        F.size(genres) > 0, F.struct(*REQUEST_ORDER, genres.alias("genres"))
    )
    genres_by_user = pref_requests.groupBy("username").agg(
        F.flatten(F.sort_array(F.collect_list(preference))["genres"]).alias("chosen")
    )
    return profiles.join(genres_by_user, "username", "left").selectExpr(
        "username",
        "uid",
        "is_first and chosen is null as is_first",
        "created_ms",
        "coalesce(concat(pref_genres, chosen), chosen, pref_genres) as pref_genres",
    )


def replay_accounts(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply 'register' and 'pref' requests in order and return the profiles they reference.

    A 'pref' request that precedes the user's sign-up is ignored.
    """
    validated = validate_signups(filter_by_route(requests, "register"), profiles)
    order_key = F.struct(*REQUEST_ORDER)
    registrations = validated.where("outcome = 'accepted'").select(
        "username", order_key.alias("opened_at")
    )
    pref_requests = filter_by_route(requests, "pref").where("text is not null")
    valid_pref_requests = lookup_join(
        pref_requests, registrations, "username", "left"
    ).where(F.isnull("opened_at") | (order_key > F.col("opened_at")))
    referenced_profiles = semi_join(profiles, requests, "username").unionByName(
        build_new_profiles(validated)
    )
    return merge_preferences(referenced_profiles, valid_pref_requests)
