"""Apply all service writes and deletes in one job, with each request seeing earlier changes.

Each run validates the requests and appends the results to a ledger. A late-arriving sign-up or
delete can invalidate results from earlier runs; those are retracted by appending them again with a
negative sign. Each table then rebuilds the keys affected by its unapplied ledger runs, starting
from their baseline rows. A run can therefore stop at any point, and the next may add new requests.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import build_key_filter, union_all, semi_join, anti_join
from marquee.operators.lifetimes import (
    ACCOUNT_ROUTES,
    validate_writes_by_lifetime,
    build_account_lifetimes,
)
from marquee.operators.ranking import cluster_by_keys
from marquee.operators.ratings import RATING_KEY
from marquee.operators.requests import filter_accepted, filter_by_route, filter_rejected
from marquee.operators.writes import (
    movies_after,
    profiles_after,
    ratings_after,
    tags_after,
)
from marquee.runtime import run_concurrently, materialize, materialize_all
from marquee.schemas import TABLES
from marquee.sources.layouts import StoredRatings
from marquee.sources.tables import WriterOffset
from marquee.sources.warehouse import Inputs, Warehouse

_WRITER = "service_writes"
_LEDGER = "write_ledger"


class _TargetTable(NamedTuple):
    """A target table with its merge key, request routes and the function that applies requests."""

    table: str
    key: list[str]
    routes: tuple[str, ...]
    rows_after: Callable[[DataFrame, DataFrame], DataFrame]


_PROFILES_TARGET = _TargetTable(
    "user_profiles", ["username"], (*ACCOUNT_ROUTES, "pref"), profiles_after
)
_TARGETS = (
    _TargetTable("ratings", RATING_KEY, ("rate", "remove_rating"), ratings_after),
    _TargetTable("movie_tags", RATING_KEY, ("newtag", "remove_tag"), tags_after),
    _TargetTable("movies", ["mid"], ("remove_movie",), movies_after),
    _PROFILES_TARGET,
)


def service_writes_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Apply writes and deletes in event-time order, and return the users, ratings, tags and movies.

    A username maps to a uid only while its profile exists; deleting the profile frees both for
    reuse. Deletes do not cascade. Rejected requests are quarantined in ``refused_writes``. The
    resulting tables do not depend on how requests are split across runs.
    """
    warehouse = Warehouse(spark, inputs, output)
    _validate_new_requests(warehouse)
    actions = [
        partial(_apply_pending_changes, warehouse, target) for target in _TARGETS
    ]
    run_concurrently(
        spark, [*actions, partial(_quarantine_rejected_requests, warehouse)]
    )
    dfs = (
        warehouse.read(name).withColumn("table_name", F.lit(name))
        for name, *_ in _TARGETS
    )
    label = F.coalesce("name", "username", "tag").alias("label")
    return union_all(dfs).select(
        "table_name",
        *RATING_KEY,
        label,
        "score",
        "ts",
        "is_first",
        "created_ms",
        "pref_genres",
    )


def _validate_new_requests(warehouse: Warehouse) -> None:
    """Validate new requests and append the results, plus any corrections, as a new ledger run."""
    ledger = warehouse.table(_LEDGER)
    routes = [r for target in _TARGETS for r in target.routes]
    requests = filter_by_route(warehouse.read("service_requests"), *routes)
    entries = ledger.read()
    new_requests = materialize(anti_join(requests, entries, "request_id"))
    if ledger.exists() and new_requests.isEmpty():
        return
    prior_account_requests = _compute_net_changes(
        filter_by_route(entries, *ACCOUNT_ROUTES)
    ).select(new_requests.columns)
    account_requests = materialize(
        filter_by_route(new_requests, *ACCOUNT_ROUTES).union(prior_account_requests)
    )
    min_ts_ms = (
        filter_by_route(new_requests, *ACCOUNT_ROUTES).agg(F.min("ts_ms")).first()[0]
    )
    affected_entries = semi_join(
        entries.where(F.col("ts_ms") >= F.lit(min_ts_ms)), account_requests, "username"
    )
    to_revalidate = materialize(_compute_net_changes(affected_entries))
    lifetimes = build_account_lifetimes(
        _read_baseline_rows(warehouse, _PROFILES_TARGET), account_requests
    )
    validated = validate_writes_by_lifetime(
        new_requests.union(to_revalidate.select(new_requests.columns)), lifetimes
    )
    deltas = validated.withColumn("sign", F.lit(1)), to_revalidate.withColumn(
        "sign", F.lit(-1)
    )
    run_id = (ledger.offset(_WRITER) or 0) + 1
    ledger.append(
        _compute_net_changes(union_all(deltas)).withColumn("run", F.lit(run_id)),
        WriterOffset(_WRITER, run_id),
    )


def _apply_pending_changes(warehouse: Warehouse, target: _TargetTable) -> None:
    """Rebuild the rows for keys affected by ledger entries added since the table's last write."""
    table_name, key, routes, apply_requests = target
    if (pending := _get_pending_entries(warehouse, table_name)) is None:
        return
    entries, offset = pending
    changed_keys = materialize(
        filter_accepted(filter_by_route(entries, *routes)).select(key).distinct()
    )
    key_filter = build_key_filter(changed_keys)
    current_rows = warehouse.read(table_name)
    baseline_table = warehouse.table(f"original_{table_name}")
    snapshot = union_all(
        [changed_keys, key_filter(current_rows).withColumn("is_row", F.lit(True))]
    )
    baseline_table.append(
        anti_join(snapshot, baseline_table.read(only=key_filter), key)
    )
    replay_inputs = materialize_all(
        baseline_table.read(only=key_filter).where("is_row").drop("is_row"),
        _compute_net_changes(
            key_filter(
                filter_accepted(filter_by_route(warehouse.read(_LEDGER), *routes))
            )
        ),
    )
    rebuilt_rows = materialize(apply_requests(*replay_inputs))
    if table_name == "ratings":
        StoredRatings(warehouse).replace(rebuilt_rows, offset, changed_keys)
    elif TABLES[table_name].key:
        warehouse.started_from(table_name, current_rows).replace(
            rebuilt_rows, offset, changed_keys
        )
    else:
        merged_rows = anti_join(current_rows, changed_keys, key).unionByName(
            rebuilt_rows
        )
        warehouse.table(table_name).overwrite(
            cluster_by_keys(merged_rows, *key), offset
        )


def _quarantine_rejected_requests(warehouse: Warehouse) -> None:
    if (pending := _get_pending_entries(warehouse, "refused_writes")) is not None:
        entries, offset = pending
        changes = _compute_net_changes(filter_rejected(entries))
        rejections = changes.where("sign > 0")
        retractions = changes.where("sign < 0")
        warehouse.table("refused_writes").replace(rejections, offset, retractions)


def _get_pending_entries(
    warehouse: Warehouse, table: str
) -> tuple[DataFrame, WriterOffset] | None:
    """Return a table's unapplied ledger entries and the offset to commit, or None if up to date."""
    ledger = warehouse.table(_LEDGER)
    applied_run = warehouse.table(table).offset(_WRITER) or 0
    latest_run = ledger.offset(_WRITER)
    if applied_run >= latest_run:
        return None
    return ledger.read().where(F.col("run") > applied_run), WriterOffset(
        _WRITER, latest_run
    )


def _read_baseline_rows(warehouse: Warehouse, target: _TargetTable) -> DataFrame:
    """Reconstruct the full table without any of this job's changes."""
    baseline = warehouse.table(f"original_{target.table}").read()
    unchanged_rows = anti_join(warehouse.read(target.table), baseline, target.key)
    return unchanged_rows.unionByName(baseline.where("is_row").drop("is_row"))


def _compute_net_changes(entries: DataFrame) -> DataFrame:
    """Sum the signs of matching ledger entries and drop those that net to zero."""
    group_cols = entries.drop("run", "sign").columns
    return (
        entries.groupBy(group_cols).agg(F.sum("sign").alias("sign")).where("sign != 0")
    )
