"""Streaming jobs that update the tag index and user profiles from service requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import name_hash, tokenize_words
from marquee.operators.accounts import replay_accounts
from marquee.operators.joins import build_key_filter, lookup_join, union_all, anti_join
from marquee.operators.requests import (
    REQUEST_ORDER,
    filter_accepted,
    filter_by_route,
    filter_rejected,
    validate_requests,
)
from marquee.operators.tags import requests_to_tags
from marquee.operators.text_index import field_lengths
from marquee.operators.tfidf import count_terms
from marquee.plans import search
from marquee.plans.tag_field import TagField, TaggedDocuments, movies_per_term
from marquee.runtime import run_concurrently, materialize
from marquee.sources.feeds import Feed
from marquee.sources.tables import Table
from marquee.sources.warehouse import Inputs, Warehouse
from marquee.streaming.batches import MicroBatch, run_batches


def tag_index_stream(
    spark: SparkSession, inputs: Inputs, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Incrementally update the tag field of the search index from the tag submission stream.

    Each new tag increments the counts of its own terms and is searchable as of the next
    micro-batch. Requests already indexed by the batch refresh of the search documents are skipped.
    """
    warehouse = Warehouse(spark, inputs, output)
    field = TagField(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        _index_tags(
            warehouse, field, batch, filter_accepted(_validate_batch(warehouse, batch))
        )

    submissions = filter_by_route(feed.read(warehouse, "service_requests"), "newtag")
    run_batches(submissions, process_batch, warehouse, "tag_index", feed)
    postings_with_lengths = lookup_join(
        field.postings.read(), field.lengths.read(), "mid"
    )
    return lookup_join(postings_with_lengths, field.terms.read(), "term")


def tags_to_search_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Store and index the tag submission stream, then run the more-like-this queries.

    Each micro-batch quarantines rejected requests, appends accepted ones to the tag table, and
    updates the search documents and postings of the tagged movies that are in the catalogue. This
    includes the work of ``tag_index_stream``, so run only one of the two per output location.
    """
    warehouse = Warehouse(spark, inputs, output)
    # Both steps shuffle the whole catalogue, so run them sequentially to limit peak disk usage.
    documents = TaggedDocuments(warehouse)
    search.ensure_index(warehouse)
    init_tasks = [
        partial(
            warehouse.started_from, "movie_tags", warehouse.starting_rows("movie_tags")
        ),
        partial(TagField, warehouse),
    ]
    tags_table, field = run_concurrently(spark, init_tasks)
    quarantine_table = warehouse.table("refused_tags")

    def process_batch(batch: MicroBatch) -> None:
        position = batch.position
        validated = materialize(_validate_batch(warehouse, batch))
        tags = filter_accepted(validated)
        writes = [
            partial(_index_tags, warehouse, field, batch, tags),
            lambda: documents.table.replace(
                documents.extended(tags, batch.touched("mid"), position), position
            ),
            partial(
                tags_table.append,
                requests_to_tags(_filter_unmerged_tags(tags_table, tags)),
                position,
            ),
            partial(quarantine_table.replace, filter_rejected(validated), position),
        ]
        run_concurrently(spark, writes)

    submissions = filter_by_route(feed.read(warehouse, "service_requests"), "newtag")
    run_batches(submissions, process_batch, warehouse, "tags_to_search", feed)
    return search.more_like_this(spark, warehouse.locations)


def account_changes_stream(
    spark: SparkSession, inputs: Inputs, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Incrementally update user profiles from a single stream of sign-ups and genre preferences.

    A late-arriving sign-up can claim a uid already assigned to a later sign-up, and can make
    previously ignored preferences take effect. Only usernames with the same hash affect each
    other, so the request history is keyed by that hash. In-order requests are applied to the
    current profiles; the full history is replayed only for hashes with a late request.
    """
    warehouse = Warehouse(spark, inputs, output)
    initial_profiles = warehouse.starting_rows("user_profiles")
    profiles_table = warehouse.started_from("user_profiles", initial_profiles)
    history_table = warehouse.table("account_requests")
    watermarks_table = warehouse.table("account_clocks")
    order_key = F.struct(*REQUEST_ORDER)

    def apply_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
        affected_profiles = (
            build_key_filter(requests.select(key))(profiles)
            for key in ("uid", "username")
        )
        return replay_accounts(
            materialize(union_all(affected_profiles).distinct()), requests
        )

    def process_batch(batch: MicroBatch) -> None:
        position, requests = batch.position, batch.rows
        watermarks = watermarks_table.read(position, batch.touched("uid")).select(
            "uid", order_key.alias("latest")
        )
        late_requests = lookup_join(requests, watermarks, "uid").where(
            order_key < F.col("latest")
        )
        late_uids = materialize(late_requests.select("uid").distinct())
        updates = apply_requests(
            anti_join(requests, late_uids, "uid"), profiles_table.read(position)
        )
        processed = requests
        if not late_uids.isEmpty():
            late_filter = build_key_filter(late_uids)
            history = materialize(
                history_table.read(position, late_filter).unionByName(
                    late_filter(requests)
                )
            )
            updates = updates.union(apply_requests(history, initial_profiles))
            processed = processed.unionByName(history)
        order_keys = watermarks.union(requests.select("uid", order_key))
        new_watermarks = order_keys.groupBy("uid").agg(F.max("latest").alias("latest"))
        writes = [
            partial(
                profiles_table.replace,
                updates,
                position,
                processed.select("username").distinct(),
            ),
            partial(history_table.append, requests, position),
            partial(
                watermarks_table.replace,
                new_watermarks.select("uid", "latest.*"),
                position,
            ),
        ]
        run_concurrently(spark, writes)

    account_requests = filter_by_route(
        feed.read(warehouse, "service_requests"), "register", "pref"
    )
    keyed_requests = account_requests.where("username is not null").withColumn(
        "uid", name_hash("username")
    )
    run_batches(keyed_requests, process_batch, warehouse, "account_changes", feed)
    return profiles_table.read()


def _validate_batch(warehouse: Warehouse, batch: MicroBatch) -> DataFrame:
    return validate_requests(
        batch.rows, batch.touched("username")(warehouse.read("user_profiles"))
    )


def _filter_unmerged_tags(table: Table, tags: DataFrame) -> DataFrame:
    """Return the 'newtag' requests that no batch job has merged into the table yet."""
    merged_offset = table.offset("newtag")
    return (
        tags
        if merged_offset is None
        else tags.where(F.col("request_id") > merged_offset)
    )


def _index_tags(
    warehouse: Warehouse, field: TagField, batch: MicroBatch, tags: DataFrame
) -> None:
    """Add a micro-batch's accepted tags to the term counts, skipping movies not in the catalogue."""
    catalogue_mids = batch.touched("mid")(warehouse.read("movies").select("mid"))
    posting_keys = ["mid", "term"]
    tags_to_index = lookup_join(
        _filter_unmerged_tags(field.postings, tags), catalogue_mids, "mid"
    )
    delta_counts = materialize(count_terms(tags_to_index, tokenize_words("text")))
    total_counts = batch.add_counts(field.postings, delta_counts, posting_keys)
    new_postings = total_counts.join(delta_counts, [*posting_keys, "tf"], "left_semi")
    updates = [
        partial(batch.add_counts, field.terms, movies_per_term(new_postings), ["term"]),
        partial(batch.add_counts, field.lengths, field_lengths(delta_counts), ["mid"]),
    ]
    run_concurrently(warehouse.spark, updates)
    field.remeasure()
