"""Schema definitions for all input and derived tables.

``mid`` is a movie ID and ``uid`` is a user ID. Both may be negative and use the full 64-bit range.
"""

from typing import NamedTuple


class TableSpec(NamedTuple):
    """A table's DDL schema and, for incrementally updated tables, its merge key."""

    columns: str
    key: tuple[str, ...] = ()


MOVIE_FIELDS = (
    "name",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "language",
    "genres",
    "actors",
    "directors",
)

MOVIE_SCHEMA = "mid bigint, " + ", ".join(f"{field} string" for field in MOVIE_FIELDS)
RATING_SCHEMA = "uid bigint, mid bigint, score double, ts bigint"
TAG_SCHEMA = "uid bigint, mid bigint, tag string, ts bigint"
PROFILE_SCHEMA = "username string, uid bigint, is_first boolean, created_ms bigint, pref_genres array<string>"
REQUEST_SCHEMA = (
    "request_id bigint, ts_ms bigint, route string, username string, mid bigint, score double, "
    "num int, text string"
)
RECS_COLUMN = "recs array<struct<mid: bigint, score: double>>"
RANKED_EDGE_SCHEMA = "mid bigint, other_mid bigint, sim double, rank int"

_REQUEST_ORDER_COLUMNS = "request_id bigint, ts_ms bigint"
_RATING_JOURNAL = TableSpec(
    f"{RATING_SCHEMA}, {_REQUEST_ORDER_COLUMNS}, route string", key=("uid", "mid")
)
_REJECTED_LINES = TableSpec("origin string, line string, reason string")
_REJECTED_REQUESTS = TableSpec(f"{REQUEST_SCHEMA}, reason string", key=("request_id",))
_REJECTED_PAYLOADS = TableSpec("seq bigint, payload string, reason string")

# Source tables provided by the site.
INPUT_TABLES = {
    "movies": TableSpec(MOVIE_SCHEMA),
    "ratings": TableSpec(RATING_SCHEMA, key=("uid", "mid")),
    "movie_tags": TableSpec(TAG_SCHEMA),
    "user_profiles": TableSpec(PROFILE_SCHEMA, key=("username",)),
    "genre_labels": TableSpec("genre string"),
    "import_lines": TableSpec("line_id bigint, file_name string, line string"),
    "app_log": TableSpec("seq bigint, line string"),
    "rating_events": TableSpec(f"seq bigint, {RATING_SCHEMA}"),
    "service_requests": TableSpec(REQUEST_SCHEMA),
    "movie_vectors": TableSpec("mid bigint, features array<float>"),
    "user_vectors": TableSpec("uid bigint, features array<float>"),
    "movie_neighbours": TableSpec("mid bigint, other_mid bigint, sim double"),
}

# Tables that the jobs derive from the source tables.
DERIVED_TABLES = {
    # Ingestion
    "ratings_by_user": TableSpec(RATING_SCHEMA, key=("uid", "mid")),
    "ratings_by_movie": TableSpec(RATING_SCHEMA, key=("mid", "uid")),
    # Statistics
    "rating_counts": TableSpec("mid bigint, n_ratings bigint", key=("mid",)),
    "monthly_counts": TableSpec(
        "yearmonth int, mid bigint, n_ratings bigint", key=("mid", "yearmonth")
    ),
    "mean_scores": TableSpec("mid bigint, avg_score double", key=("mid",)),
    "genre_charts": TableSpec(f"genre string, {RECS_COLUMN}"),
    "score_counts": TableSpec(
        "mid bigint, score double, n_ratings bigint", key=("mid",)
    ),
    "counted_events": TableSpec(f"seq bigint, {RATING_SCHEMA}", key=("uid", "mid")),
    "live_charts": TableSpec(
        "chart string, scope string, mid bigint, rank int, n_ratings bigint, name string, "
        "avg_score double"
    ),
    # Models and recommendations
    "user_factors": TableSpec("uid bigint, n_ratings bigint, features array<double>"),
    "movie_factors": TableSpec("mid bigint, n_ratings bigint, features array<double>"),
    "tuning_results": TableSpec(
        "n_factors int, reg double, n_train bigint, n_test bigint, n_scored bigint, rmse double, "
        "is_best boolean"
    ),
    "user_lists": TableSpec(f"uid bigint, {RECS_COLUMN}"),
    "similar_movies": TableSpec(f"mid bigint, {RECS_COLUMN}"),
    "neighbour_lists": TableSpec(f"mid bigint, {RECS_COLUMN}"),
    "neighbour_edges": TableSpec(RANKED_EDGE_SCHEMA),
    "content_neighbours": TableSpec(RANKED_EDGE_SCHEMA),
    "hybrid_lists": TableSpec(
        "username string, uid bigint, rank int, mid bigint, source string, score double"
    ),
    "home_pages": TableSpec(
        "username string, shelf string, rank int, mid bigint, source string, score double, "
        "name string, genres string, avg_score double"
    ),
    # Search
    "search_documents": TableSpec(f"{MOVIE_SCHEMA}, tags string", key=("mid",)),
    "postings": TableSpec(
        "field string, term string, mid bigint, tf bigint, field_length bigint"
    ),
    "term_statistics": TableSpec("field string, term string, df bigint"),
    "field_statistics": TableSpec("field string, n_docs bigint, avg_length double"),
    "tag_postings": TableSpec(
        "term string, mid bigint, tf bigint", key=("mid", "term")
    ),
    "tag_field_lengths": TableSpec("mid bigint, field_length bigint", key=("mid",)),
    "tag_term_statistics": TableSpec("term string, df bigint", key=("term",)),
    "tag_field_statistics": TableSpec("n_docs bigint, avg_length double"),
    # Journals: the requests applied to each key, plus its baseline rows (null request_id).
    "submission_journal": _RATING_JOURNAL,
    "rating_change_journal": _RATING_JOURNAL,
    "preference_journal": TableSpec(
        f"{PROFILE_SCHEMA}, {_REQUEST_ORDER_COLUMNS}, text string", key=("username",)
    ),
    "tag_journal": TableSpec(
        f"mid bigint, tags string, {_REQUEST_ORDER_COLUMNS}, text string", key=("mid",)
    ),
    "signups": TableSpec(
        f"{_REQUEST_ORDER_COLUMNS}, username string, uid bigint, outcome string",
        key=("request_id",),
    ),
    # Service writes: validation results, plus a marker row and the baseline rows per changed key.
    "write_ledger": TableSpec(
        f"run bigint, {REQUEST_SCHEMA}, uid bigint, reason string, sign int"
    ),
    "original_movies": TableSpec(f"{MOVIE_SCHEMA}, is_row boolean"),
    "original_ratings": TableSpec(f"{RATING_SCHEMA}, is_row boolean"),
    "original_movie_tags": TableSpec(f"{TAG_SCHEMA}, is_row boolean"),
    "original_user_profiles": TableSpec(f"{PROFILE_SCHEMA}, is_row boolean"),
    # Streaming
    "parsed_events": TableSpec(f"seq bigint, {RATING_SCHEMA}"),
    "rating_queues": TableSpec(
        "uid bigint, position int, seq bigint, mid bigint, score double, ts bigint",
        key=("uid",),
    ),
    "event_candidates": TableSpec(
        "seq bigint, other_mid bigint, uid bigint, sim double, rank int"
    ),
    "live_recent": TableSpec(f"seq bigint, {RATING_SCHEMA}", key=("uid",)),
    "live_rated": TableSpec("uid bigint, mid bigint"),
    "live_lists": TableSpec(f"uid bigint, {RECS_COLUMN}", key=("uid",)),
    "live_scores": TableSpec(f"seq bigint, {RATING_SCHEMA}", key=("uid", "mid")),
    "live_score_counts": TableSpec(
        "mid bigint, score double, n_raters bigint", key=("mid",)
    ),
    "live_statistics": TableSpec(
        "mid bigint, n_events bigint, n_raters bigint, avg_score double", key=("mid",)
    ),
    "live_first_times": TableSpec(
        "uid bigint, mid bigint, ts bigint", key=("uid", "mid")
    ),
    "account_requests": TableSpec(f"uid bigint, {REQUEST_SCHEMA}"),
    "account_clocks": TableSpec(
        "uid bigint, ts_ms bigint, request_id bigint", key=("uid",)
    ),
    # Quarantine
    "rejected_movie_lines": _REJECTED_LINES,
    "rejected_rating_lines": _REJECTED_LINES,
    "rejected_tag_lines": _REJECTED_LINES,
    "rejected_payloads": _REJECTED_PAYLOADS,
    "live_rejected_payloads": _REJECTED_PAYLOADS,
    "refused_submissions": _REJECTED_REQUESTS,
    "refused_rating_changes": _REJECTED_REQUESTS,
    "refused_tags": _REJECTED_REQUESTS,
    "refused_preferences": _REJECTED_REQUESTS,
    "refused_writes": _REJECTED_REQUESTS,
}

TABLES = INPUT_TABLES | DERIVED_TABLES
