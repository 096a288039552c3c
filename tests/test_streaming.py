"""Tests that streaming jobs match batch results regardless of arrival order or failures."""

import math
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from marquee.schemas import TABLES
from marquee.sources.feeds import Feed, decode_messages, sequence_kafka_records
from marquee.sources.tables import Table
from marquee.sources.warehouse import Warehouse
from marquee.streaming import log, queues, ratings, requests
from tests import brute_force
from tests.compare import assert_rows
from tests.sites import (
    JULY_2024,
    make_arrow_table,
    make_df,
    make_movie,
    assign_request_ids,
    make_profile,
    make_request,
    write_tables,
)

ONE_FILE_PER_TRIGGER_FEED = Feed(options={"maxFilesPerTrigger": "1"})


def append_feed_file(input_dir: str, table_name: str, rows: list[tuple]) -> None:
    """Atomically add one Parquet file to a feed directory."""
    feed_dir = Path(input_dir) / f"{table_name}.parquet"
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, TABLES[table_name].columns), feed_dir / "_arriving"
    )
    (feed_dir / "_arriving").rename(feed_dir / f"{time.time_ns()}.parquet")


def fail_after_writes_of_batch(monkeypatch, batch_id: int) -> None:
    """Patch table writes to raise right after committing the given micro-batch."""

    def inject_failure(write):
        def write_then_fail(table, df, position=None, *args):
            write(table, df, position, *args)
            if position and position.offset == batch_id:
                raise RuntimeError("stopped for the test")

        return write_then_fail

    for method in ("append", "replace"):
        monkeypatch.setattr(Table, method, inject_failure(getattr(Table, method)))


def test_rating_update_drops_movie_from_genre_chart_and_keeps_count(
    spark, tmp_path, output
):
    input_dir = write_tables(
        tmp_path / "site",
        movies=[make_movie(mid, genres="War") for mid in range(11)],
        genre_labels=[("War",)],
        ratings=[
            (7, 0, 1e30, 0),
            (7, 0, None, 0),
            *((8, mid, 4.0, 0) for mid in range(11)),
        ],
    )

    def process_event(event: tuple):
        append_feed_file(input_dir, "rating_events", [event])
        return (
            ratings.live_charts_job(spark, input_dir, output)
            .where("mid = 0")
            .drop("mid", "name")
        )

    charts = [
        ("trending", "197001", 1, 3),
        ("most_rated", "all", 1, 3),
        ("genre", "War", 1, 3),
    ]
    assert_rows(
        process_event((1, 7, 0, math.nan, JULY_2024)), [(*c, 5e29) for c in charts]
    )
    assert_rows(
        process_event((2, 7, 0, 1.0, JULY_2024)), [(*c, 2.0) for c in charts[:2]]
    )


def test_late_arriving_earlier_signup_wins_uid_collision(spark, tmp_path, output):
    initial_profiles = [make_profile("ann", 1, ["War"])]
    input_dir = write_tables(tmp_path / "site", user_profiles=initial_profiles)
    request_rows = assign_request_ids(
        [
            make_request("register", "BB", at=20),
            make_request("pref", "BB", text="Drama", at=30),
            make_request("pref", "Aa", text="Tv", at=40),
            make_request("pref", "Aa", text="Too early", at=5),
            make_request("register", "Aa", at=10),
        ]
    )
    for start, end in ((0, 4), (4, 5)):
        append_feed_file(input_dir, "service_requests", request_rows[start:end])
        expected, _ = brute_force.replay_account_requests(
            initial_profiles, request_rows[:end]
        )
        assert_rows(requests.account_changes_stream(spark, input_dir, output), expected)
    assert expected == [*initial_profiles, ("Aa", 2112, False, 10, ["Tv"])]


def test_text_feed_sequence_numbers_preserve_line_order_across_restart(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    input_dir = write_tables(tmp_path / "site")
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    payloads = [f"1|{i % 7}|3.0|4" for i in range(400)]
    for filename, chunk in (("a.log", payloads[:100]), ("b.log", payloads[100:])):
        (log_dir / filename).write_text(
            "".join(f"MOVIE_RATING_PREFIX:{text}\n" for text in chunk)
        )
    feed = Feed("text", str(log_dir))
    output = str(tmp_path / "output")
    forwarded_rows = sorted(
        log.log_filter_job(spark, input_dir, output, feed).collect()
    )
    assert [row.payload for row in forwarded_rows] == payloads
    assert len({row.seq for row in forwarded_rows}) == 400

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_writes_of_batch(patch, 0)
        log.rating_event_stream(spark, input_dir, output, feed)
    events_df = log.rating_event_stream(spark, input_dir, output, feed).select(
        "seq", "mid"
    )
    assert_rows(events_df, [(row.seq, i % 7) for i, row in enumerate(forwarded_rows)])
    payload_feed = Feed("payloads", f"{output}/{log.PAYLOAD_FOLDER}")
    latest_df = queues.recent_ratings_stream(
        spark, input_dir, output, payload_feed
    ).where("position = 1")
    assert_rows(latest_df.select("seq", "mid"), [(forwarded_rows[-1].seq, 399 % 7)])


def test_in_order_preference_updates_are_not_replayed(
    spark, tmp_path, output, monkeypatch
):
    input_dir = write_tables(
        tmp_path / "site", user_profiles=[make_profile("ann", 1, ["War"])]
    )
    request_rows = assign_request_ids(
        [make_request("pref", "ann", text=text) for text in "AB"]
    )
    columns_read, original_read = [], Table.read

    def spy_read(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        columns_read.extend(df.columns)
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    for request_row in request_rows:
        append_feed_file(input_dir, "service_requests", [request_row])
        profiles_df = requests.account_changes_stream(spark, input_dir, output)
    assert_rows(profiles_df, [make_profile("ann", 1, ["War", "A", "B"])])
    assert "route" not in columns_read


def test_continuous_log_filter_feeds_downstream_job(spark, tmp_path, output):
    input_dir = write_tables(tmp_path / "site")
    payload_dir = Path(output) / log.PAYLOAD_FOLDER
    append_feed_file(input_dir, "app_log", [(0, "a made-up line")])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            log.log_filter_job, spark, input_dir, output, Feed(interval=0.1)
        )
        try:
            for batch_id in (0, 1):
                deadline = time.monotonic() + 60
                while not (payload_dir / "_spark_metadata" / str(batch_id)).exists():
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.05)
                if batch_id == 0:
                    append_feed_file(
                        input_dir, "app_log", [(1, "MOVIE_RATING_PREFIX:1|2|3.0|4")]
                    )
        finally:
            for query in spark.streams.active:
                query.stop()
    recent_df = queues.recent_ratings_stream(
        spark, input_dir, output, Feed("payloads", str(payload_dir))
    )
    assert_rows(recent_df.drop("position"), [(1, 1, 2, 3.0, 4)])


def test_malformed_payloads_are_quarantined_with_reason(spark, tmp_path, output):
    malformed_lines = ["MOVIE_RATING_PREFIX:1|2", "MOVIE_RATING_PREFIX: 1|2|high|4"]
    input_dir = write_tables(
        tmp_path / "site", app_log=list(enumerate(malformed_lines))
    )
    log.rating_event_stream(spark, input_dir, output)
    expected = [(0, "1|2", "too_few_fields"), (1, "1|2|high|4", "bad_number")]
    assert_rows(Warehouse(spark, output).read("rejected_payloads"), expected)


def test_kafka_records_decode_to_log_lines_or_typed_rows(spark):
    records = [
        (0, 7, b"2|3|4.5|6"),
        (1, 7, b"2|3"),
        (0, 8, b'{"request_id": 5, "route": "pref"}'),
    ]
    messages_df = sequence_kafka_records(
        make_df(spark, records, "partition int, offset long, value binary")
    )
    seq_numbers = [row.seq for row in decode_messages(messages_df, "app_log").collect()]
    assert seq_numbers == sorted(set(seq_numbers))
    assert_rows(
        decode_messages(messages_df, "rating_events"), [(seq_numbers[0], 2, 3, 4.5, 6)]
    )
    preferences_df = decode_messages(messages_df, "service_requests").where(
        "route = 'pref'"
    )
    assert_rows(preferences_df.select("request_id"), [(5,)])
