"""Streaming readers for the live feeds, and a writer for the text feed of accepted ratings."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import with_row_number
from marquee.runtime import materialize
from marquee.schemas import TABLES
from marquee.sources.files import Location
from marquee.sources.records import (
    EVENT_PAYLOAD_FORMAT,
    filter_valid_lines,
    parse_lines,
)
from marquee.sources.warehouse import Warehouse

PAYLOAD_SCHEMA = "seq bigint, payload string"
# Ranges reserved in ``seq`` for a topic's partitions and a batch's lines, respectively.
_SEQ_STRIDE = 2**20
_LINES_PER_BATCH = 2**36


@dataclass(frozen=True)
class Feed:
    """Source and trigger configuration for a streaming job.

    ``format`` is a structured file format (parquet, orc, json) or a message source: 'text',
    'kafka', or 'payloads' for the log filter's output directory. ``options`` are passed to Spark's
    reader, e.g. ``maxBytesPerTrigger`` or ``subscribe``. Files are read from ``path``, which
    defaults to the feed's table in the input locations. With an ``interval`` in seconds the job
    runs until stopped; without one it processes all available data and returns.
    """

    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    interval: float | None = None

    def read(self, warehouse: Warehouse, table: str) -> DataFrame:
        """Read the feed as a streaming DataFrame with the declared schema of ``table``."""
        reader = warehouse.spark.readStream.format(self.format).options(**self.options)
        if self.format == "kafka":
            return decode_messages(sequence_kafka_records(reader.load()), table)
        path = self.path or _find_files(warehouse, f"{table}.{self.format}")
        if self.format == "text":
            return decode_messages(add_line_positions(reader.load(path)), table)
        if self.format == "payloads":
            payloads = reader.schema(PAYLOAD_SCHEMA).parquet(
                path, recursiveFileLookup=True
            )
            return decode_messages(payloads.toDF("seq", "line"), table)
        return reader.schema(TABLES[table].columns).load(path)

    def trigger(self) -> dict:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.interval is None:
            return {"availableNow": True}
        return {"processingTime": f"{int(self.interval * 1000)} milliseconds"}


def _find_files(warehouse: Warehouse, name: str) -> str:
    for location in warehouse.inputs:
        if (location / name).exists():
            # The braces turn the name into a glob, so the source can also be a single file.
            return f"{location.path}/{{{name}}}"
    raise FileNotFoundError(f"There is no feed {name} among the inputs")


def sequence_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to (seq, line); ``seq`` is unique per topic and increases per partition."""
    return records.selectExpr(
        f"offset * {_SEQ_STRIDE} + partition as seq", "string(value) as line"
    )


def add_line_positions(lines: DataFrame) -> DataFrame:
    """Map text lines to (seq, line), where ``seq`` is a struct that sorts by file, then by line.

    A task sees only one split of a file, so ``assign_batch_seq`` is needed to convert the struct
    to a sequence number.
    """

    def add_line_index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_read = 0
        for batch in batches:
            yield batch.append_column(
                "nth", pa.array(np.arange(n_read, n_read + len(batch)))
            )
            n_read += len(batch)

    with_metadata = lines.selectExpr(
        "unix_millis(_metadata.file_modification_time) as written",
        "_metadata.file_path as file",
        "_metadata.file_block_start as part",
        "value as line",
    )
    indexed = with_metadata.mapInArrow(
        add_line_index, f"{with_metadata.schema.toDDL()}, nth bigint"
    )
    return indexed.selectExpr("struct(written, file, part, nth) as seq", "line")


def assign_batch_seq(df: DataFrame, batch_id: int) -> DataFrame:
    """Assign the final numeric ``seq`` to rows from text files; return other inputs unchanged.

    Sequence numbers are unique and increase across lines, files and batches. A replayed batch
    contains the same files, so it gets the same numbers.
    """
    if not dict(df.dtypes).get("seq", "").startswith("struct"):
        return df
    numbered = with_row_number(materialize(df), [], ["seq"], "nth")
    return numbered.withColumn("seq", F.col("nth") + batch_id * _LINES_PER_BATCH).drop(
        "nth"
    )


def decode_messages(messages: DataFrame, table: str) -> DataFrame:
    """Decode (seq, line) messages holding log lines, rating payloads or JSON as ``table`` rows."""
    if table == "app_log":
        return messages
    if table == "rating_events":
        return filter_valid_lines(parse_lines(messages, EVENT_PAYLOAD_FORMAT)).drop(
            "line"
        )
    return messages.select(
        F.from_json("line", TABLES[table].columns).alias("row")
    ).select("row.*")


def publish_lines(lines: DataFrame, feed_dir: Location) -> None:
    """Append unpublished (request_id, line) rows to a text feed, streamed as ``<feed_dir>/*``.

    Each run adds one subdirectory named after its highest request ID. That ID serves as a
    high-water mark, so no line is published twice.
    """
    published_ids = [
        int(path.split("/")[-2].removeprefix("until"))
        for path in feed_dir.glob("*/_SUCCESS")
    ]
    if published_ids:
        lines = lines.where(F.col("request_id") > max(published_ids))
    max_request_id = lines.agg(F.max("request_id")).first()[0]
    if max_request_id is not None:
        sorted_lines = lines.sortWithinPartitions("request_id").select("line")
        sorted_lines.write.mode("overwrite").text(
            f"{feed_dir.path}/until{max_request_id}"
        )
