"""Write streams to published tables with exactly-once semantics.

After a restart, Spark replays at most the batch that was in progress. A handler reads each table's
snapshot from before its batch and commits its writes at the batch's offset. A replay therefore
computes the same changes, and tables that have already committed them skip the write.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marquee.operators.joins import RowFilter, build_key_filter
from marquee.runtime import materialize, scratch_scope
from marquee.sources.feeds import Feed, assign_batch_seq
from marquee.sources.tables import WriterOffset, Table
from marquee.sources.warehouse import Warehouse


class MicroBatch:
    """The rows of one micro-batch and its position in the stream."""

    def __init__(self, df: DataFrame, position: WriterOffset):
        self.position = position
        self.rows = materialize(df)

    def touched(self, *columns: str) -> RowFilter:
        """Build a filter that keeps rows matching any row of this batch on ``columns``."""
        return build_key_filter(self.rows.select(*columns))

    def add_counts(
        self, table: Table, deltas: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Add the last column of ``deltas`` to the stored counts, deleting rows that reach zero.

        ``key_cols`` is the table's key. Returns the updated counts for the affected keys.
        """
        *group_cols, count_col = deltas.columns
        deltas = materialize(
            deltas.groupBy(group_cols).agg(F.sum(count_col).alias(count_col))
        )
        keys = deltas.select(*key_cols)
        stored = table.read(self.position, build_key_filter(keys))
        totals = (
            stored.unionByName(deltas)
            .groupBy(group_cols)
            .agg(F.sum(count_col).alias(count_col))
        )
        nonzero_totals = totals.where(f"{count_col} != 0")
        table.replace(nonzero_totals, self.position, keys)
        return nonzero_totals


def run_query(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, feed: Feed
) -> None:
    """Run a streaming query with the feed's trigger, checkpointing to the output location."""
    checkpoint = f"{warehouse.output.path}/_checkpoints/{name}"
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**feed.trigger())
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    warehouse: Warehouse,
    name: str,
    feed: Feed,
) -> None:
    """Call ``handler`` on each non-empty micro-batch of new or updated rows."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch = MicroBatch(
                assign_batch_seq(batch_df, batch_id), WriterOffset(name, batch_id)
            )
            if not batch.rows.isEmpty():
                handler(batch)

    writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch)
    run_query(writer, warehouse, name, feed)
