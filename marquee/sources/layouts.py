"""Storage layouts for large tables that let keyed lookups and updates avoid a full scan."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import build_key_filter
from marquee.operators.ranking import cluster_by_keys
from marquee.runtime import run_concurrently, new_scratch_path
from marquee.schemas import TABLES
from marquee.sources.tables import WriterOffset
from marquee.sources.warehouse import Warehouse

# Optional sorted copies of the ratings table, keyed by their leading sort column.
RATING_COPIES = {"uid": "ratings_by_user", "mid": "ratings_by_movie"}
ROWS_PER_BUCKET = 500_000
# Past this limit buckets grow larger, and data skipping relies on the sort order within them.
_MAX_BUCKETS = 16_384


def range_partition_by_key(df: DataFrame, table: str) -> DataFrame:
    """Range-partition rows by the table's key so that output files cover disjoint key ranges."""
    return cluster_by_keys(df, *TABLES[table].key)


def list_sorted_copies(warehouse: Warehouse) -> list[str]:
    """List the sorted copies of the ratings in the output location, which must be kept in sync."""
    return [name for name in RATING_COPIES.values() if warehouse.table(name).exists()]


class StoredRatings:
    """The output ratings table, sorted by user, together with its sorted copies.

    The input ratings are copied once. After that, only changed (uid, mid) pairs are written.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._copies = {
            name: warehouse.table(name) for name in list_sorted_copies(warehouse)
        }
        initial_ratings = range_partition_by_key(warehouse.read("ratings"), "ratings")
        self._table = warehouse.started_from("ratings", initial_ratings)
        self.read = self._table.read

    def replace(
        self,
        df: DataFrame,
        position: WriterOffset | None,
        keys: DataFrame | None = None,
    ) -> None:
        """Replace all rows whose (uid, mid) is in ``df`` or ``keys``; the main table commits last."""
        writes = (
            partial(copy.replace, range_partition_by_key(df, name), position, keys)
            for name, copy in self._copies.items()
        )
        run_concurrently(self._spark, writes)
        self._table.replace(range_partition_by_key(df, "ratings"), position, keys)


class HashPartitionedCopy:
    """A stream's scratch copy of a table, hash-partitioned on its first column.

    The copy is written once. Each batch then reads only the partitions for its keys, skips row
    groups within them, and avoids shuffling rows that it does not need.
    """

    def __init__(self, df: DataFrame, n_rows: int):
        spark, (self._key, *other_cols) = df.sparkSession, df.columns
        self._n_buckets = min(max(math.ceil(n_rows / ROWS_PER_BUCKET), 1), _MAX_BUCKETS)
        self._bucket = F.expr(
            f"int(pmod(xxhash64(bigint({self._key})), {self._n_buckets}))"
        )
        sort_cols = ["_bucket", self._key, other_cols[0]]
        bucketed = df.withColumn("_bucket", self._bucket)
        path = new_scratch_path(spark, "copy")
        cluster_by_keys(bucketed, *sort_cols).write.partitionBy("_bucket").parquet(path)
        self._rows = spark.read.schema(bucketed.schema).parquet(path)

    def near(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the partitions that ``keys`` hash to (partition pruning only)."""
        df = self._rows
        if self._n_buckets > 1:
            buckets = keys.select(self._bucket).distinct().collect()
            df = df.where(F.col("_bucket").isin([bucket for (bucket,) in buckets]))
        return df.drop("_bucket")

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match a row of ``keys`` on all of its columns."""
        return build_key_filter(keys)(self.near(keys))
