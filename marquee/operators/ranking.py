"""Ranking and sorting: ranked lists in long and nested form, and clustering for storage."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import round_score
from marquee.operators.joins import semi_join, anti_join
from marquee.runtime import materialize

SortOrder = Sequence[Column | str]

# Up to this rank, Spark by default applies a window group limit before the shuffle.
MAX_WINDOW_RANK = 1000


def order_by_score_desc(score: str = "score", *tiebreakers: str) -> SortOrder:
    """Return the list order: rounded score descending, then ``tiebreakers`` (default: movie id)."""
    return [round_score(score).desc(), *(tiebreakers or ["mid"])]


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int | None
) -> DataFrame:
    """Return the top ``k`` rows per key, or all rows if ``k`` is None, with a 1-based ``rank``.

    A hot key is never shuffled in full to one task: either every task emits only its own top ``k``
    rows of the key, or the key is ranked across range partitions.
    """
    window_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    if k is not None and k <= MAX_WINDOW_RANK:
        return df.withColumn("rank", window_rank).where(f"rank <= {k}")
    if k is None:
        return with_row_number(df, keys, order, "rank").withColumn(
            "rank", F.expr("int(rank)")
        )
    # Rank hot keys separately, so one large group does not force a global sort of the small ones.
    df = materialize(df)
    hot_keys = materialize(
        df.groupBy(*keys).count().where(f"count > {MAX_WINDOW_RANK}")
    )
    small_groups = anti_join(df, hot_keys, keys).withColumn("rank", window_rank)
    large_groups = top_k_per_key(semi_join(df, hot_keys, keys), keys, order, None)
    return small_groups.unionByName(large_groups).where(f"rank <= {k}")


def top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the global top ``n`` rows with their ``rank``. Only those go through a single task."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key, however large the key. Keys must not be null.

    The rows are range-partitioned and sorted, so a hot key spans many partitions. A row's number is
    its position among the key's rows in its partition plus the key's row count in earlier ones.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .selectExpr(
            "*",
            "spark_partition_id() as _run",
            "monotonically_increasing_id() as _place",
        )
    )
    running_count = F.sum("length").over(Window.partitionBy(*keys).orderBy("_run"))
    offsets = (
        partitioned.groupBy(*keys, "_run")
        .agg(F.count("*").alias("length"), F.max("_place").alias("last_place"))
        .select(*keys, "_run", (running_count - F.col("last_place")).alias("_shift"))
    )
    return (
        partitioned.join(offsets, [*keys, "_run"])
        .withColumn(output_col, F.expr("_place + _shift"))
        .drop("_run", "_place", "_shift")
    )


def with_running_extreme(
    df: DataFrame,
    key: str,
    order: SortOrder,
    column: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Replace ``column`` with its running ``F.max`` or ``F.min`` within each key, ties included.

    Its values must be monotonic in ``order``, so that this amounts to a forward fill. As in
    ``with_row_number``, a hot key spans many partitions, each carrying one value over to the next.
    """
    partitioned = materialize(
        df.repartitionByRange(key, *order).withColumn("_run", F.spark_partition_id())
    )
    preceding = (
        Window.partitionBy(key)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        partitioned.groupBy(key, "_run")
        .agg(agg_func(column).alias(column))
        .select(key, "_run", agg_func(column).over(preceding).alias("_before"))
        .where("_before is not null")
    )
    local_extreme = agg_func(column).over(
        Window.partitionBy(key, "_run").orderBy(*order)
    )
    return (
        partitioned.join(carryover, [key, "_run"], "left")
        .withColumn(column, F.coalesce(local_extreme, "_before"))
        .select(df.columns)
    )


def nest_recommendations(
    ranked: DataFrame, key: str, movie_col: str = "mid", score: str = "score"
) -> DataFrame:
    """Collect ranked rows into the serving format: one row per key with ``recs`` in rank order."""
    entries = (
        f"sort_array(collect_list(struct(rank, {movie_col} as mid, {score} as score)))"
    )
    recs = (
        f"transform({entries}, entry -> struct(entry.mid as mid, entry.score as score))"
    )
    return ranked.groupBy(key).agg(F.expr(recs).alias("recs"))


def nest_edges(edges: DataFrame) -> DataFrame:
    """Collect a similarity graph into one full adjacency list per movie, most similar first."""
    entries = "sort_array(collect_list(struct(-sim as distance, other_mid, sim)))"
    recs = f"transform({entries}, edge -> struct(edge.other_mid as mid, edge.sim as score))"
    return edges.groupBy("mid").agg(F.expr(recs).alias("recs"))


def explode_recommendations(
    nested: DataFrame, key: str, movie_col: str = "mid", score: str = "score"
) -> DataFrame:
    """Explode ``recs`` to one row per entry with its ``rank``; inverts ``nest_recommendations``."""
    return nested.selectExpr(key, "posexplode(recs) as (place, entry)").selectExpr(
        key, f"entry.mid as {movie_col}", f"entry.score as {score}", "place + 1 as rank"
    )


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Cluster rows so that output files cover disjoint key ranges and lookups skip most of them.

    The source partition id is the last range key, so even duplicate rows are spread across files.
    """
    return (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*keys, "_source")
        .drop("_source")
        .sortWithinPartitions(*keys)
    )
