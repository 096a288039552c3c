"""Skew-resistant joins for data in which one key holds a large share of the rows."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NumericType

from marquee.runtime import materialize, get_task_count

TILE_COLUMNS = ("_left_slice", "_right_slice")
# Up to this many distinct keys are pushed down as an IN filter, so Parquet can skip row groups.
MAX_IN_LIST_KEYS = 2000
# A side is broadcast only if its measured or known size is within this limit.
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_FIELD = 8

RowFilter = Callable[[DataFrame], DataFrame]


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with skewed keys to a lookup table that has few rows per key.

    Spark broadcasts ``table`` if it is small enough. Otherwise adaptive execution splits the skewed
    partitions of ``df``, but only if the join shares its shuffles with no aggregate or window
    before or after it. Adding a hash of the key to the join key forces dedicated shuffles.
    """
    keys = _as_column_list(on)

    def with_key_hash(side: DataFrame) -> DataFrame:
        int_cols = {
            field.name
            for field in side.schema
            if isinstance(field.dataType, IntegralType)
        }
        widened_keys = (f"bigint({key})" if key in int_cols else key for key in keys)
        return side.selectExpr("*", f"xxhash64({', '.join(widened_keys)}) as _key_hash")

    return (
        with_key_hash(df)
        .join(with_key_hash(table), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def semi_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``keys``. Duplicate keys do not duplicate rows."""
    return lookup_join(df, keys.select(on).distinct(), on, "left_semi").select(
        df.columns
    )


def anti_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``keys``. A key with a null never matches."""
    return lookup_join(df, keys.select(on).distinct(), on, "left_anti").select(
        df.columns
    )


def build_key_filter(keys: DataFrame) -> RowFilter:
    """Build a function that filters tables far larger than ``keys`` to the rows with these keys.

    The keys are broadcast if they fit, to avoid shuffling the table. If their first column has few
    distinct values, those are also pushed down to the scan as a filter.
    """
    columns, first_col = keys.columns, keys.columns[0]
    # One job returns both the total key size (the null rollup row) and the first column's values.
    key_bytes = keys.dropna().select(
        first_col, _estimate_row_bytes(keys).alias("_bytes")
    )
    sizes = dict(
        key_bytes.rollup(first_col)
        .sum("_bytes")
        .orderBy(first_col)
        .take(MAX_IN_LIST_KEYS + 2)
    )
    too_large = sizes.pop(None, 0) > MAX_BROADCAST_BYTES
    in_filter = _is_in(first_col, list(sizes))
    join_keys = keys.distinct() if too_large else keys
    if too_large and not fits_broadcast(join_keys):
        return lambda df: semi_join(df.where(in_filter), keys, columns)
    return lambda df: (
        df.where(in_filter)
        .join(F.broadcast(join_keys), columns, "left_semi")
        .select(df.columns)
    )


def _is_in(column: str, values: list) -> Column:
    if len(values) > MAX_IN_LIST_KEYS:
        return F.lit(True)
    # Parsing one SQL expression is much faster than passing the values to the JVM one by one.
    if values and all(type(value) is int for value in values):
        return F.expr(f"{column} in ({', '.join(map(str, values))})")
    return F.col(column).isin(values)


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether the estimated size of ``df`` is within ``MAX_BROADCAST_BYTES``.

    This runs a job, unless the rows are fixed-width and ``max_rows``, a known upper bound on the
    row count, already guarantees that they fit.
    """
    if max_rows is not None and not _variable_width_columns(df):
        if max_rows * _fixed_row_bytes(df) <= MAX_BROADCAST_BYTES:
            return True
    return (
        df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def _estimate_row_bytes(df: DataFrame) -> Column:
    lengths = (
        f" + coalesce(octet_length(string({name})), 0)"
        for name in _variable_width_columns(df)
    )
    return F.expr(f"{_fixed_row_bytes(df)}L{''.join(lengths)}")


def _fixed_row_bytes(df: DataFrame) -> int:
    return _BYTES_PER_FIELD * (len(df.columns) + 1)


def _variable_width_columns(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema
        if not isinstance(f.dataType, NumericType | BooleanType)
    ]


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union all frames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


class JoinSide(NamedTuple):
    """One side of a many-to-many join. Each key is hashed on ``by`` into slices of ``size`` rows.

    ``n_rows`` is an optional upper bound on the row count, which avoids counting the rows.
    """

    rows: DataFrame
    by: str | Sequence[str]
    size: int = 512
    n_rows: int | None = None


def salt_join_sides(
    left: JoinSide, right: JoinSide, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-many join, splitting each key into tiles of bounded size.

    Each side of a key is split into slices according to its row count, and every slice is
    replicated for each slice of the other side; a tile is one such pair of slices. Most keys fit in
    one tile and need no replication or lookup. Return both sides with ``TILE_COLUMNS`` added.
    """
    tagged_keys = left.rows.selectExpr(*on, "true as _left").unionByName(
        right.rows.selectExpr(*on, "false as _left")
    )
    slice_counts = materialize(
        tagged_keys.groupBy(*on)
        .agg(
            F.expr(f"int(count_if(_left) div {left.size}) + 1 as _left_slices"),
            F.expr(f"int(count_if(not _left) div {right.size}) + 1 as _right_slices"),
        )
        .where("_left_slices > 1 or _right_slices > 1")
    )
    defaults = {"_left_slices": 1, "_right_slices": 1}
    return _add_salt_columns(
        left,
        right,
        lambda df: lookup_join(df, slice_counts, on, "left").fillna(defaults),
    )


def salt_single_key_sides(
    left: JoinSide, right: JoinSide
) -> tuple[DataFrame, DataFrame]:
    """Salt sides that hold a single key and have known ``n_rows``; see ``salt_join_sides``."""
    slice_counts = {
        f"{column}s": F.lit(max(1, math.ceil(side.n_rows / side.size)))
        for column, side in zip(TILE_COLUMNS, (left, right))
    }
    return _add_salt_columns(left, right, lambda df: df.withColumns(slice_counts))


def _add_salt_columns(
    left: JoinSide, right: JoinSide, with_slice_counts: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    def salt(side: JoinSide, salt_col: str, replica_col: str) -> DataFrame:
        return with_slice_counts(side.rows).selectExpr(
            *side.rows.columns,
            f"int(pmod(xxhash64({', '.join(_as_column_list(side.by))}), {salt_col}s)) as {salt_col}",
            f"explode(sequence(0, {replica_col}s - 1)) as {replica_col}",
        )

    return salt(left, *TILE_COLUMNS), salt(right, *reversed(TILE_COLUMNS))


def repartition_by_tile(salted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Repartition one result of ``salt_join_sides``. Tiles are costly for their size in bytes."""
    return salted.repartition(
        get_task_count(salted.sparkSession, per_core=4), *on, *TILE_COLUMNS
    )


def tiled_join(left: JoinSide, right: JoinSide, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner equi-join, whose row explosion adaptive execution cannot predict.

    The right side is measured first, so it should be materialized. If it is small, it is broadcast
    and the left side is repartitioned evenly; otherwise both are salted by ``salt_join_sides``.
    """
    if fits_broadcast(right.rows, right.n_rows):
        repartitioned = left.rows.repartition(
            get_task_count(left.rows.sparkSession), *_as_column_list(left.by)
        )
        return repartitioned.join(F.broadcast(right.rows), list(on))
    left_tiles, right_tiles = (
        repartition_by_tile(side, on) for side in salt_join_sides(left, right, on)
    )
    return left_tiles.join(right_tiles.hint("merge"), [*on, *TILE_COLUMNS]).drop(
        *TILE_COLUMNS
    )


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
