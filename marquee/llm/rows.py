"""Join results computed on a few columns back to documents, tolerating null or duplicate ids."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.runtime import materialize

ROW_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"
# A key is a hash or an (id, hash) pair, so this many keys take less than 64 MB.
MAX_BROADCAST_KEYS = 1_000_000


def row_key(doc_id: Column, *content: Column) -> Column:
    """Build a join key that identifies a document even when ids are null or duplicated.

    Only duplicate rows share a key. The key is a struct, so null fields compare as equal in joins.
    """
    # xxhash64 skips nulls, so hash each column's null flag as well.
    digest = F.xxhash64(*content, *map(F.isnull, content))
    return F.struct(doc_id.cast("bigint").alias("doc_id"), digest.alias("content"))


def filter_by_row_keys(
    df: DataFrame, key: Column, keys: DataFrame, keep: bool = True
) -> DataFrame:
    """Keep the rows whose ``key`` is in the fixed-width ``keys``; drop them if ``keep`` is false.

    The keys are counted eagerly, and a small key set is broadcast to avoid shuffling the texts.
    """
    key_df = materialize(keys.toDF("key").distinct())
    key_df = key_df.hint(
        "broadcast" if key_df.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )
    return df.join(key_df, key == key_df["key"], "left_semi" if keep else "left_anti")


def join_edits(docs: DataFrame, key: Column, edits: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and left join ``edits`` on ``key``.

    The struct prevents name collisions between document columns and intermediate columns. A shuffle
    hash join that builds on the narrow side avoids sorting the texts.
    """
    packed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return packed.join(edits.hint("shuffle_hash"), "key", "left")


def unpack_row(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, replacing columns of the same name."""
    names = df.schema["row"].dataType.names
    overrides = {name.lower(): column for name, column in result_columns.items()}
    row_columns = [
        overrides.pop(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    return df.select(
        *row_columns, *(column.alias(name) for name, column in overrides.items())
    )


def schema_with_row(df: DataFrame, columns: str) -> str:
    """Return a task's output DDL schema: the passthrough ``row`` struct followed by ``columns``."""
    return f"{df.select('row').schema.toDDL()}, {columns}"
