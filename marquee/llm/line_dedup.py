"""Removal of boilerplate lines, such as menus, footers and notices, repeated across a site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import row_key, unpack_row, join_edits
from marquee.operators.joins import lookup_join
from marquee.runtime import materialize

# Characters trimmed from both ends of a line before comparison.
_LINE_TRIM_CHARS = " \t\r"


def drop_boilerplate(
    docs: DataFrame,
    host: str = "source",
    max_share: float = 0.02,
    min_pages: int = 5,
    spare_whole_pages: bool = False,
) -> DataFrame:
    """Drop lines that appear on more than ``max_share`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, otherwise small hosts would lose all
    their text. Lines are trimmed before comparison and counted at most once per page. Every row
    counts as a page, including duplicate rows and rows without text. Rows with a null host are
    grouped as a single host.

    Returns every row of ``docs`` (``doc_id``, ``text``, the host column and any others) with the
    cleaned ``text`` and a ``dropped_lines`` count. Blank lines and null texts are preserved. A page
    containing only boilerplate becomes blank, or is left unchanged if ``spare_whole_pages`` is set.

    Counts and joins are keyed on line hashes, so a large host does not cause partition skew.
    """
    key = row_key(docs["doc_id"], docs["text"], docs[host])
    pages = docs.select(
        key.alias("key"), F.xxhash64(docs[host]).alias("site"), docs["text"]
    )
    lines = (
        pages.select(
            "key", "site", F.posexplode(F.split("text", "\n")).alias("place", "raw")
        )
        .withColumn("raw", F.btrim("raw", F.lit(_LINE_TRIM_CHARS)))
        .where("raw != ''")
        .select("key", "site", "place", F.xxhash64("raw").alias("line"))
    )
    boilerplate = materialize(_find_frequent_lines(pages, max_share, min_pages))
    lines_to_drop = materialize(
        lookup_join(lines, boilerplate, ["site", "line"], "left_semi")
        .groupBy("key")
        .agg(F.collect_set("place").alias("cut"))
    )
    edited = join_edits(docs, key, lines_to_drop).withColumn(
        "remaining", _remove_lines("row.text", "cut")
    )
    should_edit = F.col("cut").isNotNull()
    if spare_whole_pages:
        should_edit &= F.btrim("remaining", F.lit(f"{_LINE_TRIM_CHARS}\n")) != ""
    return unpack_row(
        edited,
        {
            "text": F.when(should_edit, F.col("remaining")).otherwise(
                F.col("row.text")
            ),
            "dropped_lines": F.when(should_edit, F.size("cut")).otherwise(0),
        },
    )


def _remove_lines(text_col: str, indices_col: str) -> Column:
    """Return the text without the lines listed in ``indices_col``, or null if that is null."""

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), indices_col
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    # Bind the lines to a lambda argument so the text is split once, however the plan is optimised.
    return F.when(
        F.isnotnull(indices_col),
        F.transform(F.array(F.split(text_col, "\n")), join_kept_lines)[0],
    )


def _find_frequent_lines(
    pages: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    line_hashes = F.transform(
        F.split("text", "\n"),
        lambda line: F.xxhash64(F.btrim(line, F.lit(_LINE_TRIM_CHARS))),
    )
    line_counts = (
        pages.select("site", F.explode(F.array_distinct(line_hashes)).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("with_line"))
        .where(F.col("with_line") >= min_pages)
    )
    page_counts = pages.groupBy("site").agg(F.count("*").alias("n_pages"))
    line_stats = lookup_join(line_counts, page_counts, "site")
    return line_stats.where(F.col("with_line") / F.col("n_pages") > max_share).select(
        "site", "line"
    )
