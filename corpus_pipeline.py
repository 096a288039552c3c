"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one. All but the last return the ``documents`` schema,
with ``n_chars`` recomputed where the text has changed. Nulls, duplicate rows and empty tables are
handled as documented by each stage's operator, and extra columns are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.jaccard_join import drop_near_duplicates
from marquee.llm.jobs import build_packing_plan, read_table
from marquee.llm.language_id import drop_unidentified
from marquee.llm.line_dedup import drop_boilerplate
from marquee.llm.span_dedup import drop_repeated_spans
from marquee.llm.text_likelihood import fit_text_model
from marquee.runtime import new_scratch_path, scratch_scope
from marquee.sources.files import Location

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the ``lang`` column."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return drop_unidentified(docs, fit_text_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines within each source.

    A page made up entirely of frequent lines is a heavily duplicated document. It is left intact
    so that the next stage keeps one copy of it.
    """
    cleaned_df = drop_boilerplate(docs.select(DOCUMENT_COLUMNS), spare_whole_pages=True)
    return _update_char_counts(cleaned_df, "dropped_lines")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans and drop documents left blank by the removal."""
    cleaned_df = drop_repeated_spans(docs.select(DOCUMENT_COLUMNS))
    should_keep = (F.col("removed_sentences") == 0) | F.col("text").rlike(r"\S")
    return _update_char_counts(cleaned_df.where(should_keep), "removed_sentences")


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet.

    If ``output`` is set, the results are kept there and an interrupted run resumes after its last
    completed stage.
    """
    output_dir = Location(spark, output or new_scratch_path(spark, "pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = _find_successful_attempt(output_dir, name)
        if stage_dir is None:
            stage_dir = output_dir / f"{name}-{len(output_dir.glob(f'{name}-*'))}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_dir.path)
        docs = spark.read.parquet(stage_dir.path)
    return docs


def _find_successful_attempt(output_dir: Location, stage_name: str) -> Location | None:
    attempts = (
        Location(output_dir.spark, path) for path in output_dir.glob(f"{stage_name}-*")
    )
    return next(
        (attempt for attempt in attempts if (attempt / "_SUCCESS").exists()), None
    )


def _update_char_counts(docs: DataFrame, edit_count_col: str) -> DataFrame:
    n_chars = F.when(F.col(edit_count_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return docs.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)
