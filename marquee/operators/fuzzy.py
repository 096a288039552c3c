"""Fuzzy join of texts to terms within edit distance two, without a cross join.

Both sides get blocking keys such that strings within two edits always share at least one:

- A short term's keys are its deletion variants, formed by deleting up to two characters.
- A long term would have too many variants, so it is split into three segments. Two edits leave at
  least one segment intact and shift it by at most two positions.
"""

from pyspark.sql import DataFrame

from marquee.operators.joins import JoinSide, tiled_join
from marquee.runtime import materialize_all

MAX_EDITS = 2
_MAX_SHORT_TERM_LENGTH = 14


def fuzzy_match_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return (text, term, edits) for distinct ``text`` and ``term`` values within the edit limit.

    A text of up to 2 characters allows no edits, one of up to 5 allows one, and a longer one two.
    An edit inserts, deletes or replaces one character (Levenshtein distance).
    """
    text_keys = texts.selectExpr(
        "text",
        f"""explode(array_union(
            if(length(text) <= {_MAX_SHORT_TERM_LENGTH + MAX_EDITS}, {_deletion_variants_sql("text")}, array()),
            if(length(text) > {_MAX_SHORT_TERM_LENGTH - MAX_EDITS},
               {_segment_keys_sql("text", MAX_EDITS)}, array())
        )) as key""",
    )
    term_keys = terms.selectExpr(
        "term",
        f"""explode(if(length(term) <= {_MAX_SHORT_TERM_LENGTH},
                       {_deletion_variants_sql("term")}, {_segment_keys_sql("term", 0)})) as key""",
    )
    text_keys, term_keys = materialize_all(text_keys, term_keys)
    candidates = tiled_join(
        JoinSide(text_keys, "text"), JoinSide(term_keys, "term"), ["key"]
    )
    allowed_edits = f"if(length(text) <= 2, 0, if(length(text) <= 5, 1, {MAX_EDITS}))"
    return (
        candidates.selectExpr(
            "text", "term", f"levenshtein(text, term, {MAX_EDITS}) as edits"
        )
        .where(f"edits between 0 and {allowed_edits}")
        .distinct()
    )


def _deletion_variants_sql(column: str) -> str:
    """Build SQL for the strings formed by deleting up to ``MAX_EDITS`` characters."""
    variants = f"array({column})"
    for _ in range(MAX_EDITS):
        variants = f"""array_distinct(flatten(transform({variants}, variant -> transform(
            sequence(1, length(variant) + 1), place -> overlay(variant, '', place, 1)))))"""
    return variants


def _segment_keys_sql(column: str, tolerance: int) -> str:
    """Build SQL for the 'length:index:segment' blocking keys of a term's segments.

    The keys cover all terms whose length and segment offset differ from those in this string by up
    to ``tolerance``.
    """
    n_segments = MAX_EDITS + 1
    start = f"size * number div {n_segments}"
    end = f"size * (number + 1) div {n_segments}"
    segment = (
        f"substr({column}, int(greatest({start} + shift, 0)) + 1, int({end} - {start}))"
    )
    return f"""flatten(flatten(
        transform(sequence(length({column}) - {tolerance}, length({column}) + {tolerance}), size ->
        transform(sequence(0, {n_segments - 1}), number ->
        transform(sequence(-{tolerance}, {tolerance}), shift ->
            concat_ws(':', size, number, {segment}))))))"""
