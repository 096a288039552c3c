"""Language identification from a document's text, HTML markup, URL and site-level priors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import iter_blocks, map_wide_rows, cache_per_worker
from marquee.llm.rows import row_key, filter_by_row_keys, unpack_row, schema_with_row
from marquee.llm.text_likelihood import TextModel
from marquee.operators.joins import lookup_join
from marquee.runtime import materialize, repartition_if_small

# Country-code TLDs whose sites are mostly in one language, keyed by that language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?\bcontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^<>]*>|&#?\w+;"
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Ordered from least to most specific.
_URL_LEVELS = ("suffix", "domain", "host")


class FusionSettings(NamedTuple):
    """Evidence weights and the minimum posterior probability for accepting a language.

    A declared language and a country-code TLD each multiply the odds of their language. At each
    level of the URL hierarchy, the parent level's prior counts as ``prior_strength`` documents.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 4.0
    prior_strength: float = 10.0
    min_confidence: float = 0.5


def extract_declared_language(markup: Column) -> Column:
    """Return the lower-case primary language declared in the HTML, or null if there is none."""
    matches = (
        F.nullif(F.regexp_extract(markup, pattern, 1), F.lit(""))
        for pattern in _DECLARED_LANGUAGE_PATTERNS
    )
    return F.lower(F.coalesce(*matches))


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract ``page_id, text, address, declared`` from pages (``page_id``, ``url``, ``html``)."""
    return pages.select(
        "page_id",
        F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        F.col("url").alias("address"),
        extract_declared_language(F.col("html")).alias("declared"),
    )


def extract_document_evidence(docs: DataFrame, *ids: Column | str) -> DataFrame:
    """Return ``ids`` and ``text, address, declared`` for plain documents.

    The ``source`` column is used as the address.
    """
    return docs.select(
        *ids,
        "text",
        F.col("source").alias("address"),
        F.lit(None).cast("string").alias("declared"),
    )


def identify_languages(
    evidence: DataFrame,
    model: TextModel,
    ids: Sequence[str] = ("doc_id",),
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Predict the language of each row of ``evidence`` (``text``, ``address``, ``declared``).

    Returns the ``ids`` columns and ``language, confidence, accepted``.

    The posterior is the product of the text likelihood, the odds from the declared language and
    the TLD, and the host prior. That prior is estimated from the host's other documents, smoothed
    towards the rest of its domain, then its TLD, then the corpus. An address is a URL or a bare
    host; rows without one are grouped as a single host. A null declared language is ignored.

    A row is rejected if its language is undetermined or its confidence is below ``min_confidence``.
    Null texts and texts without letters are undetermined, with confidence 0. Ties are broken
    alphabetically. Duplicate rows each contribute to the priors and each get a result.
    """
    shared_model = cache_per_worker(evidence.sparkSession, TextModel, *model)
    host = F.regexp_extract(F.lower(F.coalesce("address", F.lit(""))), _HOST_PATTERN, 1)
    features = evidence.select(
        F.struct(*ids).alias("row"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.substring_index(host, ".", -2).alias("domain"),
        host.alias("host"),
        "text",
        "declared",
    )
    scored = materialize(
        map_wide_rows(
            repartition_if_small(features),
            partial(_compute_row_posteriors, model=shared_model, settings=settings),
            schema_with_row(
                features, "suffix string, domain string, host string, own array<double>"
            ),
        )
    )

    def sum_votes(
        df: DataFrame, input_col: str, output_col: str, *group_cols: str
    ) -> DataFrame:
        sums = [F.sum(F.col(input_col)[i]) for i in range(len(model.languages))]
        return df.groupBy(*group_cols).agg(F.array(sums).alias(output_col))

    site_votes = host_votes = materialize(
        sum_votes(scored, "own", "host_votes", *_URL_LEVELS)
    )
    for level in ("domain", "suffix"):
        site_votes = lookup_join(
            site_votes,
            sum_votes(host_votes, "host_votes", f"{level}_votes", level),
            level,
        )
    corpus_votes = np.array(
        [
            votes or 0.0
            for votes in sum_votes(host_votes, "host_votes", "votes").first()[0]
        ]
    )
    predictions = lookup_join(scored, site_votes, _URL_LEVELS).mapInArrow(
        partial(
            _fuse_evidence,
            languages=model.languages,
            overall=corpus_votes,
            settings=settings,
        ),
        schema_with_row(
            features, "language string, confidence double, accepted boolean"
        ),
    )
    return unpack_row(
        predictions,
        {name: F.col(name) for name in ("language", "confidence", "accepted")},
    )


def drop_unidentified(
    docs: DataFrame, model: TextModel, settings: FusionSettings = FusionSettings()
) -> DataFrame:
    """Keep the rows of ``docs`` (``doc_id``, ``text``, ``source``, ...) with an accepted language."""
    key = row_key(docs["doc_id"], docs["text"], docs["source"])
    predictions = identify_languages(
        extract_document_evidence(docs, key.alias("key")), model, ["key"], settings
    )
    return filter_by_row_keys(
        docs, key, predictions.where("not accepted").select("key"), keep=False
    )


def _compute_row_posteriors(
    batches: Iterable[pa.RecordBatch],
    model: Callable[[], TextModel],
    settings: FusionSettings,
) -> Iterator[pa.RecordBatch]:
    """Compute each row's vote: its posterior under a uniform prior, or zeros if it has no letters."""
    languages = model().languages
    language_by_suffix = {
        suffix: lang
        for lang, suffixes in COUNTRY_SUFFIXES.items()
        for suffix in suffixes
    }

    def one_hot_encode(labels: pa.Array) -> np.ndarray:
        """One-hot encode languages. Unknown languages map to undetermined, and nulls to zeros."""
        indices = pc.index_in(labels, pa.array(languages)).fill_null(len(languages) - 1)
        return (
            np.eye(len(languages))[indices.to_numpy()]
            * labels.is_valid().to_numpy(False)[:, None]
        )

    for block in iter_blocks(batches):
        log_odds, has_letters = model().log_likelihoods(block["text"])
        suffix_languages = pa.array(
            map(language_by_suffix.get, block["suffix"].to_pylist()), pa.string()
        )
        log_odds += np.log(settings.declared_odds) * one_hot_encode(block["declared"])
        log_odds += np.log(settings.suffix_odds) * one_hot_encode(suffix_languages)
        posteriors = _normalise_rows(
            np.exp(log_odds - log_odds.max(axis=1, keepdims=True))
        )
        row_votes = pa.array(list(posteriors * has_letters[:, None]))
        yield block.select(["row", *_URL_LEVELS]).append_column("own", row_votes)


def _fuse_evidence(
    batches: Iterable[pa.RecordBatch],
    languages: list[str],
    overall: np.ndarray,
    settings: FusionSettings,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vote_cols = [*(f"{level}_votes" for level in _URL_LEVELS), "own"]
        votes = [
            overall,
            *(
                batch[col].flatten().to_numpy().reshape(len(batch), -1)
                for col in vote_cols
            ),
        ]
        prior = np.full(len(languages), 1 / len(languages))
        # Subtract each child level's votes from its parent's to avoid double counting.
        for parent_votes, child_votes in zip(votes, votes[1:]):
            prior = _normalise_rows(
                np.maximum(parent_votes - child_votes, 0)
                + settings.prior_strength * prior
            )
        posterior = _normalise_rows(prior * votes[-1])
        confidence = posterior.max(axis=1)
        best_idx = np.where(
            confidence > 0, posterior.argmax(axis=1), len(languages) - 1
        )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "language": pa.array(languages).take(best_idx),
                "confidence": confidence,
                "accepted": (best_idx < len(languages) - 1)
                & (confidence >= settings.min_confidence),
            }
        )


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / np.maximum(
        weights.sum(axis=1, keepdims=True), np.finfo(float).tiny
    )
