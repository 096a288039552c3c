"""Text trimming, tokenization and hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = "|"

_TRIM_CHARS = "".join(map(chr, range(0x21)))
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_GENRE_TOKEN_PATTERN = r"[^|\s]+"


def trim_whitespace(text: Column | str) -> Column:
    """Strip spaces and control characters (U+0000 to U+0020) from both ends."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def tokenize_words(text: Column | str) -> Column:
    """Extract lowercase runs of Unicode letters and numbers, keeping duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def tokenize_genres(genres: Column | str) -> Column:
    """The lower-cased pieces between bars and white space: 'Science fiction' gives two."""
    return F.regexp_extract_all(F.lower(genres), F.lit(_GENRE_TOKEN_PATTERN), 0)


def split_on_commas(text: Column | str) -> Column:
    """Split on commas and drop trailing empty fields. Whitespace is preserved."""
    stripped = F.rtrim(text, F.lit(","))
    return F.when(stripped != "", F.split(stripped, ",")).otherwise(F.array())


def name_hash(name: Column | str) -> Column:
    """Derive a uid from a name: the signed 32-bit, base-31 hash of its UTF-16 code units."""
    code_units = F.regexp_extract_all(
        F.hex(F.encode(name, "UTF-16BE")), F.lit(".{4}"), 0
    )
    return F.aggregate(
        code_units,
        F.lit(0).cast("bigint"),
        lambda acc, code_unit: (acc * 31 + F.conv(code_unit, 16, 10).cast("bigint"))
        % 2**32,
        lambda acc: (acc + 2**31) % 2**32 - 2**31,
    )
