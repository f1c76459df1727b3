"""Column expressions for text and ID columns."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    sha2,
    translate,
    unhex,
    when,
)

_WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # For pure ASCII text, ``lower`` is equivalent and much faster.
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(_WORD)).cast("long")


def has_words(text: Column | str) -> Column:
    """Check whether ``word_count`` would be positive, stopping at the first word."""
    return null_to_empty(text).rlike(_WORD)


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 text, treating null as empty."""
    return unhex(sha2(null_to_empty(text), 256))


def in_fold(key: str, fold: int, num_folds: int) -> Column:
    """Check whether the key's string CRC-32 modulo ``num_folds`` equals ``fold``; false for null."""
    return (crc32(col(key).cast("string")) % num_folds).eqNullSafe(fold)
