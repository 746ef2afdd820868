"""Text expressions for keyword matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by cleaning: Unicode letters and decimal digits. Everything else (spaces,
# punctuation, symbols, noise characters such as $ # * ! -) is removed from texts and keywords.
NOISE_PATTERN = r"[^\p{L}\p{Nd}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text) -> Column:
    """The text without white space of any kind at its ends."""
    return F.btrim(_col(text), F.lit(" \t\n\x0b\f\r"))


def clean_text(text, noise_pattern: str = NOISE_PATTERN) -> Column:
    """Remove noise characters. Case and Unicode forms are kept, so matching stays exact."""
    return F.regexp_replace(_col(text), noise_pattern, "")


def occurrences(text, word) -> Column:
    """Number of start positions where ``word`` occurs in ``text``, overlaps included.

    'aa' occurs twice in 'aaa'. A zero-width lookahead finds every start position; the word is
    quoted so it is always matched literally.
    """
    pattern = F.concat(F.lit("(?=\\Q"), F.regexp_replace(_col(word), r"\\E", r"\\E\\\\E\\Q"), F.lit("\\E)"))
    return F.regexp_count(_col(text), pattern)
