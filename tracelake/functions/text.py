"""Text column functions: character filtering and search tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by `strip_emoji`: U+0000, tab, LF, CR, U+0020-U+D7FF and
# U+E000-U+FFFD. Everything else, including every character above U+FFFF, goes.
_NOT_KEPT = r"[^\x{0}\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}]"

# One token per Han character, or one per maximal run of other letters and digits.
_TOKEN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_emoji(text: Column | str) -> Column:
    """Removes characters outside the kept ranges; null stays null."""
    return F.regexp_replace(_col(text), _NOT_KEPT, "")


def tokenize(text: Column | str) -> Column:
    """Lower-cases by Unicode rules and cuts text into tokens in order.

    Each Han character is a token, and each maximal run of other letters and
    digits is one; everything else separates tokens. Null or empty text gives
    an empty array. Documents and queries use the same rule.
    """
    t = F.lower(_col(text))
    return F.coalesce(F.regexp_extract_all(t, F.lit(_TOKEN), 0), F.array().cast("array<string>"))
