"""Word splitting, tokens and hashing as native Spark expressions.

White space follows Python's ``str.split()``: Unicode white space plus the
information separators U+001C to U+001F.  A word is a maximal run of other
characters, so punctuation stays inside words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One word: a maximal run of characters that are not Unicode white space
# (Java's (?U)\s) and not U+001C..U+001F.
WORD_PATTERN = r"(?U)[^\s\x{1c}-\x{1f}]+"
# A character that is not white space in the sense above.
VISIBLE_CHAR_PATTERN = r"(?U)[^\s\x{1c}-\x{1f}]"


def words(text: Column) -> Column:
    """Array of words of ``text``; empty array for empty text, null for null."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lower_words(text: Column) -> Column:
    """Lower-cased words; lower-case once, then split (same result, one pass)."""
    return words(F.lower(text))


def has_visible_char(text: Column) -> Column:
    """True when ``text`` holds at least one non-white-space character."""
    return text.rlike(VISIBLE_CHAR_PATTERN)
