"""Text tokenisation helpers."""

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character classes, without the enclosing brackets.
LETTERS = r"\p{L}"
LETTERS_AND_DIGITS = r"\p{L}\p{Nd}"

# Fast path: Java matches an explicit ASCII class several times faster than a Unicode class.
_ASCII_RUN_PATTERN = f"[{ascii_letters} ]*"


def find_all_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping matches of a pattern, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def replace_non_alphabet_chars(
    text: Column | str, alphabet: str, replacement: str
) -> Column:
    """Replace each non-space character outside ``alphabet``, and append ``replacement`` too."""
    return F.regexp_replace(
        text, f"(?s)({_ASCII_RUN_PATTERN}[{alphabet} ]*).?", f"$1{replacement}"
    )


def words(text: Column | str, alphabet: str = LETTERS_AND_DIGITS) -> Column:
    """Tokenise text into lowercase words, each a maximal run of ``alphabet`` characters.

    Separators are replaced with spaces first, because lowercasing can expand one letter into a
    letter and a combining mark.
    """
    return F.array_remove(
        F.split(F.lower(replace_non_alphabet_chars(text, alphabet, " ")), " "), ""
    )
