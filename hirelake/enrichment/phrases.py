"""Key phrase extraction by splitting on stop words and punctuation (RAKE; Rose et al., 2010)."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.text import LETTERS_AND_DIGITS, replace_non_alphabet_chars

MAX_PHRASES_PER_TEXT = 10

BASIC_STOP_WORDS = tuple(
    """a after an and are around as at for has in is of on or our the to we will with you
    your""".split()
)
ENGLISH_STOP_WORDS = BASIC_STOP_WORDS + tuple(
    """about all also any be been but by can do each from have if into it its may more most must
    never no not one other over should so such than that their them these they this those through
    up us was were what when where which while who within would""".split()
)

# Matches a hyphen that is not between two word characters. Assumes other punctuation is replaced.
_DANGLING_HYPHEN_PATTERN = "-(?:(?<![^ -]-)|(?![^ -]))"


def key_phrases(
    text: Column | str,
    stop_words: Collection[str] = BASIC_STOP_WORDS,
    limit: int = MAX_PHRASES_PER_TEXT,
) -> Column:
    """Return distinct lowercase phrases, ordered by descending word count and then by position.

    A word is a sequence of letters and digits that may contain single internal hyphens.
    """
    delimited_text = replace_non_alphabet_chars(text, rf"{LETTERS_AND_DIGITS}\-", " | ")
    delimited_text = F.lower(
        F.regexp_replace(delimited_text, _DANGLING_HYPHEN_PATTERN, " | ")
    )
    lowercase_stop_words = [word.lower() for word in stop_words]
    tokens = F.transform(
        F.array_remove(F.split(delimited_text, " "), ""),
        lambda word: F.when(word.isin(lowercase_stop_words), "|").otherwise(word),
    )
    candidates = F.transform(
        F.split(F.array_join(tokens, " "), r"\|"), lambda phrase: F.trim(phrase)
    )
    valid_phrases = F.filter(
        F.array_distinct(candidates),
        lambda phrase: F.length(phrase).between(1, schemas.MAX_NAME_LENGTH),
    )
    sortable_phrases = F.transform(
        valid_phrases,
        lambda phrase, position: F.struct(
            -F.size(F.split(phrase, " ")), position, phrase.alias("phrase")
        ),
    )
    return F.slice(F.sort_array(sortable_phrases), 1, limit)["phrase"]


def with_key_phrases(
    frame: DataFrame,
    text_column: str,
    stop_words: Collection[str] = BASIC_STOP_WORDS,
    limit: int = MAX_PHRASES_PER_TEXT,
) -> DataFrame:
    """Add a ``key_phrases`` column extracted from ``text_column``."""
    return frame.withColumn("key_phrases", key_phrases(text_column, stop_words, limit))
