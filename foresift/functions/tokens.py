"""Column expressions for tokenizing text and cleaning token arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foresift.functions.strings import ASCII_WHITESPACE, WORD_CHARACTER, literal_pattern

# Apostrophes and periods inside a word do not split it: "don't", "3.14". The quantifiers are
# possessive so that a very long word cannot overflow the regex engine's stack.
WORD_PATTERN = f"{WORD_CHARACTER}++(?:['’.]{WORD_CHARACTER}++)*+"


def array_or_empty(array: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array, F.array())


def words(text: Column) -> Column:
    """Tokenize into lowercase words without punctuation. Null text yields an empty array."""
    return array_or_empty(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0))


def whitespace_tokens(text: Column) -> Column:
    """Lowercase the text and split on each ASCII whitespace character.

    Like MLlib's ``Tokenizer``, this keeps punctuation and empty tokens, except trailing empty
    ones. Unlike ``Tokenizer``, it returns an empty array for null or empty text.
    """
    trimmed = F.rtrim(text, F.lit(ASCII_WHITESPACE))
    return array_or_empty(F.when(trimmed != "", F.split(F.lower(trimmed), r"\s")))


def split_tokens(text: Column, separator: str) -> Column:
    """Split on a literal separator, keeping case and empty tokens. Null yields an empty array."""
    return array_or_empty(F.split(text, literal_pattern(separator)))


def strip_token_digits(tokens: Column) -> Column:
    """Remove Unicode decimal digits from each token."""
    return F.transform(tokens, lambda token: F.regexp_replace(token, r"\p{Nd}+", ""))


def drop_short_tokens(tokens: Column, min_length: int = 3) -> Column:
    """Drop tokens shorter than ``min_length`` code points."""
    return F.filter(tokens, lambda token: F.length(token) >= min_length)
