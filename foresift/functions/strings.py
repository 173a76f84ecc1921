"""Column expressions for text metrics and text cleaning."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Java's \w matches ASCII only, so the Unicode classes are listed explicitly.
WORD_CHARACTER = r"[\p{L}\p{M}\p{N}_]"
ASCII_WHITESPACE = " \t\n\v\f\r"


def literal_pattern(text: str) -> str:
    """Escape ``text`` for use as a literal in a Java regular expression."""
    return "".join(f"\\{char}" if char in r"\.^$|?*+()[]{}" else char for char in text)


def char_count(text: Column) -> Column:
    """Count code points."""
    return F.length(text)


def word_count(text: Column) -> Column:
    """Count runs of letters, marks, digits and underscores, so "don't" counts as two words."""
    return F.regexp_count(text, F.lit(f"{WORD_CHARACTER}+"))


def field_count(text: Column, separator: str) -> Column:
    """Count the fields delimited by ``separator``, including empty ones."""
    return F.array_size(F.split(text, literal_pattern(separator)))


def concat_text(*texts: Column | str, separator: str = " ") -> Column:
    """Concatenate strings with a separator, skipping nulls but keeping empty strings."""
    return F.concat_ws(separator, *texts)


def clean_text(text: Column) -> Column:
    """Remove double quotes, replace other non-alphanumerics with spaces, and halve space runs."""
    spaced = F.regexp_replace(F.replace(text, F.lit('"')), r"[^\p{L}\p{N}]", " ")
    return F.replace(spaced, F.lit("  "), F.lit(" "))


def extract_word(token: Column) -> Column:
    """Return the first run of lowercase ASCII letters and apostrophes, or null if there is none."""
    return F.regexp_substr(token, F.lit("[a-z']+"))


def is_true(text: Column) -> Column:
    """Check whether a boolean or string column equals "true", ignoring case."""
    return F.lower(text.cast("string")) == "true"


def parse_boolean(text: Column) -> Column:
    """Parse "true" or "false", ignoring case. Return null for any other value."""
    return F.when(F.lower(text).isin("true", "false"), is_true(text))


def _decompose(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, form="NFKD")


def strip_accents(text: Column) -> Column:
    """Apply Unicode NFKD normalization and remove non-ASCII characters.

    Ligatures are expanded; letters without a decomposition, such as "ß", are dropped.
    """
    return F.regexp_replace(
        F.arrow_udf(_decompose, StringType())(text), r"[^\x00-\x7F]+", ""
    )


def normalize_text(text: Column) -> Column:
    """Lowercase, strip accents and remove ASCII punctuation. Whitespace is preserved."""
    return F.regexp_replace(strip_accents(F.lower(text)), r"\p{Punct}+", "")
