"""Stop word removal, word counts and lexicon-based sentiment.

Stop word tables have a ``word`` column; lexicons also have ``score``. These lookup tables are
broadcast only if small enough. Larger ones use a join that avoids skew on frequent words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.functions.stemming import stem_tokens
from foresift.functions.strings import concat_text, extract_word
from foresift.functions.tokens import (
    drop_short_tokens,
    split_tokens,
    strip_token_digits,
    words,
)
from foresift.operators.columns import drop_missing
from foresift.operators.joins import join_lookup
from foresift.operators.lookups import look_up_tokens


def explode_words(
    df: DataFrame, text: Column, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per lowercased ``word`` in the text, along with ``keep_cols``."""
    return df.select(*keep_cols, F.explode(words(text)).alias("word"))


def drop_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose ``word`` is a stop word."""
    lookup = stop_words.select("word", F.lit(True).alias("_stop")).distinct()
    return join_lookup(tokens, lookup, "word").filter(F.isnull("_stop")).drop("_stop")


def remove_stop_words(
    df: DataFrame, tokens: Column, stop_words: DataFrame, output_col: str = "tokens"
) -> DataFrame:
    """Add ``output_col``: the tokens without stop words, preserving order and duplicates."""
    lookup = stop_words.select("word", F.lit(True)).distinct()
    filtered_tokens = F.filter(output_col, lambda x: x["value"].isNull())["token"]
    return look_up_tokens(df, tokens, lookup, output_col).withColumn(
        output_col, filtered_tokens
    )


def token_set_difference(
    df: DataFrame, tokens: Column, stop_words: DataFrame, output_col: str = "tokens"
) -> DataFrame:
    """Add ``output_col``: the distinct tokens without stop words, in order of first occurrence."""
    return remove_stop_words(df, F.array_distinct(tokens), stop_words, output_col)


def extract_slug_terms(
    df: DataFrame, slug_col: str, stop_words: DataFrame, output_col: str = "terms"
) -> DataFrame:
    """Stem a hyphenated slug's distinct tokens, removing stop words, digits and short stems."""
    tokenized = token_set_difference(
        df, split_tokens(F.col(slug_col), "-"), stop_words, output_col
    )
    terms = drop_short_tokens(stem_tokens(strip_token_digits(F.col(output_col))))
    return tokenized.withColumn(output_col, terms)


def word_frequency(df: DataFrame, text_col: str, stop_words: DataFrame) -> DataFrame:
    """Count words as ``n``, after dropping stop words and extracting each word's a-z part.

    Supports both batch and streaming DataFrames.
    """
    filtered = drop_stop_words(explode_words(df, F.col(text_col)), stop_words)
    normalized = drop_missing(
        filtered.withColumn("word", extract_word(F.col("word"))), "word"
    )
    return normalized.groupBy("word").agg(F.count("*").alias("n"))


def build_signed_lexicon(positive: DataFrame, negative: DataFrame) -> DataFrame:
    """Union positive (+1) and negative (-1) word lists into a lexicon, keeping duplicates."""
    return positive.select("word", F.lit(1).alias("score")).unionByName(
        negative.select("word", F.lit(-1).alias("score"))
    )


def _build_word_lookup(lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Merge the lexicon and stop words into one ``entry`` per word, summing duplicates' scores."""
    entries = lexicon.select("word", "score", F.lit(False).alias("stop")).unionByName(
        stop_words.select("word", F.lit(True).alias("stop")), allowMissingColumns=True
    )
    entry = F.struct(F.sum("score").alias("score"), F.bool_or("stop").alias("stop"))
    return entries.groupBy("word").agg(entry.alias("entry"))


def _word_score(entry: Column) -> Column:
    """Return a word's score: 0 if not in the lexicon, null for a stop word even if it has one."""
    return F.when(~entry["stop"].eqNullSafe(True), F.coalesce(entry["score"], F.lit(0)))


def score_words(
    tokens: DataFrame, lexicon: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Drop stop words and add each remaining word's lexicon ``score``, defaulting to 0."""
    joined = join_lookup(tokens, _build_word_lookup(lexicon, stop_words), "word")
    return drop_missing(
        joined.withColumn("score", _word_score(F.col("entry"))).drop("entry"), "score"
    )


def sentiment_by_word(
    df: DataFrame,
    key: str,
    text_cols: Sequence[str],
    lexicon: DataFrame,
    stop_words: DataFrame,
) -> DataFrame:
    """Return the count ``n`` and total ``sentiment`` per document and word."""
    scored = score_words(
        explode_words(df, concat_text(*text_cols), [key]), lexicon, stop_words
    )
    aggregates = (F.count("*").alias("n"), F.sum("score").alias("sentiment"))
    return scored.groupBy(key, "word").agg(*aggregates)


def add_sentiment(
    df: DataFrame, text_cols: Sequence[str], lexicon: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Add ``sentiment``, the sum of word scores in ``text_cols``; null if all are stop words."""
    lookup = _build_word_lookup(lexicon, stop_words)
    null_score = F.lit(None).cast(lookup.schema["entry"].dataType["score"].dataType)

    def add_score(acc: Column, x: Column) -> Column:
        score = _word_score(x["value"])
        return F.coalesce(acc + score, acc, score)

    joined = look_up_tokens(df, words(concat_text(*text_cols)), lookup, "sentiment")
    return joined.withColumn(
        "sentiment", F.aggregate("sentiment", null_score, add_score)
    )
