"""Read stop word lists and scored lexicons from text files."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.strings import ASCII_WHITESPACE
from foresift.operators.bounded import local_table


def parse_word_lines(
    lines_df: DataFrame, line_col: str, comment: str = ";"
) -> DataFrame:
    """Parse a ``word`` from each line, stripping comments and whitespace and dropping blanks."""
    word = F.trim(F.substring_index(line_col, comment, 1), F.lit(ASCII_WHITESPACE))
    return lines_df.select(word.alias("word")).filter(F.col("word") != "")


def read_word_file(spark: SparkSession, path: str, comment: str = ";") -> DataFrame:
    """Read a headerless file with one ``word`` per line, skipping comments and blank lines."""
    return parse_word_lines(spark.read.text(path), "value", comment)


def read_scored_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated lexicon with a ``word`` and an integer ``score`` per line."""
    return spark.read.csv(path, schema="word string, score int", sep="\t", quote="")


def load_default_stop_words(spark: SparkSession, language: str) -> DataFrame:
    """Return Spark's built-in stop words for a language, such as "portuguese"."""
    words = StopWordsRemover.loadDefaultStopWords(language)
    return local_table(spark, [(word,) for word in words], "word string")
