"""Input configuration and table loaders for jobs.

Every job takes a ``Source``: either a data directory that stores each table as
``<name>.parquet``, or an ``Inputs`` object, which can override individual tables with raw files.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.operators.columns import conform
from foresift.operators.words import build_signed_lexicon
from foresift.session import materialize
from foresift.sources.delimited import read_csv, read_with_row_ids, read_dataset_splits
from foresift.sources.exports import read_delimited
from foresift.sources.files import read_files
from foresift.sources.schemas import SCHEMAS
from foresift.sources.word_lists import (
    load_default_stop_words,
    read_scored_lexicon,
    read_word_file,
    parse_word_lines,
)

CATALOG_EXPORT_COLUMNS = (
    "product_id",
    "supplier_id",
    "name",
    "category",
    "description",
    "features",
)
NEWS_EXPORT_COLUMNS = ("title", "body", "published")
STOP_WORD_LIST_NAMES = {"english": "stop_en", "portuguese": "stop_pt"}


def _path_field(description: str) -> str | None:
    return field(default=None, metadata={"help": description})


@dataclass(frozen=True)
class Inputs:
    """Input paths for a job. Inputs without an explicit path are read from ``tables``."""

    tables: str | None = _path_field("data folder with one <name>.parquet per table")
    train: str | None = _path_field(
        "CSV files of training campaigns or loan applications"
    )
    test: str | None = _path_field(
        "CSV files of the campaigns or loan applications to predict"
    )
    catalog: str | None = _path_field(
        "catalog export: six fields separated by semicolons"
    )
    news: str | None = _path_field(
        "news export: title, body and time, separated by commas"
    )
    files: str | None = _path_field(
        "folder of delivered files, for the jobs that ingest them"
    )
    regions: str | None = _path_field(
        "CSV file with the columns country and region_name"
    )
    positive: str | None = _path_field("positive words, one per line")
    negative: str | None = _path_field("negative words, one per line")
    graded: str | None = _path_field("graded words: a word, a tab and a score per line")
    stop_words: str | None = _path_field("stop words, one per line")
    multi_line: bool = field(
        default=True,
        metadata={
            "help": "quoted CSV fields may hold line breaks; if not, reading is quicker"
        },
    )

    @classmethod
    def of(cls, source: "Source") -> "Inputs":
        """Convert a data directory path to ``Inputs``, returning existing instances unchanged."""
        return source if isinstance(source, Inputs) else cls(tables=str(source))


Source = str | Inputs


def load_table(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Load a table with its declared schema."""
    inputs = Inputs.of(source)
    schema = SCHEMAS[table_name]
    split_paths = {
        split: path for split in ("train", "test") if (path := getattr(inputs, split))
    }
    if table_name in ("campaigns", "credit_applications") and split_paths:
        return read_dataset_splits(spark, split_paths, schema, inputs.multi_line)
    if table_name == "catalog_products" and inputs.catalog:
        return conform(
            read_delimited(spark, inputs.catalog, CATALOG_EXPORT_COLUMNS, ";"), schema
        )
    if table_name == "news_articles" and inputs.news:
        articles_df = read_with_row_ids(
            spark, inputs.news, NEWS_EXPORT_COLUMNS, "article_id", inputs.multi_line
        )
        return materialize(conform(articles_df, schema))
    if table_name == "country_regions" and inputs.regions:
        return read_csv(spark, inputs.regions, schema)
    if not inputs.tables:
        raise ValueError(
            f"The job needs {table_name}: give a data folder, or files to read it from."
        )
    return spark.read.schema(schema).parquet(f"{inputs.tables}/{table_name}.parquet")


def load_files(spark: SparkSession, source: Source, kind: str) -> DataFrame:
    """Load raw files from the ``files`` directory if set, else from ``source_files`` by ``kind``."""
    if directory := Inputs.of(source).files:
        return read_files(spark, directory)
    source_files_df = load_table(spark, source, "source_files")
    return source_files_df.filter(F.col("folder") == kind).select(
        "file_path", "file_bytes"
    )


def _load_word_list(spark: SparkSession, source: Source, list_name: str) -> DataFrame:
    word_lists_df = load_table(spark, source, "word_lists")
    return word_lists_df.filter(F.col("list_name") == list_name).select(
        F.col("entry").alias("word"), "score"
    )


def load_stop_words(
    spark: SparkSession, source: Source, language: str = "english"
) -> DataFrame:
    """Load the stop words for a language, falling back to Spark's built-in list."""
    inputs = Inputs.of(source)
    if inputs.stop_words:
        return read_word_file(spark, inputs.stop_words)
    if inputs.tables:
        return _load_word_list(spark, inputs, STOP_WORD_LIST_NAMES[language]).select(
            "word"
        )
    return load_default_stop_words(spark, language)


def load_scored_lexicon(spark: SparkSession, source: Source) -> DataFrame:
    """Load the sentiment lexicon that scores each ``word`` from -5 to 5."""
    path = Inputs.of(source).graded
    return (
        read_scored_lexicon(spark, path)
        if path
        else _load_word_list(spark, source, "graded")
    )


def load_opinion_lexicon(spark: SparkSession, source: Source) -> DataFrame:
    """Load the positive and negative word lists as a single lexicon scored +1 and -1."""

    def load_opinion_words(polarity: str) -> DataFrame:
        if path := getattr(Inputs.of(source), polarity):
            return read_word_file(spark, path)
        return parse_word_lines(_load_word_list(spark, source, polarity), "word")

    return build_signed_lexicon(
        load_opinion_words("positive"), load_opinion_words("negative")
    )
