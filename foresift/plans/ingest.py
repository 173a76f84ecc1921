"""Ingestion of raw CSV files into typed tables. Rerunning a job overwrites its tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.numbers import finite, flag
from foresift.functions.strings import parse_boolean
from foresift.functions.times import epoch_to_timestamp, parse_date, parse_time
from foresift.operators.inference import DECIMAL_PATTERN, INTEGER_PATTERN, infer_types
from foresift.operators.statistics import profile_columns
from foresift.plans.credit_features import DATES, RAW_NUMBERS, default_label
from foresift.session import materialize, ensure_min_partitions
from foresift.sources import delimited
from foresift.sources.inputs import (
    NEWS_EXPORT_COLUMNS,
    Inputs,
    Source,
    load_files,
    load_table,
)
from foresift.sources.outputs import resolve_output_dir
from foresift.sources.records import split_into_records
from foresift.sources.store import TableStore

CAMPAIGN_TIME_COLUMNS = ("deadline", "state_changed_at", "created_at", "launched_at")
CAMPAIGN_FIELDS = (
    *"project_id name description goal keywords disable_communication country currency".split(),
    *CAMPAIGN_TIME_COLUMNS,
    "final_status",
)
# Regex that each field must match unless it is empty.
CAMPAIGN_FORMATS = {
    "goal": DECIMAL_PATTERN,
    **dict.fromkeys(CAMPAIGN_TIME_COLUMNS, INTEGER_PATTERN),
    "final_status": "[01]",
}


def _overwrite_table(output_dir: str, table_name: str, df: DataFrame) -> DataFrame:
    store = TableStore(df.sparkSession, f"{output_dir}/{table_name}")
    store.replace(df)
    return store.read()


def _read_campaign_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    if inputs.files:
        return delimited.read_records(spark, inputs.files)
    return split_into_records(
        ensure_min_partitions(load_files(spark, inputs, "campaign_csv"))
    )


def _campaign_validation_error() -> Column:
    """Return the first validation error for a record of string fields, or null if it is valid."""
    error = F.when(F.col("ragged"), "number of fields").when(
        F.isnull("project_id"), "project_id"
    )
    for name, pattern in CAMPAIGN_FORMATS.items():
        error = error.when(~F.col(name).rlike(rf"\A{pattern}\z"), name)
    return error


def csv_profile(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Profile the size and inferred types of CSV files that have no declared schema."""
    return profile_columns(delimited.read_csv(spark, path, multi_line=multi_line))


def csv_inferred_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load CSV files into the "records" table with schema inference, and return a column report."""
    untyped = delimited.parse_fields_by_position(
        _read_campaign_records(spark, Inputs.of(source))
    )
    typed, report = infer_types(untyped)
    if typed.columns:
        renamed = typed.toDF(*delimited.deduplicate_column_names(typed.columns))
        _overwrite_table(resolve_output_dir(spark, output), "records", renamed)
    return report


def news_csv_ingest(
    spark: SparkSession, path: str, output: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Load a news export (a directory or one file of any size) and parse publication timestamps.

    Expects one article per line. Set ``multi_line`` if quoted fields may contain line breaks.
    """
    articles = delimited.read_headerless(spark, path, NEWS_EXPORT_COLUMNS, multi_line)
    typed = articles.withColumn("published_at", parse_time(F.col("published")))
    return _overwrite_table(resolve_output_dir(spark, output), "news_articles", typed)


def campaign_csv_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load campaign CSV files into a typed table, and quarantine invalid records."""
    raw = _read_campaign_records(spark, Inputs.of(source)).filter("not is_first")
    parsed = delimited.parse_csv_fields(raw, CAMPAIGN_FIELDS)
    records = materialize(parsed.withColumn("fault", _campaign_validation_error()))
    casts = {
        "goal": finite(F.col("goal").try_cast("double")),
        "disable_communication": parse_boolean(F.col("disable_communication")),
        **{
            name: epoch_to_timestamp(F.col(name).try_cast("long"))
            for name in CAMPAIGN_TIME_COLUMNS
        },
        "final_status": F.col("final_status").try_cast("int"),
    }
    valid = records.filter(F.isnull("fault")).select("file_path", *CAMPAIGN_FIELDS)
    invalid = records.filter(F.isnotnull("fault")).select(
        "file_path", "record", "fault"
    )
    output_dir = resolve_output_dir(spark, output)
    _overwrite_table(output_dir, "quarantine", invalid)
    return _overwrite_table(output_dir, "campaigns", valid.withColumns(casts))


def credit_csv_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Union the train and test loan application files into one table with parsed dates.

    The stored table keeps every source column; the result includes those most in need of review.
    """
    parsed_dates = {name: parse_date(F.col(name)) for name in DATES}
    bad_date_flags = (
        flag((F.col(name) != "") & date.isNull()) for name, date in parsed_dates.items()
    )
    typed = (
        load_table(spark, source, "credit_applications")
        .replace("", None)
        .withColumns({"label": default_label(), "bad_dates": sum(bad_date_flags)})
        .withColumns(
            {name: finite(F.col(name)) for name in ("score_5", *RAW_NUMBERS)}
            | parsed_dates
        )
    )
    stored = _overwrite_table(
        resolve_output_dir(spark, output), "credit_applications", typed
    )
    review_columns = (
        "real_state",
        "channel",
        "income",
        "risk_rate",
        *DATES,
        "bad_dates",
    )
    return stored.select("ids", "split", "label", *review_columns)
