"""CSV files in the standard dialect: comma separators, doubled quotes, quoted line breaks."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.operators.columns import conform, union_splits
from foresift.operators.inference import infer_types
from foresift.operators.ranking import with_row_number
from foresift.session import materialize_as_parquet
from foresift.sources.files import needs_splitting, list_input_paths, shorten_path
from foresift.sources.records import scan_lines, scan_records

# By default, Spark escapes with a backslash and trims whitespace on write.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Maps raw export headers that are SQL keywords to safe column names.
HEADER_ALIASES = {"desc": "description", "default": "defaulted"}

# A file without line feeds reads as a single line, too long to collect for header inspection.
MAX_HEADER_CHARS = 1 << 20
_HEADER_NAME_PATTERN = r'(?:[^",\r]+|"[^",\r]+")'
_SIMPLE_HEADER_RE = re.compile(
    rf"({_HEADER_NAME_PATTERN}(?:,{_HEADER_NAME_PATTERN})*)\r?"
)


def build_string_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema in which every column is a nullable string."""
    return ", ".join(f"`{name}` string" for name in columns)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    aliases: Mapping[str, str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header, inferring types unless a schema is given.

    Schema columns are matched by header name, and all files must have the same header. The first
    schema column is the key and is required. Other missing columns, and values that cannot be
    cast to their type, are null.

    Files larger than ``spark.sql.files.maxPartitionBytes`` are split across tasks. With
    ``multi_line``, finding their record boundaries requires a shuffle. Well-formed files give the
    same result either way; for files with stray quotes, ``read_records`` loses the least data.
    """
    header_names = (
        _read_simple_header(spark, path)
        if multi_line and needs_splitting(spark, [path])
        else None
    )
    if header_names:
        df = _parse_with_header_check(scan_records(spark, [path]), header_names)
    else:
        options = {
            "header": True,
            "enforceSchema": False,
            "multiLine": multi_line,
            **CSV_DIALECT,
        }
        df = spark.read.options(**options).csv(path)
    df = df.withColumnsRenamed(dict(aliases or {}))
    if schema is None:
        return infer_types(materialize_as_parquet(df) if header_names else df)[0]
    typed_df = conform(df, schema)
    if typed_df.columns[0] not in df.columns:
        raise ValueError(f"The files at {path} have no column {typed_df.columns[0]}.")
    return typed_df


def read_dataset_splits(
    spark: SparkSession, paths: Mapping[str, str], schema: str, multi_line: bool = True
) -> DataFrame:
    """Read one set of CSV files per split, such as "train" and "test", into one table."""
    return union_splits(
        {
            name: read_csv(spark, paths[name], schema, HEADER_ALIASES, multi_line)
            for name in paths
        }
    )


def read_headerless(
    spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Read a file of any size, or a folder, as string columns. Only empty lines are skipped."""
    scan_fn = scan_records if multi_line else scan_lines
    return (
        scan_fn(spark, list_input_paths(spark, path))
        .select(_fields(len(columns)))
        .toDF(*columns)
    )


def read_with_row_ids(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    id_col: str,
    multi_line: bool = False,
) -> DataFrame:
    """Read like ``read_headerless``, adding a unique row ID as ``id_col``.

    With ``multi_line``, IDs are consecutive from 0 in file order. Otherwise they are assigned
    within each partition, which leaves gaps between partitions but avoids a shuffle.
    """
    if not multi_line:
        lines = read_headerless(spark, path, columns)
        return lines.select(F.monotonically_increasing_id().alias(id_col), "*")
    records = materialize_as_parquet(scan_records(spark, list_input_paths(spark, path)))
    with_positions = records.select("uri", "position.*", "record")
    numbered = with_row_number(with_positions, ["uri", "split_start", "line_no"])
    return numbered.select(F.col("row_no") - 1, _fields(len(columns))).toDF(
        id_col, *columns
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read files of any size, including hidden ones, with the output of ``split_into_records``."""
    records = scan_records(spark, list_input_paths(spark, folder))
    return records.select(
        shorten_path(F.col("uri")).alias("file_path"), "record", "is_first"
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, each with a header."""
    df.write.options(header=True, **CSV_DIALECT).csv(path)


def parse_csv_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each raw ``record`` and append its ``columns`` as strings, with empty fields null.

    ``ragged`` flags records with too few or too many fields.
    """
    options = {"columnNameOfCorruptRecord": "_ragged", **CSV_DIALECT}
    fields = F.from_csv("record", build_string_schema([*columns, "_ragged"]), options)
    # Expanding with a generator stops downstream filters from re-parsing a record for each field.
    parsed = records.select("*", F.inline(F.array(fields)))
    return parsed.withColumn("ragged", F.col("_ragged").isNotNull()).drop("_ragged")


def parse_fields_by_position(records: DataFrame) -> DataFrame:
    """Materialize records and parse them into string columns named by the first file's header.

    Other files' headers are ignored. Extra fields are dropped and missing ones are null.
    """
    materialized = materialize_as_parquet(records)
    header = materialized.filter("is_first").orderBy("file_path").limit(1)
    n_commas = F.regexp_count(
        F.regexp_replace("record", '(?<![^,])("[^"]*")+', ""), F.lit(",")
    )
    if (count_row := header.select(n_commas).first()) is None:
        return materialized.select()
    fields = _fields(count_row[0] + 1)
    names = [name or "" for name in header.select(fields).first()]
    return materialized.filter("not is_first").select(fields).toDF(*names)


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append the column position to names that are empty or duplicated, ignoring case."""
    counts = Counter(name.lower() for name in [*names, ""])
    renamed = [
        f"{name}_{i}" if counts[name.lower()] > 1 else name
        for i, name in enumerate(names, 1)
    ]
    return renamed if renamed == list(names) else deduplicate_column_names(renamed)


def _fields(n_fields: int) -> Column:
    schema = build_string_schema([f"field_{i}" for i in range(n_fields)])
    return F.inline(F.array(F.from_csv("record", schema, CSV_DIALECT)))


def _read_simple_header(spark: SparkSession, path: str) -> list[str] | None:
    """Return the header's column names, or None if the files need Spark's whole-file CSV reader.

    That reader handles unusual and duplicate names, bare carriage return line endings, and
    partition columns.
    """
    lines = spark.read.text(path, lineSep="\n")
    [line] = lines.select(F.left("value", F.lit(MAX_HEADER_CHARS))).first() or [""]
    if len(lines.columns) > 1 or not (
        header_match := _SIMPLE_HEADER_RE.fullmatch(line)
    ):
        return None
    names = header_match[1].replace('"', "").split(",")
    return (
        names
        if len(line) < MAX_HEADER_CHARS and deduplicate_column_names(names) == names
        else None
    )


def _parse_with_header_check(records: DataFrame, names: list[str]) -> DataFrame:
    parsed = records.select("uri", "is_first", _fields(len(names)))
    fields = parsed.columns[2:]
    mismatch_error = F.raise_error(
        F.concat(F.lit("The header differs from the others in "), "uri")
    )
    is_header = F.when(F.array(*fields) == F.lit(names), True).otherwise(mismatch_error)
    return parsed.filter(F.when(parsed.is_first, ~is_header).otherwise(True))[
        fields
    ].toDF(*names)
