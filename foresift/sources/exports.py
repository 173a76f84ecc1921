"""Readers for catalog exports: headerless delimited text, and files that hold one JSON array."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.times import epoch_to_utc
from foresift.session import materialize_as_parquet
from foresift.sources.array_pieces import split_json_arrays
from foresift.sources.delimited import build_string_schema
from foresift.sources.files import (
    decode_file_text,
    needs_splitting,
    list_input_paths,
    scan_files,
    input_file_path,
    split_bytes,
)
from foresift.sources.records import scan_text

# A backslash only escapes a quote; by default Spark would also collapse doubled backslashes.
_ESCAPE_OPTIONS = {"charToEscapeQuoteEscaping": "\N{REPLACEMENT CHARACTER}"}


def read_delimited(
    spark: SparkSession, folder: str, columns: Sequence[str], separator: str
) -> DataFrame:
    """Read delimited text as string columns, adding ``file_path`` and an ``exported_at`` timestamp.

    No header is skipped. Empty and missing fields are null and extra fields are dropped. Inside a
    quoted field, a backslash escapes a quote. Large files are split across tasks.
    """
    reader = spark.read.options(sep=separator, **_ESCAPE_OPTIONS)
    lines = reader.csv(list_input_paths(spark, folder), build_string_schema(columns))
    modified_at = F.unix_seconds(F.col("_metadata.file_modification_time"))
    return lines.select(
        input_file_path(), *columns, epoch_to_utc(modified_at).alias("exported_at")
    )


def parse_delimited(
    files: DataFrame, columns: Sequence[str], separator: str
) -> DataFrame:
    """Split already loaded files into lines, and parse them by the rules of ``read_delimited``."""
    lines = F.array_remove(F.split(decode_file_text(), r"\r?\n"), "")
    fields = F.from_csv(
        "line", build_string_schema(columns), {"sep": separator, **_ESCAPE_OPTIONS}
    )
    return files.withColumn("line", F.explode(lines)).select(
        "file_path", F.inline(F.array(fields))
    )


@dataclass(frozen=True)
class ParsedJsonArrays:
    """The ``objects`` parsed from valid files, and the ``file_path`` of the ``unreadable`` ones."""

    objects: DataFrame
    unreadable: DataFrame


def parse_json_arrays(files: DataFrame, fields: Sequence[str]) -> ParsedJsonArrays:
    """Parse the string ``fields`` from files that each hold one JSON array of objects.

    Parsing is all-or-nothing per file: a truncated file yields no objects.
    """
    arrays = _parse_json_files(files, fields)
    return ParsedJsonArrays(
        objects=arrays.filter("readable").select("file_path", F.inline("objects")),
        unreadable=arrays.filter("not readable").select("file_path"),
    )


def read_json_arrays(
    spark: SparkSession, folder: str, fields: Sequence[str]
) -> ParsedJsonArrays:
    """Read a folder by the rules of ``parse_json_arrays``, splitting large files into pieces.

    A file larger than ``spark.sql.files.maxPartitionBytes`` is parsed by multiple tasks, provided
    that it has line breaks between objects, as in pretty-printed JSON.
    """
    paths = list_input_paths(spark, folder)
    max_bytes = split_bytes(spark)
    small_result = parse_json_arrays(scan_files(spark, paths, max_bytes), fields)
    if not needs_splitting(spark, paths):
        return small_result
    large_scan = scan_text(spark, paths).filter(
        F.col("_metadata.file_size") > max_bytes
    )
    pieces = materialize_as_parquet(
        _parse_json_files(split_json_arrays(large_scan), fields)
    )
    # Safe to broadcast: at most one path per large file, smaller than Spark's own file listing.
    corrupt_files = pieces.filter("not readable").select("file_path").distinct()
    unpadded_objects = F.expr(
        "inline(slice(objects, 1 + n_before, size(objects) - n_before - n_after))"
    )
    objects = pieces.join(F.broadcast(corrupt_files), "file_path", "anti").select(
        "file_path", unpadded_objects
    )
    return ParsedJsonArrays(
        small_result.objects.union(objects),
        small_result.unreadable.union(corrupt_files),
    )


def _parse_json_files(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``file_bytes`` with its parsed ``objects``, and flag fully ``readable`` files."""
    # Spark's parser accepts a single object as an array and ignores trailing text. Wrapping the
    # text in an object makes both errors, and wrapping it in an array detects a second value.
    wrapped_json = F.concat(
        F.lit('{"objects":'), decode_file_text(), F.lit(',"whole":true}')
    )
    schema = f"objects array<struct<{build_string_schema(fields)}>>, whole boolean"
    parsed = F.from_json(wrapped_json, schema, {"allowSingleQuotes": "false"})
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), decode_file_text(), F.lit("]"))) == 1
    )
    arrays = files.select(
        "*", is_single_value.alias("alone"), F.inline(F.array(parsed))
    )
    is_readable = (
        F.col("whole") & F.col("alone") & F.forall("objects", F.isnotnull)
    ).eqNullSafe(True)
    return arrays.withColumn("readable", is_readable).drop(
        "file_bytes", "alone", "whole"
    )
