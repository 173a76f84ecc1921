"""Reading raw input files as rows of ``file_path`` and ``file_bytes``.

Small files arrive either individually in a folder or packed into the ``source_files`` table, which
is much faster to scan when there are millions. The parsers accept both.

Spark's readers skip names that start with ``_`` or ``.``, such as a camera's ``_DSC1.JPG``. The
executors copy these hidden files to the shared directory under a prefixed name, and
``shorten_path`` restores the original name.
"""

import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.session import new_scratch_path, ensure_min_partitions
from foresift.sources.filesystem import (
    HadoopFolder,
    to_java_list,
    resolve_arrow_filesystem,
)

COPY_FOLDER, COPY_PREFIX = "unhidden", "copy"


def shorten_path(uri: Column) -> Column:
    """Shorten a file's URL-encoded URI to "folder/name"."""
    unprefixed_uri = F.regexp_replace(
        uri, f"(/{COPY_FOLDER}-[0-9a-f]{{32}}/[^/]+/){COPY_PREFIX}", "$1"
    )
    path_suffix = F.substring_index(unprefixed_uri, "/", -2)
    return F.url_decode(F.replace(path_suffix, F.lit("+"), F.lit("%2B")))


def input_file_path() -> Column:
    """Return the "folder/name" of each row's source file, as ``file_path``."""
    return shorten_path(F.col("_metadata.file_path")).alias("file_path")


def decode_file_text() -> Column:
    """Decode ``file_bytes`` as UTF-8, stripping any byte order mark."""
    return F.ltrim(
        F.col("file_bytes").cast("string"), F.lit("\N{ZERO WIDTH NO-BREAK SPACE}")
    )


def list_input_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths a Spark reader needs to load every file in a folder, even hidden ones."""
    listing_path = new_scratch_path(spark, "listing")
    if not HadoopFolder(spark, folder).write_listing("[._]*", listing_path):
        return [folder]
    staging_dir = new_scratch_path(spark, COPY_FOLDER)

    def copy_hidden_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        target_fs, target_root = resolve_arrow_filesystem(staging_dir)
        for uri in (uri for batch in batches for uri in batch["value"].to_pylist()):
            source_fs, source_path = resolve_arrow_filesystem(uri)
            if source_fs.get_file_info(source_path).is_file:
                parent, name = posixpath.split(source_path)
                target_fs.create_dir(
                    target_dir := f"{target_root}/{posixpath.basename(parent)}"
                )
                filesystems = {
                    "source_filesystem": source_fs,
                    "destination_filesystem": target_fs,
                }
                fs.copy_files(
                    source_path, f"{target_dir}/{COPY_PREFIX}{name}", **filesystems
                )
                yield pa.record_batch({"value": [uri]})

    copied = ensure_min_partitions(
        spark.read.text(listing_path, lineSep="\0")
    ).mapInArrow(copy_hidden_files, "value string")
    return [folder, f"{staging_dir}/*"] if copied.count() else [folder]


def split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input split size in bytes."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def needs_splitting(spark: SparkSession, paths: list[str]) -> bool:
    """Return whether any file is larger than ``split_bytes``."""
    files = spark.read.format("binaryFile").load(paths)
    return not files.filter(F.col("length") > split_bytes(spark)).isEmpty()


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in a folder, including hidden and empty ones."""
    return scan_files(spark, list_input_paths(spark, folder))


def scan_files(
    spark: SparkSession, paths: list[str], max_bytes: int | None = None
) -> DataFrame:
    """Read one row per file, skipping files larger than ``max_bytes`` without opening them."""
    scan = spark.read.format("binaryFile").load(paths)
    filtered_scan = (
        scan if max_bytes is None else scan.filter(F.col("length") <= max_bytes)
    )
    non_empty_files = filtered_scan.select(
        input_file_path(), F.col("content").alias("file_bytes")
    )
    return non_empty_files.unionByName(
        find_empty_files(scan).withColumn("file_bytes", F.lit(b""))
    )


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every file that Spark has listed, without leaving the JVM."""
    spark = scan.sparkSession
    uris = spark._jsparkSession.createDataset(
        to_java_list(spark, scan._jdf.inputFiles()),
        spark._jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    return DataFrame(uris.toDF(), spark).select(
        shorten_path(F.col("value")).alias("file_path")
    )


def find_empty_files(binary_scan: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but never passes to a reader."""
    return list_input_files(binary_scan).join(
        binary_scan.select(input_file_path()), "file_path", "anti"
    )
