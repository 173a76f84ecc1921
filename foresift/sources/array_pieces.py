"""Splitting files that hold one large JSON array into small arrays, regardless of input splits.

JSON strings cannot contain line breaks, so each line's change in nesting depth can be computed
independently. A window over three summary values per block of lines gives the running depth within
a file. Each block is then split after its first line that ends in a comma of the top-level array.

Each piece is padded with an empty object on every side where it was split. With this padding, all
pieces are valid arrays of objects if and only if the whole file is one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foresift.session import get_shuffle_partitions
from foresift.sources.files import shorten_path
from foresift.sources.records import BLOCK_KEY, concat_lines, add_line_numbers

PIECE_LINE_BITS = 10

_JSON_STRING_PATTERN = r'"(?>[^"\\]+|\\.)*+"'


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's net depth change (``rise``) and first minimum-depth line-ending comma."""
    without_strings = F.regexp_replace("line", _JSON_STRING_PATTERN, "")
    depth_delta = F.regexp_count(without_strings, F.lit(r"[\[{]")) - F.regexp_count(
        without_strings, F.lit(r"[\]}]")
    )
    depth = F.sum("rise").over(Window.partitionBy(BLOCK_KEY).orderBy("line_no"))
    ends_with_comma = F.rtrim("line", F.lit(" \t\r")).endswith(",")
    return (
        lines.select(
            *BLOCK_KEY,
            "line_no",
            depth_delta.alias("rise"),
            ends_with_comma.alias("has_comma"),
        )
        .withColumn("depth", depth)
        .groupBy(BLOCK_KEY)
        .agg(
            F.sum("rise").alias("rise"),
            F.min(F.when(F.col("has_comma"), F.struct("depth", "line_no"))).alias(
                "comma"
            ),
        )
    )


def _find_split_points(summaries: DataFrame) -> DataFrame:
    """Return each block's ``cut_line``, if any, and the file's running and total split counts."""
    block_window = Window.partitionBy("uri").orderBy("split_start", "block")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    file_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    depth = F.sum("rise").over(running_window) - F.col("rise") + F.col("comma.depth")
    # Never split the last block, or a file truncated after a comma would look complete.
    is_split_point = (depth == 1) & F.lead("block").over(block_window).isNotNull()
    return summaries.withColumn(
        "cut_line", F.when(is_split_point, F.col("comma.line_no"))
    ).select(
        *BLOCK_KEY,
        "cut_line",
        F.count("cut_line").over(running_window).alias("n_cuts"),
        F.count("cut_line").over(file_window).alias("last_piece"),
    )


def split_json_arrays(text_scan: DataFrame) -> DataFrame:
    """Split JSON arrays into pieces, each with ``file_path``, ``file_bytes`` and padding counts.

    ``n_before`` and ``n_after`` are 1 where an empty object was added. A file with no line break
    between two objects, such as a single-line file, is returned as one piece.
    """
    lines = add_line_numbers(text_scan, PIECE_LINE_BITS)
    lines = lines.repartition(get_shuffle_partitions(lines.sparkSession), *BLOCK_KEY)
    return (
        lines.join(
            _find_split_points(_summarize_blocks(lines)).hint("shuffle_hash"), BLOCK_KEY
        )
        .withColumn("piece", F.expr("n_cuts - if(line_no <= cut_line, 1, 0)"))
        .groupBy("piece", "last_piece", "uri")
        .agg(concat_lines().alias("text"))
        .withColumn("file_path", shorten_path(F.col("uri")))
        .selectExpr(
            "file_path",
            "int(piece > 0) as n_before",
            "int(piece < last_piece) as n_after",
            "binary(repeat('[{},', n_before) || text || repeat('{}]', n_after)) as file_bytes",
        )
    )
