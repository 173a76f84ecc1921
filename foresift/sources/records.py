"""Detect record boundaries in CSV files whose quoted fields may contain line breaks.

Spark's built-in reader processes such a file in a single task. This module splits it like any text
file. Each *block* of 64 lines is aggregated into a few bitmasks, with one bit per line describing
its possible quote state transitions. A window over the masks propagates the actual quote state
through the file and flags the lines that continue onto the next line. Lines outside these
multi-line records are already complete records. Everything is implemented as column expressions.

Both readers return each non-empty ``record`` and an ``is_first`` flag for the first in its file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foresift.session import get_shuffle_partitions
from foresift.sources.files import decode_file_text

# A block holds at most 64 lines, one per bit of a long.
BLOCK_LINE_BITS = 6
BLOCK_KEY = ["block", "split_start", "uri"]

_QUOTED = '(?>[^"]+|"")*+'
_PLAIN = r"(?>[^,\r\n]+|\r(?!\n))*+"
_LINE_END = r"\r?\n"
# A field only counts as quoted if its closing quote ends a field, so a stray quote affects one line.
_FIELD_PATTERN = rf'(?:"{_QUOTED}"(?=,|{_LINE_END}|\z)|{_PLAIN})'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
# Single-line patterns: a quote that ends a field, and fields ending in an unclosed quoted field.
_CLOSING_QUOTE_PATTERN = r'"(?=,|\r?\z)'
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?>"{_QUOTED}(?:\z|{_CLOSING_QUOTE_PATTERN})|[^,]*),)*+"{_QUOTED}\z'
)


def split_into_records(files_df: DataFrame) -> DataFrame:
    """Split files already loaded as rows into CSV records, keeping their ``file_path``."""
    records = F.array_remove(
        F.regexp_extract_all(decode_file_text(), F.lit(_RECORD_PATTERN), 0), ""
    )
    exploded_df = files_df.select(
        "file_path", F.posexplode_outer(records).alias("place", "record")
    )
    is_first = (F.col("place") == 0).alias("is_first")
    return exploded_df.dropna(subset="record").select("file_path", "record", is_first)


def scan_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text files, splitting on line feeds only and preserving carriage returns."""
    return spark.read.text(paths, lineSep="\n")


def add_line_numbers(text_df: DataFrame, line_bits: int) -> DataFrame:
    """Assign each ``line`` a ``line_no``, increasing within its split, and a ``BLOCK_KEY``."""
    return text_df.selectExpr(
        "_metadata.file_path as uri",
        "_metadata.file_block_start as split_start",
        "monotonically_increasing_id() as line_no",
        "value as line",
        f"line_no >> {line_bits} as block",
    )


def concat_lines() -> Column:
    """Return an aggregate that concatenates one file's ``add_line_numbers`` rows in order."""
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split_start", "line_no", "line"))
    )
    return F.array_join(sorted_lines["line"], "\n")


def _build_block_masks(lines_df: DataFrame) -> DataFrame:
    """Aggregate each block into its first non-empty line number (``filled``) and four bitmasks.

    ``quoted`` flags lines with an unescaped (not doubled) quote. ``opens`` flags lines that leave
    a field unclosed when parsed from outside quotes. When parsed from inside quotes, ``closes``
    flags lines that properly close the field, and ``reopens`` those that then leave another open.
    """

    def starts_with_expr(pattern: str) -> str:
        return rf"line rlike r'\A{pattern}'"

    def build_mask(name: str, condition: str) -> Column:
        return F.expr(f"bit_or(if({condition}, 1L << int(line_no & 63), 0L)) as {name}")

    flagged_df = lines_df.selectExpr(
        "*",
        f"""contains(line, '"') and {starts_with_expr(_QUOTED + '"')} as quoted""",
        f"quoted and {starts_with_expr(_QUOTED + _CLOSING_QUOTE_PATTERN)} as closes",
    )
    return flagged_df.groupBy(BLOCK_KEY).agg(
        F.expr(r"min(if(line in ('', '\r'), null, line_no)) as filled"),
        build_mask("quoted", "quoted"),
        build_mask("opens", f"quoted and {starts_with_expr(_UNCLOSED_QUOTE_PATTERN)}"),
        build_mask("closes", "closes"),
        build_mask(
            "reopens",
            f"closes and {starts_with_expr(f'{_QUOTED}{_CLOSING_QUOTE_PATTERN},{_UNCLOSED_QUOTE_PATTERN}')}",
        ),
    )


def _prefix_scan_expr(resets: str, flips: str, shift_fn: str) -> str:
    """Compose a block's per-line state transitions by prefix doubling, in ``shift_fn`` direction.

    A transition optionally ``resets`` the state to 0 and then optionally ``flips`` it. Composed
    transitions have the same form, so the result is two bitmasks that hold the cumulative
    transition up to each line.
    """
    return f"""aggregate(
        array(1, 2, 4, 8, 16, 32),
        named_struct('resets', {resets}, 'flips', {flips}),
        (steps, n) -> named_struct(
            'resets', steps.resets | {shift_fn}(steps.resets, n),
            'flips', steps.flips ^ (~steps.resets & {shift_fn}(steps.flips, n))))"""


def _apply_transitions_expr(transitions: str, initial_state: str) -> str:
    """Return SQL for the state after each ``_prefix_scan_expr`` transition, from 0 or 1."""
    return f"({transitions}.flips ^ (~{transitions}.resets & -{initial_state}))"


def _add_closing_quote_mask(masks_df: DataFrame) -> DataFrame:
    """Add the ``may_run_on`` mask, flagging lines after which the next quote would close a field."""
    reverse_window = Window.partitionBy("uri").orderBy(
        F.desc("split_start"), F.desc("block")
    )
    later_blocks = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    next_quote_closes = F.expr("last(if(quoted = 0, null, ahead.flips & 1), true)")
    return (
        masks_df.selectExpr(
            "*",
            f"{_prefix_scan_expr('quoted', 'closes', 'shiftrightunsigned')} as ahead",
        )
        .withColumn("closed_later", F.zeroifnull(next_quote_closes.over(later_blocks)))
        .selectExpr(
            "*",
            f"({_apply_transitions_expr('ahead', 'closed_later')} >>> 1) | (closed_later << 63) as may_run_on",
        )
    )


def _mark_multiline_records(masks_df: DataFrame) -> DataFrame:
    """Flag lines that start ``inside`` quotes and lines that continue onto the next (``run_on``).

    The quote state after a block is the state at the last reset, toggled by each block flip since.
    ``n_opened`` is the file's running count of multi-line records, up to and including this block.
    Only blocks containing part of a multi-line record or the file's ``first_line`` are returned.
    """
    file_window = Window.partitionBy("uri").orderBy("split_start", "block")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    earlier_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    transitions_df = _add_closing_quote_mask(masks_df).selectExpr(
        "*",
        "opens & may_run_on as if_outside",
        "(reopens | ~quoted) & may_run_on as if_inside",
        f"{_prefix_scan_expr('~(if_outside ^ if_inside)', 'if_outside', 'shiftleft')} as steps",
    )
    flips_at_reset = F.expr("last(if(steps.resets = 0, null, n_flips), true)").over(
        earlier_blocks
    )
    return (
        transitions_df.withColumn(
            "n_flips",
            F.zeroifnull(F.expr("sum(steps.flips >>> 63)").over(earlier_blocks)),
        )
        .withColumn("state", (F.col("n_flips") - F.zeroifnull(flips_at_reset)) % 2)
        .selectExpr(
            "*",
            f"{_apply_transitions_expr('steps', 'state')} as run_on",
            "run_on << 1 | state as inside",
        )
        .select(
            *BLOCK_KEY,
            "inside",
            "run_on",
            F.expr("sum(bit_count(run_on & ~inside))")
            .over(running_window)
            .alias("n_opened"),
            F.min("filled").over(running_window).alias("first_line"),
        )
        .filter("(inside | run_on) != 0 or first_line = filled")
    )


def scan_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV files of any size in parallel, returning each record's ``uri`` and ``position``.

    The text is scanned and shuffled once. Only multi-line records are shuffled a second time.
    """
    lines_df = add_line_numbers(scan_text(spark, paths), BLOCK_LINE_BITS)
    lines_df = lines_df.repartition(get_shuffle_partitions(spark), *BLOCK_KEY)
    # Filters on ``record_no`` cannot be pushed below the shuffle, so all branches reuse it.
    flagged_df = lines_df.join(
        _mark_multiline_records(_build_block_masks(lines_df)).hint("shuffle_hash"),
        BLOCK_KEY,
        "left",
    ).selectExpr(
        "*",
        "struct(split_start, line_no) as position",
        "line_no <=> first_line as is_first",
        "int(line_no & 63) as place",
        r"""case
            when getbit(inside | run_on, place) = 1
                then n_opened - bit_count((run_on & ~inside) >>> place >>> 1)
            when line not in ('', '\r') then 0
        end as record_no""",
    )
    multiline_df = (
        flagged_df.filter("record_no > 0")
        .groupBy("record_no", "uri")
        .agg(
            concat_lines().alias("line"),
            F.min("position").alias("position"),
            F.bool_or("is_first").alias("is_first"),
        )
    )
    single_line_df = flagged_df.filter("record_no = 0")
    strip_cr_expr = r"if(endswith(line, '\r'), string(left(binary(line), octet_length(line) - 1)), line)"
    columns = [
        "uri",
        "position",
        f"make_valid_utf8({strip_cr_expr}) as record",
        "is_first",
    ]
    return single_line_df.selectExpr(*columns).union(multiline_df.selectExpr(*columns))


def scan_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each non-empty line as a ``record`` with its ``uri``, without a shuffle."""
    record = F.rtrim(F.make_valid_utf8("value"), F.lit("\r")).alias("record")
    lines_df = scan_text(spark, paths).select(
        F.col("_metadata.file_path").alias("uri"), record
    )
    return lines_df.filter(F.col("record") != "")
