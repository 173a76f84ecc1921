"""Vectorized text processing inside Spark tasks, on batches of texts held as UTF-8 byte arrays."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foresift.operators.columns import named
from foresift.session import use_small_arrow_batches

CHUNK_BYTES = 1 << 20
HASH_BASE = 0x9E3779B97F4A7C15

Batches = Iterator[pa.RecordBatch]


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is True for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


WHITESPACE_MASK = build_byte_mask(b" \t\n\v\f\r")
LETTER_MASK = build_byte_mask(
    bytes(value for value in range(256) if value > 127 or chr(value).isalpha())
)
DIGIT_MASK = build_byte_mask(b"0123456789")


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with these sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return each item's group id, where group i holds the items ``bounds[i]:bounds[i + 1]``."""
    return np.arange(len(bounds) - 1).repeat(np.diff(bounds))


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum along the last axis within each group. Empty groups give 0, and booleans are counted."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    non_empty = np.flatnonzero(np.diff(bounds))
    sums = np.zeros((*values.shape[:-1], len(bounds) - 1), dtype)
    sums[..., non_empty] = np.add.reduceat(
        values, bounds[non_empty], axis=-1, dtype=dtype
    )
    return sums


def find_run_bounds(
    values: np.ndarray, breaks: Sequence[int] | np.ndarray = ()
) -> np.ndarray:
    """Return the boundaries of runs of equal values, also splitting at each index in ``breaks``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[np.asarray(breaks, np.int64)] = True
    return np.flatnonzero(is_boundary)


def find_nonzero_runs(
    values: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of equal values, excluding runs of 0 or False."""
    bounds = find_run_bounds(values, breaks)
    nonzero_runs = np.flatnonzero(values.take(bounds[:-1]))
    return bounds.take(nonzero_runs), bounds.take(nonzero_runs + 1)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that the high bits of the output depend on every input bit."""
    return (hashes ^ (hashes >> 32)) * np.uint64(HASH_BASE)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def hash_spans(
    data: np.ndarray,
    starts: np.ndarray | slice,
    ends: np.ndarray | slice,
    seed: int = 0,
) -> np.ndarray:
    """Hash the bytes of each span with a rolling hash. Spans may overlap and vary in length."""
    base = HASH_BASE + 8 * seed
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_powers(base, len(data)) * data, out=prefix_sums[1:])
    inverse_powers = _powers(pow(base, -1, 1 << 64), len(prefix_sums))
    return mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


@dataclass(frozen=True)
class Texts:
    """Byte strings in one contiguous buffer: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(
            offsets or bytes(8), np.int64, len(array) + 1, 8 * array.offset
        )
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """View the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def decoded(self) -> list[str]:
        """Decode the texts to strings, replacing invalid UTF-8 with U+FFFD."""
        return [text.decode(errors="replace") for text in self.to_arrow().to_pylist()]

    def chunks(self, max_bytes: int = CHUNK_BYTES) -> Iterator["Texts"]:
        """Yield batches of whole texts starting in the same ``max_bytes`` range to bound memory."""
        bounds = find_run_bounds(self.offsets[:-1] // max_bytes)
        for start, end in zip(bounds, bounds[1:]):
            offsets = self.offsets[start : end + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that match a mask from ``build_byte_mask``."""
        return sum_by_group(byte_mask.take(self.data), self.offsets)

    def split(self, byte_classes: np.ndarray) -> tuple["Texts", np.ndarray]:
        """Split into runs of same-class bytes; return the runs and the bounds of each text's runs.

        ``byte_classes`` maps each byte value to a class. Bytes of class 0 or False are delimiters.
        """
        class_ids = byte_classes.take(self.data)
        starts, ends = find_nonzero_runs(class_ids, self.offsets)
        parts = Texts(
            self.data.compress(class_ids != 0), sizes_to_offsets(ends - starts)
        )
        return parts, np.searchsorted(starts, self.offsets)

    def distinct(self) -> tuple["Texts", np.ndarray]:
        """Return the distinct texts in order of appearance, and each text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy().astype(np.int64)


def to_utf8_bytes(text: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(named(text).cast("string"), F.lit("")).cast("binary")


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def add_text_metrics(
    df: DataFrame,
    text: str,
    schema: str,
    metrics_fn: Callable[[Texts], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing any with the same names.

    ``metrics_fn`` takes a batch of whole texts, with nulls as empty texts, and returns one
    sequence per column.
    """
    use_small_arrow_batches(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    def compute_chunk_metrics(texts: Texts) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(metrics_fn(texts), fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @F.arrow_udf(struct_type)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(compute_chunk_metrics, Texts.of(texts).chunks(chunk_bytes)))
        )

    # Wrap the UDF in explode so a downstream filter on these columns cannot evaluate it twice.
    struct_col = temp_column_name()
    metrics_df = df.withColumn(
        struct_col, F.explode(F.array(metrics_udf(to_utf8_bytes(text))))
    )
    return metrics_df.withColumns(
        {name: F.col(struct_col)[name] for name in struct_type.names}
    ).drop(struct_col)
