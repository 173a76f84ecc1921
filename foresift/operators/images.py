"""Grayscale thumbnails and difference hashes (dHash) of decoded images.

Image DataFrames have the columns ``height``, ``width``, ``n_channels`` and ``pixels``: one byte
per channel, row-major, in BGR order. Images are downsampled in the task that reads them, so only
the small results are passed downstream.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.session import use_small_arrow_batches

# Luma weights of blue, green and red, in thousandths.
GRAY_WEIGHTS = (114.0, 587.0, 299.0)
WORD_BITS = 60
# A small image's cells use far more memory than its pixels, so batches are chunked by cell count.
CELLS_PER_BATCH = 1 << 18
# Converting pixels to floats takes 11x the memory, so large images are processed patch by patch.
PATCH_SIDE = 1 << 8

ImageBatch = tuple[pa.Array, pa.Array, pa.Array]


@dataclass(frozen=True)
class Grid:
    """Dimensions of the downsampled image, which determine the fingerprint size."""

    height: int = 30
    width: int = 30

    @property
    def n_bits(self) -> int:
        """The number of bits: one per adjacent cell pair in row-major and column-major order."""
        return 2 * (self.height * self.width - 1)

    @property
    def n_words(self) -> int:
        """The number of longs in a fingerprint."""
        return math.ceil(self.n_bits / WORD_BITS)

    def bits_under(self, distance: float) -> int:
        """Return the largest Hamming distance strictly below the normalized ``distance``."""
        return math.ceil(self.n_bits * Fraction(str(distance))) - 1


def is_colour() -> Column:
    """Check for three channels, positive dimensions and a pixel buffer of the expected length."""
    height = F.col("height").cast("long")
    width = F.col("width")
    is_complete = F.octet_length("pixels").eqNullSafe(
        F.try_multiply(height * width, F.lit(3))
    )
    return (F.col("n_channels") == 3) & (height > 0) & (width > 0) & is_complete


def colour_images(images: DataFrame) -> DataFrame:
    """Filter to three-channel images with complete pixel data."""
    return images.filter(F.col("pixels").isNotNull() & is_colour())


def _cell_pixel_overlaps(n_cells: int, n_pixels: int, first: int) -> np.ndarray:
    """Return the cell-by-pixel overlap matrix along one axis for the patch starting at ``first``.

    Overlaps are in units of 1 / ``n_cells`` of a pixel.
    """
    cell_start = np.arange(n_cells)[:, None] * n_pixels
    pixel_start = np.arange(first, min(first + PATCH_SIDE, n_pixels)) * n_cells
    overlap = np.minimum(cell_start + n_pixels, pixel_start + n_cells) - np.maximum(
        cell_start, pixel_start
    )
    return overlap.clip(min=0).astype(float)


def _cell_sums(
    heights: pa.Array, widths: pa.Array, pixels: pa.Array, grid: Grid
) -> np.ndarray:
    """Return each cell's mean gray value scaled by 1000 * height * width.

    The results are integers that doubles represent exactly, so equal means compare as equal.
    """
    heights = heights.to_pylist()
    widths = widths.to_pylist()
    overlaps = lru_cache(_cell_pixel_overlaps)
    weights = np.array(GRAY_WEIGHTS)
    sums = np.zeros((len(pixels), grid.height, grid.width))
    for cells, height, width, data in zip(sums, heights, widths, pixels):
        image = np.frombuffer(data.as_buffer(), np.uint8).reshape(height, width, 3)
        for top, left in product(
            range(0, height, PATCH_SIDE), range(0, width, PATCH_SIDE)
        ):
            gray = image[top : top + PATCH_SIDE, left : left + PATCH_SIDE] @ weights
            cells += (
                overlaps(grid.height, height, top)
                @ gray
                @ overlaps(grid.width, width, left).T
            )
    return sums


def _flatten_by_row_and_column(cells: np.ndarray) -> list[np.ndarray]:
    size = math.prod(cells.shape[1:])
    return [cells.reshape(-1, size), cells.transpose(0, 2, 1).reshape(-1, size)]


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _reduce_images(
    images: DataFrame, reduce_fn: Callable[..., pa.Array], schema: str, grid: Grid
) -> DataFrame:
    """Apply ``reduce_fn`` to the heights, widths and pixels of colour images in small chunks."""
    use_small_arrow_batches(images.sparkSession)
    chunk_size = max(CELLS_PER_BATCH // (grid.height * grid.width), 1)

    @F.arrow_udf(schema)
    def reduce_in_chunks(batches: Iterator[ImageBatch]) -> Iterator[pa.Array]:
        for batch in batches:
            for offset in range(0, len(batch[0]), chunk_size):
                yield reduce_fn(*(column.slice(offset, chunk_size) for column in batch))

    other_cols = [name for name in images.columns if name != "pixels"]
    reduced = reduce_in_chunks("height", "width", "pixels")
    return (
        colour_images(images)
        .withColumn("_reduced", reduced)
        .select(*other_cols, "_reduced.*")
    )


def gray_thumbnails(images: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Replace colour images' pixels with a gray thumbnail (``by_row``, ``by_column``) and mean."""
    schema = "by_row array<double>, by_column array<double>, mean_gray double"

    def compute_thumbnails(
        heights: pa.Array, widths: pa.Array, pixels: pa.Array
    ) -> pa.Array:
        scale = sum(GRAY_WEIGHTS) * heights.to_numpy() * widths.to_numpy()
        means = _cell_sums(heights, widths, pixels, grid) / scale[:, None, None]
        fields = [
            *map(_to_list_array, _flatten_by_row_and_column(means)),
            means.mean(axis=(1, 2)),
        ]
        return pa.StructArray.from_arrays(fields, ["by_row", "by_column", "mean_gray"])

    return _reduce_images(images, compute_thumbnails, schema, grid)


def _order_bits_from_centre(grid: Grid) -> np.ndarray:
    """Sort bit indices by distance from the image centre, breaking ties by hash."""
    y_dist, x_dist = (
        np.abs(np.linspace(-1, 1, side)).round(6) for side in (grid.height, grid.width)
    )
    cell_dists = _flatten_by_row_and_column(np.maximum.outer(y_dist, x_dist)[None])
    bit_dists = np.concatenate(
        [np.maximum(flat[0, 1:], flat[0, :-1]) for flat in cell_dists]
    )
    return np.lexsort(
        [[hashlib.md5(b"%d" % bit).digest() for bit in range(grid.n_bits)], bit_dists]
    )


def pack_bits(bits: np.ndarray, grid: Grid = Grid()) -> np.ndarray:
    """Pack rows of bits into ``WORD_BITS``-bit words, round-robin from the image centre outwards.

    Bits near the border are all zero in images with plain margins, and a word with too many of
    them would discriminate poorly between unrelated images. The permutation is fixed, so it
    preserves Hamming distances.
    """
    padding = ((0, 0), (0, grid.n_words * WORD_BITS - grid.n_bits))
    ordered = np.pad(bits.take(_order_bits_from_centre(grid), axis=1), padding)
    words = np.ascontiguousarray(
        ordered.reshape(-1, WORD_BITS, grid.n_words).swapaxes(1, 2)
    )
    return np.packbits(words, axis=2, bitorder="little").view("<i8")[:, :, 0]


def difference_hashes(
    images: DataFrame, grid: Grid = Grid(), with_bits: bool = False
) -> DataFrame:
    """Replace colour images' pixels with their difference hash.

    A bit is set where the next cell is strictly brighter, first in row-major and then in
    column-major order, including across row and column boundaries. ``digest`` is the MD5 of the
    bits as bytes and ``fingerprint`` holds them packed for comparison. If ``with_bits`` is set,
    ``bits`` holds them as a binary string.
    """
    schema = "digest string, fingerprint array<bigint>" + (
        ", bits string" if with_bits else ""
    )

    def compute_hashes(
        heights: pa.Array, widths: pa.Array, pixels: pa.Array
    ) -> pa.Array:
        cells = _cell_sums(heights, widths, pixels, grid)
        bits = np.hstack(
            [flat[:, 1:] > flat[:, :-1] for flat in _flatten_by_row_and_column(cells)]
        )
        fields = {
            "digest": pa.array(
                [hashlib.md5(row).hexdigest() for row in bits], pa.string()
            ),
            "fingerprint": _to_list_array(pack_bits(bits, grid)),
        }
        if with_bits:
            fields["bits"] = pa.array(
                map(bytes, bits + np.uint8(ord("0"))), pa.string()
            )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return _reduce_images(images, compute_hashes, schema, grid)
