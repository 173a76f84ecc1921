"""Per-task memory usage when reading and downsampling images."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from foresift.operators import images


@pytest.mark.parametrize(
    "reduction", [images.gray_thumbnails, images.difference_hashes]
)
def test_large_batch_is_processed_in_small_chunks(spark, monkeypatch, reduction):
    n_oversized_chunks = spark.sparkContext.accumulator(0)
    original_cell_sums = images._cell_sums

    def spy_cell_sums(heights, widths, pixels, grid):
        n_oversized_chunks.add(int(len(pixels) > 500))
        return original_cell_sums(heights, widths, pixels, grid)

    monkeypatch.setattr(images, "_cell_sums", spy_cell_sums)
    single_pixel_df = spark.range(2_000, numPartitions=1).selectExpr(
        "id", "1 as height", "1 as width", "3 as n_channels", "X'010203' as pixels"
    )
    assert reduction(single_pixel_df).toArrow()["id"].to_pylist() == list(range(2_000))
    assert n_oversized_chunks.value == 0


@pytest.mark.parametrize(("down", "across"), [(70, 50), (1, 3_001), (3_001, 1)])
def test_large_image_is_downsampled_exactly_with_bounded_memory(down, across):
    colours = np.random.default_rng(1).integers(256, size=(30, 30, 3), dtype=np.uint8)
    image = colours.repeat(down, axis=0).repeat(across, axis=1)
    height, width, _ = image.shape
    columns = [pa.array([value]) for value in (height, width, image.tobytes())]
    tracemalloc.start()
    try:
        [cell_sums] = images._cell_sums(*columns, images.Grid())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(
        cell_sums, colours @ np.array([114, 587, 299]) * height * width
    )
    assert peak_bytes < 2 * image.nbytes
