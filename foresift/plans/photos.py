"""Exact and near-duplicate detection for product images.

Images are compared by a 1,798-bit difference hash, which is robust to resizing and brightness
changes. Only complete colour images are included. ``cells`` overrides the height and width of the
hash grid. Above roughly 20 million distinct images, ``key_words=2`` makes searches cheaper.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.times import nullify_invalid_time
from foresift.operators.duplicates import CopyGroups, pairwise_distances_by_group
from foresift.operators.image_index import ImageIndex
from foresift.operators.images import (
    Grid,
    colour_images,
    difference_hashes,
    gray_thumbnails,
)
from foresift.operators.joins import join_skewed
from foresift.operators.near_search import NearDuplicateSearch
from foresift.operators.pairs import add_column_suffix
from foresift.operators.ranking import top_k
from foresift.plans.catalog import get_latest_values
from foresift.session import materialize
from foresift.sources.images import SIZE_COLUMNS, UNREADABLE, ImageFolder
from foresift.sources.inputs import Source, load_table
from foresift.sources.outputs import resolve_output_dir, write_outputs

KEY = "image_id"
MAX_DISTANCE = 0.05
CELLS, COARSE_CELLS = (30, 30), (16, 20)


def _load_image_hashes(
    spark: SparkSession, source: Source, *extra_columns: str, grid: Grid = Grid()
) -> DataFrame:
    hashes = difference_hashes(load_table(spark, source, "product_images"), grid)
    return hashes.select(KEY, *extra_columns, "digest", "fingerprint")


def _copies(spark: SparkSession, source: Source, grid: Grid = Grid()) -> CopyGroups:
    return CopyGroups.of(_load_image_hashes(spark, source, grid=grid), KEY)


def image_folder_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return image metadata for every file in a folder, and write the decoded colour images."""
    image_folder = ImageFolder(spark, folder)
    images = materialize(image_folder.images())
    write_outputs(spark, output, {"colour_images": colour_images(images)})
    is_colour = F.col("n_channels") == 3
    digests = images.withColumn("pixel_md5", F.when(is_colour, F.md5("pixels"))).drop(
        "pixels"
    )
    metadata = (
        image_folder.files()
        .join(digests, "file_path", "left")
        .fillna(UNREADABLE, SIZE_COLUMNS)
    )
    return metadata.select(
        "file_path", *SIZE_COLUMNS, is_colour.alias("is_colour"), "pixel_md5"
    )


def image_duplicate_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_distance: float = MAX_DISTANCE,
    key_words: int = 1,
) -> DataFrame:
    """Return a folder's exact and near-duplicate pairs; write exact duplicates and a summary."""
    image_folder = ImageFolder(spark, folder)
    hashes = difference_hashes(image_folder.images()).select(
        "file_path", "digest", "fingerprint"
    )
    copy_groups = CopyGroups.of(hashes, "file_path")
    near_duplicates = copy_groups.near_duplicates(
        NearDuplicateSearch(max_distance, key_words=key_words)
    )
    pairs = materialize(near_duplicates.toDF("file_a", "file_b", "differing_bits"))
    exact_duplicates = (
        copy_groups.exact_duplicates()
        .select("member", "group")
        .toDF("file_path", "original")
    )
    dfs_to_count = {
        "n_files": image_folder.files(),
        "n_exact_duplicates": exact_duplicates,
        "n_near_pairs": pairs,
    }
    counts = (
        df.groupBy().count().scalar().alias(name) for name, df in dfs_to_count.items()
    )
    summary = spark.range(1).select(*counts)
    write_outputs(
        spark, output, {"exact_duplicates": exact_duplicates, "summary": summary}
    )
    return pairs.withColumn("is_exact", F.col("differing_bits") == 0)


def image_gray_thumbnails(
    spark: SparkSession, source: Source, cells: Sequence[int] = CELLS
) -> DataFrame:
    """Downsample each image to a grayscale thumbnail by area averaging."""
    thumbnails = gray_thumbnails(
        load_table(spark, source, "product_images"), Grid(*cells)
    )
    return thumbnails.select(KEY, "by_row", "by_column", "mean_gray")


def image_fingerprints(
    spark: SparkSession, source: Source, cells: Sequence[int] = CELLS
) -> DataFrame:
    """Return the bits of each image's difference hash, with its set-bit count and digest."""
    images = load_table(spark, source, "product_images")
    hashes = difference_hashes(images, Grid(*cells), with_bits=True)
    n_set_bits = F.aggregate(
        "fingerprint", F.lit(0), lambda acc, word: acc + F.bit_count(word)
    )
    return hashes.select(KEY, "bits", n_set_bits.alias("n_set"), "digest")


def image_exact_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Map each duplicate image to the first image with the same fingerprint."""
    duplicates = _copies(spark, source).exact_duplicates()
    return duplicates.select("member", "group", "size").toDF(
        KEY, "original_id", "group_size"
    )


def most_copied_images(spark: SparkSession, source: Source, k: int = 31) -> DataFrame:
    """Return the images with the most exact duplicates, typically placeholders and stock photos."""
    groups = (
        _copies(spark, source).prints.select("group", "size").filter(F.col("size") > 1)
    )
    return top_k(groups, "size", k, ties=["group"]).toDF("original_id", "group_size")


def product_image_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise Hamming distances between the images of each product."""
    pairs = pairwise_distances_by_group(
        _load_image_hashes(spark, source, "product_id"), "product_id", KEY
    )
    return pairs.toDF("product_id", "image_a", "image_b", "differing_bits", "distance")


def image_near_duplicates(
    spark: SparkSession,
    source: Source,
    max_distance: float = MAX_DISTANCE,
    key_words: int = 1,
    cells: Sequence[int] = CELLS,
) -> DataFrame:
    """Find all image pairs whose normalized Hamming distance is below ``max_distance``."""
    search = NearDuplicateSearch(max_distance, grid=Grid(*cells), key_words=key_words)
    pairs = _copies(spark, source, search.grid).near_duplicates(search)
    distance = F.col("differing_bits") / search.grid.n_bits
    return pairs.toDF("image_a", "image_b", "differing_bits").withColumn(
        "distance", distance
    )


def approx_image_near_duplicates(
    spark: SparkSession,
    source: Source,
    max_distance: float = MAX_DISTANCE,
    key_words: int = 1,
) -> DataFrame:
    """Find near duplicates at a fraction of the cost, with high recall and no false positives."""
    search = NearDuplicateSearch(max_distance, complete=False, key_words=key_words)
    pairs = _copies(spark, source).near_duplicates(search)
    return pairs.toDF("image_a", "image_b", "differing_bits")


def _save_and_reload_index(
    images: DataFrame, output: str | None, search: NearDuplicateSearch
) -> ImageIndex:
    index_dir = resolve_output_dir(spark := images.sparkSession, output)
    write_outputs(spark, index_dir, ImageIndex.of(images, KEY, search).tables())
    return ImageIndex.load(spark, index_dir)


def image_index_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cells: Sequence[int] = CELLS,
    max_distance: float = MAX_DISTANCE,
    key_words: int = 1,
) -> DataFrame:
    """Write a fingerprint index of all images, including its grid, and return distinct images."""
    search = NearDuplicateSearch(max_distance, grid=Grid(*cells), key_words=key_words)
    index = _save_and_reload_index(
        load_table(spark, source, "product_images"), output, search
    )
    return index.prints.select("group", "size").toDF("original_id", "group_size")


def image_match_job(spark: SparkSession, source: Source, index: str) -> DataFrame:
    """Find each image's closest near duplicate in the ``index`` written by ``image_index_job``."""
    return ImageIndex.load(spark, index).look_up(
        load_table(spark, source, "product_images"), KEY
    )


def image_lookup_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    known_before: date = date(2018, 10, 25),
    cells: Sequence[int] = COARSE_CELLS,
) -> DataFrame:
    """Write an index of the images fetched before ``known_before``, and look up the rest in it."""
    images = load_table(spark, source, "product_images")
    is_known = (
        nullify_invalid_time(F.col("fetched_at")).cast("date") < known_before
    ).eqNullSafe(True)
    index = _save_and_reload_index(
        images.filter(is_known), output, NearDuplicateSearch(grid=Grid(*cells))
    )
    return index.look_up(images.filter(~is_known), KEY)


def image_duplicate_groups(
    spark: SparkSession,
    source: Source,
    max_distance: float = MAX_DISTANCE,
    key_words: int = 1,
) -> DataFrame:
    """Cluster near duplicates into connected components, and flag one image in each to keep."""
    clusters = _copies(spark, source).clusters(
        NearDuplicateSearch(max_distance, key_words=key_words)
    )
    groups = clusters.toDF(KEY, "group_id", "group_size")
    return groups.withColumn("keep", F.col(KEY) == F.col("group_id"))


def products_sharing_images(
    spark: SparkSession,
    source: Source,
    max_distance: float = MAX_DISTANCE,
    key_words: int = 1,
) -> DataFrame:
    """Find product pairs that have near-duplicate images and may be duplicate listings."""
    product_names = materialize(
        get_latest_values(load_table(spark, source, "catalog_products"), "name")
    )
    catalog_hashes = _load_image_hashes(spark, source, "product_id").join(
        product_names, "product_id", "left_semi"
    )
    search = NearDuplicateSearch(max_distance, key_words=key_words)
    matches = CopyGroups.of(catalog_hashes, KEY).matches_between("product_id", search)
    pairs = named_pairs = materialize(matches)
    for side in ("a", "b"):
        join_key = f"product_id_{side}"
        names_with_counts = (
            pairs.groupBy(join_key)
            .count()
            .join(add_column_suffix(product_names, side), join_key)
        )
        named_pairs = join_skewed(
            named_pairs, names_with_counts, [join_key], "count"
        ).drop("count")
    product_columns = (
        F.col(f"product_id_{side}").alias(f"product_{side}") for side in ("a", "b")
    )
    return named_pairs.select(
        *product_columns, "name_a", "name_b", "n_matches", "min_bits"
    )
