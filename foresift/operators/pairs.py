"""Pair generation within and between groups, for pairwise computations.

To avoid loading a whole group into one task, groups are split into tiles of about
``MEMBERS_PER_TILE`` members, and tile pairs are distributed across the cluster. Member DataFrames
have the columns ``group``, ``size`` (the group's member count) and ``member``.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foresift.operators.joins import join_skewed
from foresift.session import materialize_as_parquet, get_shuffle_partitions

MEMBERS_PER_TILE = 256
SAMPLES_PER_TILE = 8
SORTED_PER_TASK = 1 << 19


def add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Append ``_<suffix>`` to every column name, for use as one side of a pair."""
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _n_tiles(size: str) -> Column:
    return F.ceil(F.col(size) / MEMBERS_PER_TILE)


def _with_tile(members: DataFrame) -> DataFrame:
    return members.withColumn("tile", F.pmod(F.xxhash64("member"), _n_tiles("size")))


def _tiles(placed: DataFrame) -> DataFrame:
    members = F.collect_list("member").alias("members")
    return materialize_as_parquet(placed.groupBy("group", "size", "tile").agg(members))


def _with_estimated_sizes(rows: DataFrame) -> DataFrame:
    """Add a group ``size`` estimated by sampling, or 1 for groups estimated to fit in one tile."""
    stride = math.ceil(MEMBERS_PER_TILE / SAMPLES_PER_TILE)
    sample_df = rows.filter(F.hash("member") % stride == 0)
    group_sizes = sample_df.groupBy("group").agg((F.count("*") * stride).alias("size"))
    large_groups = group_sizes.filter(F.col("size") > MEMBERS_PER_TILE)
    return join_skewed(rows, large_groups, ["group"], "size", "left").fillna(
        {"size": 1}
    )


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    """Add ``tile`` and repartition by it, with up to about ``SORTED_PER_TASK`` rows per partition.

    A member may belong to hundreds of groups, so the session's shuffle partition count, which is
    sized for the input, would be far too low.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(rows.count() / SORTED_PER_TASK), n_cores)
    return _with_tile(_with_estimated_sizes(rows)).repartition(
        n_partitions, "group", "tile"
    )


def _join_tiles(
    left_tiles: DataFrame, tiles: DataFrame, first_tile: Column
) -> DataFrame:
    """Join each left tile to every tile of its ``group_b``, starting at ``first_tile``."""
    right_tile_ids = F.explode(F.sequence(first_tile, _n_tiles("size_b") - 1))
    # Set the partition count explicitly: the input is small, so AQE would coalesce the partitions.
    return (
        left_tiles.filter(first_tile < _n_tiles("size_b"))
        .withColumn("tile_b", right_tile_ids)
        .repartition(get_shuffle_partitions(tiles.sparkSession), "group_b", "tile_b")
        .join(add_column_suffix(tiles.drop("size"), "b"), ["group_b", "tile_b"])
    )


def _explode_member_pairs(tile_pairs: DataFrame) -> DataFrame:
    same_tile = (F.col("group_a") == F.col("group_b")) & (
        F.col("tile_a") == F.col("tile_b")
    )
    return (
        tile_pairs.withColumn("member_a", F.explode("members_a"))
        .withColumn("member_b", F.explode("members_b"))
        .filter(~same_tile | (F.col("member_a") < F.col("member_b")))
        .drop("tile_a", "tile_b", "members_a", "members_b")
    )


def pairs_within(rows: DataFrame) -> DataFrame:
    """Return each pair of distinct members within a group once, as ``member_a`` and ``member_b``.

    No ``size`` column is required. Group size only affects the number of tiles, not the resulting
    pairs, so an estimate is enough and the rows are shuffled only once.
    """
    tile_size = F.count("*").over(Window.partitionBy("group", "tile"))
    tiled_df = _partition_by_tile(rows).withColumn("in_tile", tile_size)
    tiles = _tiles(tiled_df.filter((F.col("in_tile") > 1) | (F.col("size") > 1)))
    right_cols = {f"{name}_b": F.col(f"{name}_a") for name in tiles.columns}
    same_tile_pairs = add_column_suffix(tiles, "a").withColumns(right_cols)
    cross_tile_pairs = _join_tiles(
        same_tile_pairs.drop("tile_b", "members_b"), tiles, F.col("tile_a") + 1
    )
    return _explode_member_pairs(same_tile_pairs.unionByName(cross_tile_pairs))


def as_tiles(rows: DataFrame) -> DataFrame:
    """Collect the members of each ``group`` into tiles, as input for ``pair_tile_members``."""
    return _tiles(_partition_by_tile(rows))


def pair_tile_members(small_df: DataFrame, large_df: DataFrame) -> DataFrame:
    """Pair each ``member_a`` from ``small_df`` with each same-group ``member_b`` from ``large_df``.

    Both inputs hold tiles. If ``small_df`` can be broadcast, only the matching tiles of
    ``large_df`` are shuffled.
    """
    matched_tiles = materialize_as_parquet(
        large_df.join(small_df.select("group"), "group", "left_semi")
    )
    groups = add_column_suffix(matched_tiles.select("group", "size").distinct(), "b")
    left_tiles = add_column_suffix(small_df, "a").join(
        groups, F.col("group_a") == F.col("group_b")
    )
    pairs = _join_tiles(left_tiles, matched_tiles, F.lit(0)).withColumn(
        "member_a", F.explode("members_a")
    )
    return pairs.select("member_a", F.explode("members_b").alias("member_b"))


def pair_linked_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return each pair of members from two linked groups once, along with the link's columns.

    Links have ``group_a``, ``size_a``, ``group_b`` and ``size_b``. A group may link to itself.
    """
    tiles = _tiles(_with_tile(members))
    exploded_links = links.withColumn(
        "tile_a", F.explode(F.sequence(F.lit(0), _n_tiles("size_a") - 1))
    )
    left_tiles = exploded_links.join(
        add_column_suffix(tiles.drop("size"), "a"), ["group_a", "tile_a"]
    )
    first_tile = F.when(
        F.col("group_a") == F.col("group_b"), F.col("tile_a")
    ).otherwise(0)
    return _explode_member_pairs(_join_tiles(left_tiles, tiles, first_tile))
