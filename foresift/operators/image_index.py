"""A persistent index of image fingerprints for near-duplicate lookups.

The index stores each distinct fingerprint once, along with its search keys from ``near_search.py``.
Lookups therefore do not need to read the indexed images or recompute their search keys.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.operators.bounded import local_table
from foresift.operators.duplicates import CopyGroups
from foresift.operators.images import Grid, difference_hashes
from foresift.operators.joins import join_skewed
from foresift.operators.near_search import NearDuplicateSearch
from foresift.operators.pairs import as_tiles, pair_tile_members

SETTINGS_SCHEMA = (
    "height int, width int, max_distance double, complete boolean, key_words int"
)


def _copies(images: DataFrame, key: str, grid: Grid) -> CopyGroups:
    return CopyGroups.of(
        difference_hashes(images, grid).select(key, "digest", "fingerprint"), key
    )


@dataclass(frozen=True)
class ImageIndex:
    """Duplicate groups' fingerprints (``prints``) and the groups by search key (``tiles``)."""

    search: NearDuplicateSearch
    prints: DataFrame
    tiles: DataFrame

    @classmethod
    def of(
        cls,
        images: DataFrame,
        key: str,
        search: NearDuplicateSearch = NearDuplicateSearch(),
    ) -> "ImageIndex":
        """Build an index of the colour images in ``images``."""
        fingerprints_df = _copies(images, key, search.grid).prints
        return cls(search, fingerprints_df, as_tiles(search.buckets(fingerprints_df)))

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> "ImageIndex":
        """Load an index whose ``tables`` were written under a job's ``output_dir``."""
        settings_df, fingerprints_df, tiles_df = (
            spark.read.parquet(f"{output_dir}/index/{name}")
            for name in ("settings", "prints", "tiles")
        )
        height, width, max_distance, complete, key_words = settings_df.first()
        search = NearDuplicateSearch(
            max_distance, complete, Grid(height, width), key_words
        )
        return cls(search, fingerprints_df, tiles_df)

    def tables(self) -> dict[str, DataFrame]:
        """Return the index tables, keyed by the relative Parquet paths that ``load`` expects."""
        search = self.search
        settings = (
            *astuple(search.grid),
            search.max_distance,
            search.complete,
            search.key_words,
        )
        return {
            "index/settings": local_table(
                self.prints.sparkSession, [settings], SETTINGS_SCHEMA
            ),
            "index/prints": self.prints,
            "index/tiles": self.tiles,
        }

    def look_up(self, images: DataFrame, key: str) -> DataFrame:
        """Return each colour image's nearest ``match_id``, ``differing_bits`` and ``n_matches``.

        Ties are broken by smallest key, and every copy of an indexed image counts as a match. Query
        images are not compared with each other, and their keys may overlap with those in the index.
        """
        query_groups = _copies(images, key, self.search.grid)
        candidates_df = pair_tile_members(
            as_tiles(self.search.buckets(query_groups.prints)), self.tiles
        )
        links_df = self.search.verify(candidates_df, query_groups.prints, self.prints)
        matches_df = links_df.groupBy(F.col("group_a").alias("group"), "size_a").agg(
            F.min(F.struct("differing_bits", "group_b")).alias("nearest"),
            F.sum("size_b").alias("n_matches"),
        )
        return join_skewed(
            query_groups.members, matches_df, ["group"], "size_a", "left"
        ).select(
            F.col("member").alias(key),
            F.col("nearest.group_b").alias("match_id"),
            "nearest.differing_bits",
            F.zeroifnull("n_matches").alias("n_matches"),
        )
