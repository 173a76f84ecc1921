"""Streaming duplicate detection for product images.

The job maintains two tables: the perceptual hash digest of each image, and an index from each
digest to its original image. If a late-arriving image turns out to be the original, only one index
row changes, regardless of how many duplicates are already stored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.operators.images import difference_hashes
from foresift.operators.joins import join_skewed
from foresift.session import materialize
from foresift.sources.inputs import Source
from foresift.streaming.feed import StreamingJob


def stream_image_duplicates(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Map each incoming image to its original, the earliest fetched image with the same digest."""
    job = StreamingJob(spark, output)
    hashes_df = difference_hashes(job.arrivals("product_images", inbox, source))
    digests_df = hashes_df.select("image_id", "fetched_at", "digest")
    photo_store = job.store("photos")
    index_store = job.store("index")
    photo_store.create(digests_df.schema)
    index_store.create(
        digests_df.schema, ["digest"], ["fetched_at", "image_id"], reverse=True
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        index_store.upsert(materialized_df)
        photo_store.append(materialized_df, batch_id)

    job.drain(digests_df.writeStream.foreachBatch(write_batch))
    originals_df = index_store.read().select(
        "digest", F.col("image_id").alias("original_id")
    )
    originals_with_counts_df = originals_df.join(
        photo_store.read().groupBy("digest").count(), "digest"
    )
    return join_skewed(
        photo_store.read(), originals_with_counts_df, ["digest"], "count"
    ).select(
        "image_id",
        "original_id",
        (F.col("original_id") != F.col("image_id")).alias("is_duplicate"),
    )
