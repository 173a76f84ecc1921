"""Read directories of image files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.session import materialize_as_parquet, get_shuffle_partitions
from foresift.sources.files import list_input_files, list_input_paths, input_file_path

UNREADABLE = -1
SIZE_COLUMNS = ["height", "width", "n_channels"]
# Match files that are missing their format's end marker: a PNG without an IEND chunk, a JPEG
# without an end-of-image marker after its last start-of-scan marker, or a GIF without a trailer.
TRUNCATED_IMAGE_PATTERNS = (
    r"\x89PNG(?!.*IEND\xAE\x42\x60\x82)",
    r"\xFF\xD8(?>.*\xFF\xDA\x00(?:\x08\x01|\x0A\x02|\x0C\x03|\x0E\x04))(?!.*\xFF\xD9)",
    r"GIF8(?!.*\x00\x3B\x00*\z)",
)


def is_truncated(content: Column) -> Column:
    """Check whether an image file is truncated, as a decoder would silently fill in the rest."""
    return F.decode(content, "ISO-8859-1").rlike(
        rf"(?s)\A(?:{'|'.join(TRUNCATED_IMAGE_PATTERNS)})"
    )


class ImageFolder:
    """A directory decoded in the JVM by Spark's image source, which detects formats by content."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        paths = list_input_paths(spark, directory)
        self._decoded = spark.read.format("image").load(paths)
        self._raw = spark.read.format("binaryFile").load(paths)
        # Cap the task count; by default Spark launches a task for every few dozen small files.
        self._n_tasks = max(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )

    def files(self) -> DataFrame:
        """Return the ``file_path`` of every file, including hidden and empty files."""
        return list_input_files(self._raw)

    def images(self) -> DataFrame:
        """Decode all but empty or truncated files. Dimensions are ``UNREADABLE`` on failure."""
        truncated_df = self._raw.filter(is_truncated(F.col("content"))).select(
            input_file_path()
        )
        decoded_df = self._decoded.select(
            input_file_path(),
            "image.height",
            "image.width",
            F.col("image.nChannels").alias("n_channels"),
            F.col("image.data").alias("pixels"),
        )
        skipped_df = materialize_as_parquet(truncated_df.coalesce(self._n_tasks))
        # An anti join would be pushed below the coalesce and set up again every few dozen files.
        skipped_paths_df = skipped_df.select(F.col("file_path").alias("cut_off"))
        joined_df = decoded_df.coalesce(self._n_tasks).join(
            skipped_paths_df, F.expr("file_path = cut_off"), "left"
        )
        return joined_df.filter(F.col("cut_off").isNull()).drop("cut_off")
