"""Read a landing directory as a stream and process all available data."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foresift.sources.deliveries import split_into_batches
from foresift.sources.inputs import Source, load_table
from foresift.sources.outputs import resolve_output_dir
from foresift.sources.schemas import SCHEMAS
from foresift.sources.store import TableStore

FILES_PER_BATCH = 1_000
BACKFILL_BATCHES = 3


class StreamingJob:
    """A streaming job whose checkpoint and tables are stored under ``folder``."""

    def __init__(self, spark: SparkSession, output: str | None) -> None:
        self._spark = spark
        self.folder = resolve_output_dir(spark, output)

    def store(self, name: str) -> TableStore:
        """Return the store for the job's table with the given name."""
        return TableStore(self._spark, f"{self.folder}/{name}")

    def arrivals(self, table_name: str, inbox: str | None, source: Source) -> DataFrame:
        """Stream a table from ``inbox``, or from a snapshot of ``source`` if no inbox is given."""
        files_per_batch = FILES_PER_BATCH
        if inbox is None:
            snapshot = self._snapshot(table_name, source)
            [inbox] = snapshot.folders()
            files_per_batch = math.ceil(
                len(snapshot.read().inputFiles()) / BACKFILL_BATCHES
            )
        # With the default maxFileAge, Spark skips files over a week older than the newest file.
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(SCHEMAS[table_name]).parquet(inbox)

    def drain(self, writer: DataStreamWriter) -> None:
        """Process all data available since the last checkpoint, then stop."""
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        checkpointed_writer.trigger(availableNow=True).start().awaitTermination()

    def _snapshot(self, table_name: str, source: Source) -> TableStore:
        snapshot = self.store("backfill")
        if not snapshot.exists():
            batches = split_into_batches(
                load_table(self._spark, source, table_name), BACKFILL_BATCHES
            )
            snapshot.replace(reduce(DataFrame.union, batches))
        return snapshot
