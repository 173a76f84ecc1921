"""Spark session setup, and the shared directory where jobs store intermediate results."""

import io
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from typing import Any
from zipfile import ZipFile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from foresift.sources.filesystem import HadoopFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22

_shipping, _supplied_applications = Lock(), set()


def build_session(
    app_name: str = "foresift",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. The library itself works with any session and time zone."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Avoid overhead on every small job: remote class lookups and plan strings for the Spark UI.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark appends a subdirectory and may normalize the URI scheme.
        configured_path = configured_dir.split(":/", 1)[-1].strip("/")
        if not (
            current_dir and posixpath.dirname(current_dir).endswith(configured_path)
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="foresift-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, so that tasks can import the code they run."""
    sc = spark.sparkContext
    with _shipping:
        if sc.applicationId in _supplied_applications:
            return
        with ZipFile(buffer := io.BytesIO(), "w") as archive:
            for name, source in _iter_source_files(files(__package__), __package__):
                archive.writestr(name, source)
        archive_dir, name = (
            new_scratch_path(spark, "code"),
            f"{__package__}-{uuid.uuid4().hex}.zip",
        )
        HadoopFolder(spark, archive_dir).write_bytes(name, buffer.getvalue())
        sc.addPyFile(f"{archive_dir}/{name}")
        _supplied_applications.add(sc.applicationId)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, giving Spark accurate size statistics and data skipping.

    A checkpoint keeps the planner's size estimate, which is far too low after an ``explode``. The
    table is written to a new directory, which is deleted when the application exits.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    HadoopFolder(df.sparkSession, path).delete_on_exit()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_in_parallel(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Concurrently run functions that each underutilize the cluster, and return results by name."""
    with ThreadPoolExecutor() as pool:
        with_session = inheritable_thread_target(spark)
        futures = {
            name: pool.submit(with_session(task)) for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    Spark's default is 64 MB, and each task holds several times that, all outside the JVM heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a scan has at least one partition per core, ahead of expensive per-row work.

    A large input already has more partitions than there are cores and is not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df
