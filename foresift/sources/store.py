"""A merge-on-read Parquet table with atomic updates whose cost scales with the update size.

Each write adds a *run* of files in a new version directory and then commits a manifest listing the
current runs. Readers use the latest manifest, so an interrupted write leaves the table unchanged.
Rows are deduplicated by key at read time. Recent runs are compacted once their combined size
reaches that of an older run, so each row is rewritten only a logarithmic number of times.
Files are never modified or deleted. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foresift.operators.ranking import latest_per_key
from foresift.sources.filesystem import HadoopFolder

MIN_RUNS_TO_COMPACT = 8


@dataclass(frozen=True)
class _Manifest:
    """A table's definition and its ``runs``, as (version, size in bytes) pairs, oldest first."""

    schema: dict
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    reverse: bool = False
    sorted_by: Sequence[str] = ()
    runs: Sequence[tuple[int, int]] = ()
    last_batch: int = -1

    def resolve(self, rows: DataFrame) -> DataFrame:
        return (
            latest_per_key(rows, self.key, self.order, self.reverse)
            if self.key
            else rows
        )


@dataclass(frozen=True)
class TableStore:
    """A versioned Parquet table stored at ``path``."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether a manifest has been committed."""
        return bool(self._published())

    def create(
        self,
        schema: StructType,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
        reverse: bool = False,
        sorted_by: Sequence[str] = (),
    ) -> None:
        """Create an empty table if it does not exist.

        If ``key`` is set, the table keeps one complete row per key: the greatest by ``order``, or
        the least if ``reverse`` is set. Files are sorted by the ``sorted_by`` columns, so filters
        on those columns can skip Parquet pages.
        """
        if not self.exists():
            self._publish(
                _Manifest(schema.jsonValue(), key, order, reverse, sorted_by), version=0
            )

    def folders(self) -> list[str]:
        """Return the Parquet directories that make up the current table version."""
        return self._folders(self._manifest())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally restricted to the keys that ``key_filter`` keeps.

        The filter is applied to the scan before deduplication, so other keys are never shuffled.
        """
        return self._read(self._manifest(), key_filter)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite an unkeyed table with ``rows``."""
        self._add_run(rows, _Manifest(rows.schema.jsonValue()))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Idempotently append a batch to an unkeyed table. Batch IDs must be increasing."""
        manifest = self._manifest()
        if batch_id > manifest.last_batch:
            self._merge_if_due(
                self._add_run(rows, replace(manifest, last_batch=batch_id))
            )

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert a batch by key. Batches may arrive out of order or more than once."""
        manifest = self._manifest()
        self._merge_if_due(self._add_run(manifest.resolve(updates_df), manifest))

    def compact(self) -> None:
        """Compact all runs into one, which can be read without a shuffle."""
        self._merge(self._manifest(), first=0)

    def _merge_if_due(self, manifest: _Manifest) -> None:
        run_sizes = [size for _, size in manifest.runs]
        for first in range(len(run_sizes) - MIN_RUNS_TO_COMPACT + 1):
            if run_sizes[first] <= sum(run_sizes[first + 1 :]):
                self._merge(manifest, first)
                return

    def _merge(self, manifest: _Manifest, first: int) -> None:
        merged_df = self._read(replace(manifest, runs=manifest.runs[first:]))
        self._add_run(merged_df, replace(manifest, runs=manifest.runs[:first]))

    def _folder(self, name: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path}/{name}")

    def _published(self) -> list[str]:
        return [
            name for name in self._folder("manifests").names() if name.endswith(".json")
        ]

    def _manifest(self) -> _Manifest:
        if not (manifest_names := self._published()):
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return _Manifest(
            **json.loads(self._folder("manifests").read_text(max(manifest_names)))
        )

    def _folders(self, manifest: _Manifest) -> list[str]:
        return [f"{self.path}/versions/{version}" for version, _ in manifest.runs]

    def _read(
        self, manifest: _Manifest, key_filter: Callable | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        df = reader.parquet(*self._folders(manifest))
        df = key_filter(df) if key_filter else df
        return manifest.resolve(df) if len(manifest.runs) > 1 else df

    def _add_run(self, rows: DataFrame, base_manifest: _Manifest) -> _Manifest:
        version = max(map(int, self._folder("versions").names()), default=0) + 1
        sorted_df = (
            rows.sortWithinPartitions(*base_manifest.sorted_by)
            if base_manifest.sorted_by
            else rows
        )
        sorted_df.write.parquet(f"{self.path}/versions/{version}")
        size_bytes = self._folder(f"versions/{version}").size()
        manifest = replace(
            base_manifest, runs=[*base_manifest.runs, (version, size_bytes)]
        )
        self._publish(manifest, version)
        return manifest

    def _publish(self, manifest: _Manifest, version: int) -> None:
        self._folder("manifests").publish_text(
            f"{version:010}.json", json.dumps(asdict(manifest))
        )
