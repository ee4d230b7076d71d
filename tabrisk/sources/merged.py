"""A merge-on-read Parquet table that supports batch upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabrisk.sources import files
from tabrisk.sources.results import get_current_version, new_version

MAX_PARTS = 8


def _select_parts_to_compact(part_sizes: dict[str, int]) -> list[str]:
    """Select recent parts to compact at ``MAX_PARTS``, skipping old ones larger than all newer parts combined."""
    parts = list(part_sizes) if len(part_sizes) >= MAX_PARTS else []
    while parts and part_sizes[parts[0]] > sum(part_sizes[part] for part in parts[1:]):
        parts.pop(0)
    return parts


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that stores each batch as a separate part and merges the parts on read with ``combine``.

    ``combine`` reduces each key to one row and must be associative and commutative, like a sum or a maximum.
    Without it the table is append-only. A batch and its ``progress`` metadata are committed atomically, so
    a restarted job can tell where to resume.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    combine: Callable[[DataFrame], DataFrame] | None = None

    def _manifest(self) -> dict:
        version = get_current_version(self.spark, self.path)
        return version.manifest if version else {"parts": {}, "progress": None}

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{part}" for part in parts]
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        return self.combine(df).select(*df.columns) if self.combine else df

    def progress(self) -> dict | None:
        """Return the progress metadata of the last committed merge, or ``None`` if there is none."""
        return self._manifest()["progress"]

    def read(self) -> DataFrame:
        """Return the current rows, one per key if ``combine`` is set."""
        parts = self._manifest()["parts"]
        return self._folded(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def merge(self, changes: DataFrame, progress: dict) -> None:
        """Atomically upsert ``changes`` into the table."""
        part_sizes: dict[str, int] = self._manifest()["parts"]
        parts_to_compact = _select_parts_to_compact(part_sizes)
        df = (
            changes.unionByName(self._scan(parts_to_compact))
            if parts_to_compact
            else changes
        )
        with new_version(self.spark, self.path) as version:
            self._folded(df).write.parquet(version.folder)
            parts = {
                part: size
                for part, size in part_sizes.items()
                if part not in parts_to_compact
            }
            parts[version.folder.rpartition("/")[2]] = files.size_in_bytes(
                self.spark, version.folder
            )
            version.manifest.update(parts=parts, progress=progress)

    def merge_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch idempotently, skipping a committed batch that is replayed after a crash."""
        progress = self.progress()
        if progress is None or batch_id > progress["batch_id"]:
            self.merge(changes, {"batch_id": batch_id})
