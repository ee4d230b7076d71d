"""Streaming jobs that pair a query with its output table."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabrisk.runtime import Workspace, session_settings, distribute_package
from tabrisk.sources.merged import MergeOnReadTable
from tabrisk.sources.results import get_current_version, read_result, write_result

Transform = Callable[[DataFrame], DataFrame]

# Rows can arrive arbitrarily late, so state is never evicted and must be able to grow beyond the JVM heap.
# Values already set on the session take precedence over these defaults.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that checkpoints to ``<folder>/checkpoint``, so it can be stopped and restarted at any time."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(
        self, state_partitions: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start the query with the given trigger, such as ``processingTime="1 minute"``.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first start.
        """
        writer = self.writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)
        with _start_lock:
            settings = {
                key: value
                for key, value in _STATE_SETTINGS.items()
                if self.spark.conf.get(key, None) is None
            }
            if state_partitions:
                settings["spark.sql.shuffle.partitions"] = str(state_partitions)
            with session_settings(self.spark, settings):
                return writer.start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(state_partitions, availableNow=True).awaitTermination()


def create_append_job(stream: DataFrame, folder: str) -> StreamJob:
    """Create a job that appends a stream to ``<folder>/table`` with exactly-once semantics."""
    spark = stream.sparkSession
    table_path = f"{folder}/table"
    writer = stream.writeStream.format("parquet").option("path", table_path)
    return StreamJob(
        spark,
        folder,
        writer,
        lambda: spark.read.schema(stream.schema).parquet(table_path),
    )


def create_upsert_job(
    stream: DataFrame, folder: str, to_changes: Transform, combine: Transform
) -> StreamJob:
    """Create a job that idempotently upserts each micro-batch's changes into ``<folder>/table``."""
    table = MergeOnReadTable(
        stream.sparkSession, f"{folder}/table", to_changes(stream).schema, combine
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch first: state is committed only if it is fully consumed, which a replay or a join may not do.
        with Workspace(stream.sparkSession, "batch") as workspace:
            table.merge_batch(to_changes(workspace.stage(batch_df)), batch_id)

    return StreamJob(
        stream.sparkSession,
        folder,
        stream.writeStream.foreachBatch(upsert_batch),
        table.read,
    )


def create_overwrite_job(agg_df: DataFrame, folder: str) -> StreamJob:
    """Create a job that overwrites ``<folder>/table`` with a bounded-size aggregate after each micro-batch."""
    spark = agg_df.sparkSession
    table_path = f"{folder}/table"

    def write_batch(batch_df: DataFrame, _: int) -> None:
        write_result(batch_df, table_path)

    def read_output() -> DataFrame:
        return (
            read_result(spark, table_path)
            if get_current_version(spark, table_path)
            else spark.createDataFrame([], agg_df.schema)
        )

    return StreamJob(
        spark,
        folder,
        agg_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        read_output,
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def deduplicate_stream(stream: DataFrame, key_cols: list[str]) -> DataFrame:
    """Deduplicate a stream on ``key_cols``, however late duplicates arrive. Rows with equal keys must be identical.

    Streaming deduplication has no partial aggregation, so a row repeated millions of times would overload one task.
    Each Arrow batch is therefore deduplicated map-side before the shuffle.
    """
    distribute_package(stream.sparkSession)
    return stream.mapInArrow(_deduplicate_batches, stream.schema).dropDuplicates(
        key_cols
    )
