"""Backfill a streaming job by replaying stored tables in arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros

from tabrisk.sources import files
from tabrisk.streaming.job import StreamJob

N_ARRIVAL_BATCHES = 3

# The arrival batches processed by each run. The job stops between runs and restarts from its checkpoint.
BATCHES_BY_RUN = (
    range(0, N_ARRIVAL_BATCHES - 1),
    range(N_ARRIVAL_BATCHES - 1, N_ARRIVAL_BATCHES),
)

_MIN_BYTES_PER_PARTITION = 1 << 19
_MAX_BYTES_PER_PARTITION = 1 << 28
_MAX_PARTITIONS = 20_000


def assign_arrival_batch(df: DataFrame) -> Column:
    """Return each row's batch index, splitting ``received_at`` into ``N_ARRIVAL_BATCHES`` approximate quantile bins."""
    arrival_micros = unix_micros(col("received_at").cast("timestamp"))
    quantiles = [i / N_ARRIVAL_BATCHES for i in range(1, N_ARRIVAL_BATCHES)]
    boundaries = (
        df.agg(percentile_approx(arrival_micros, quantiles, 100)).first()[0] or []
    )
    return sum(
        ((arrival_micros > boundary).cast("int") for boundary in boundaries), lit(0)
    )


class _ReplaySource:
    """A file source that stages a table's arrival batches and moves them to a landing folder on demand."""

    def __init__(self, df: DataFrame, folder: str):
        self._spark = df.sparkSession
        self._staging = f"{folder}/staging"
        self._landing = f"{folder}/landing"
        self._schema = df.drop("received_at").schema
        df.withColumn("wave", assign_arrival_batch(df)).drop(
            "received_at"
        ).write.parquet(self._staging, partitionBy="wave")
        files.make_folder(self._spark, self._landing)
        self.n_bytes = files.size_in_bytes(self._spark, self._staging)

    def release(self, batch_ids: range) -> DataFrame:
        """Move the batches to the landing folder and return a stream that reads them in as many micro-batches."""
        n_files = 0
        for batch_id in batch_ids:
            if file_names := files.list_child_names(
                self._spark, f"{self._staging}/wave={batch_id}"
            ):
                n_files += sum(name.endswith(".parquet") for name in file_names)
                files.move(
                    self._spark,
                    f"{self._staging}/wave={batch_id}",
                    f"{self._landing}/wave-{batch_id}",
                )
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": max(1, -(-n_files // len(batch_ids))),
        }
        return self._spark.readStream.load(
            self._landing, "parquet", self._schema, **options
        )


def _estimate_state_partitions(spark: SparkSession, n_bytes: int) -> int:
    """Size the partition count to the input, keeping it low because every batch opens and commits each state store."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_bytes // _MIN_BYTES_PER_PARTITION
    )
    return max(
        2, parallelism, min(n_bytes // _MAX_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    )


def replay(
    job_factory: Callable[..., StreamJob], folder: str, *tables: DataFrame
) -> DataFrame:
    """Replay ``tables`` and return the job's output. ``job_factory`` takes one stream per table and a ``folder``."""
    sources = [_ReplaySource(df, f"{folder}/feed-{i}") for i, df in enumerate(tables)]
    for batch_ids in BATCHES_BY_RUN:
        job = job_factory(
            *[source.release(batch_ids) for source in sources], folder=folder
        )
        job.catch_up(
            _estimate_state_partitions(
                job.spark, sum(source.n_bytes for source in sources)
            )
        )
    return job.result()
