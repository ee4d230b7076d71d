"""Cluster utilities used by all jobs: shared scratch storage, durable intermediate tables and package distribution."""

from __future__ import annotations

import atexit
import io
import logging
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabrisk.sources import files

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_BROADCAST_ROWS = 200_000

# Config key for the directory where built-in queries write their side outputs (tables and models).
OUTPUT_CONF_KEY = "spark.tabrisk.output"

_setup_lock = threading.RLock()
_applications_with_library: set[str] = set()
_overridden_settings: dict[tuple[SparkSession, str], list[str | None]] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="tabrisk-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            shared_dir = temp_dir.name
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/tabrisk-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, purpose: str) -> str:
    """Return the path for a query's side outputs: under ``OUTPUT_CONF_KEY`` if set, else in the shared directory."""
    base_dir = spark.conf.get(OUTPUT_CONF_KEY, None)
    output_dir = f"{base_dir}/{purpose}" if base_dir else scratch_folder(spark, purpose)
    log.info("Writing %s to %s", purpose, output_dir)
    return output_dir


def _app_scoped_path(spark: SparkSession, purpose: str) -> str:
    """Return a new table path that is only deleted at application exit, since lazy DataFrames may still read it."""
    scratch_dir = files.ScratchFolder(spark, scratch_folder(spark, purpose))
    scratch_dir.remove_at_exit()
    return f"{scratch_dir.path}/table"


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the data survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like ``checkpoint_to_storage``, but writes Parquet. Suits large data that is later counted or column-pruned."""
    path = _app_scoped_path(rows.sparkSession, "staged")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. The original values are restored once all threads have exited their blocks."""
    with _setup_lock:
        for key, value in settings.items():
            _overridden_settings.setdefault((spark, key), []).append(
                spark.conf.get(key, None)
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _setup_lock:
            for key in settings:
                *remaining_values, previous_value = _overridden_settings.pop(
                    (spark, key)
                )
                if remaining_values:
                    _overridden_settings[spark, key] = remaining_values
                if previous_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_value)


def clone_session(spark: SparkSession, defaults: Mapping[str, object]) -> SparkSession:
    """Create an isolated session with a copy of the current SQL settings, using ``defaults`` for unset keys."""
    new_session = spark.newSession()
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if spark.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


class Workspace:
    """A scratch directory in shared storage for one job's intermediate tables, deleted when the ``with`` block exits.

    Staged tables are durable, so their upstream shuffle files are cleaned up immediately. A multi-step job
    therefore only needs enough disk space for its largest step, rather than for all steps combined.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose

    def __enter__(self) -> Workspace:
        self._folder = files.ScratchFolder(
            self._spark, scratch_folder(self._spark, self._purpose)
        )
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def mounted_path(self) -> str | None:
        """Return a local path that tasks can open directly, or None if shared storage is not a mounted file system."""
        scheme, _, path = self._folder.path.partition(":")
        return path if scheme == "file" else None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` as a table that is readable until the ``with`` block exits."""
        return self._write(rows, self.new_path())

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialise the job's result as a table that is readable until the application exits."""
        return self._write(rows, _app_scoped_path(self._spark, self._purpose))

    def _write(self, rows: DataFrame, path: str) -> DataFrame:
        with session_settings(
            rows.sparkSession,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            rows.write.parquet(path, compression="zstd")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model coefficients, whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_join_hint(rows: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if ``n_rows`` is small enough, else a sort-merge join. Assumes the rows are narrow."""
    return rows.hint("broadcast" if n_rows <= MAX_BROADCAST_ROWS else "merge")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on all items concurrently, so that their Spark stages overlap and keep the executors busy."""
    items = list(items)
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the Python workers so that they can import it without having it installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _setup_lock:
        # A package imported from an archive was submitted with --py-files and is already on the workers.
        if sc.applicationId in _applications_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        path = files.qualify_path(spark, scratch_folder(spark, "library") + ".zip")
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _applications_with_library.add(sc.applicationId)
