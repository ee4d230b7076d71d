"""Versioned result tables that a rerun can replace without deleting any data.

Each write goes to a new subfolder, ``v000001``, ``v000002`` and so on, and is committed by writing its
manifest. Readers use the latest committed version, so they never see a partial write, and a failed run leaves
the previous result in place. Assumes a single writer per table at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabrisk.runtime import run_concurrently
from tabrisk.sources import files

_MANIFEST = "_manifest.json"

_FORMAT_OPTIONS = {
    "parquet": {},
    # Escape quotes by doubling them and preserve whitespace, so that any string survives a round trip.
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# Null is written as an empty field and the empty string as "". The reader substitutes nullValue for empty fields,
# so it can distinguish the two only if nullValue is a sentinel that never occurs in the data.
_READ_OPTIONS = {"nullValue": "\x00null\x00"}


@dataclass
class Version:
    """A table version's folder and the JSON manifest stored with it."""

    folder: str
    manifest: dict = field(default_factory=dict)


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    return sorted(
        int(name[1:])
        for name in files.list_child_names(spark, path)
        if re.fullmatch(r"v\d{6,}", name)
    )


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield a new version to write to, and commit it if the block exits without an error."""
    version_number = max(_list_version_numbers(spark, path), default=0) + 1
    version = Version(f"{path}/v{version_number:06d}")
    yield version
    manifest_path = f"{version.folder}/{_MANIFEST}"
    files.write_bytes(
        spark, f"{manifest_path}.pending", json.dumps(version.manifest).encode()
    )
    files.move(spark, f"{manifest_path}.pending", manifest_path)


def get_current_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    for version_number in reversed(_list_version_numbers(spark, path)):
        folder = f"{path}/v{version_number:06d}"
        if files.exists(spark, f"{folder}/{_MANIFEST}"):
            return Version(
                folder, json.loads(files.read_bytes(spark, f"{folder}/{_MANIFEST}"))
            )
    return None


def _read_version(spark: SparkSession, version: Version) -> DataFrame:
    file_format = version.manifest["format"]
    schema = StructType.fromJson(version.manifest["schema"])
    return spark.read.load(
        version.folder,
        file_format,
        schema,
        **_FORMAT_OPTIONS[file_format],
        **_READ_OPTIONS,
    )


def write_result(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` as a new Parquet or CSV version of the table at ``path``, and read it back."""
    with new_version(df.sparkSession, path) as version:
        df.write.save(version.folder, file_format, **_FORMAT_OPTIONS[file_format])
        version.manifest.update(format=file_format, schema=df.schema.jsonValue())
    return _read_version(df.sparkSession, version)


def commit_parquet_result(
    spark: SparkSession, parquet_folder: str, schema: StructType, path: str
) -> DataFrame:
    """Move existing Parquet files into a new table version and read it back. A missing folder is treated as empty."""
    with new_version(spark, path) as version:
        files.make_folder(spark, parquet_folder)
        files.make_folder(spark, path)
        files.move(spark, parquet_folder, version.folder)
        version.manifest.update(format="parquet", schema=schema.jsonValue())
    return _read_version(spark, version)


def write_results(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, lambda name: write_result(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by ``write_result``."""
    version = get_current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"No complete result has been written to {path}")
    return _read_version(spark, version)
