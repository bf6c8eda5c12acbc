"""Small-file I/O through the Hadoop FileSystem API, so paths resolve as in Spark's readers."""

import contextlib
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from meterline.errors import OutputError


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_entries(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    """Return the entries of ``folder`` that match a glob pattern, sorted by name."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def all_entries_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether ``folder`` is missing or all its entries match a glob pattern, at any size."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return True
    return len(fs.listStatus(hadoop_path)) == len(_glob_entries(spark, folder, pattern))


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named folder that the caller created earlier in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextlib.contextmanager
def drafted(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique staging path and, on success, rename it to ``path``, which must not exist."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    yield staging_path
    (fs, source), (_, target) = _get_fs_and_path(spark, staging_path), _get_fs_and_path(
        spark, path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise OutputError(f"Another job wrote {path} at the same time; run again")


class Journal:
    """An append-only log of versioned JSON documents, where the latest version is current.

    Documents are committed by atomic rename, so readers never see a partial write. Only one writer
    at a time is supported; on a conflict, the later writer fails instead of overwriting the other.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.folder = folder
        entries = _glob_entries(spark, folder, "*.json")
        latest_name = entries[len(entries) - 1].getPath().getName() if entries else "0"
        self._number = int(latest_name.removesuffix(".json"))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"

    def latest(self) -> dict[str, Any] | None:
        """Return the latest document, or None if the journal is empty."""
        if not self._number:
            return None
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path(self._number))
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def append(self, document: dict[str, Any]) -> None:
        """Commit ``document`` as the next version."""
        with drafted(self._spark, self._path(self._number + 1)) as staging_path:
            fs, hadoop_path = _get_fs_and_path(self._spark, staging_path)
            stream = fs.create(hadoop_path)
            try:
                stream.write(json.dumps(document, indent=1).encode())
            finally:
                stream.close()
        self._number += 1
