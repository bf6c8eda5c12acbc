"""Shared storage for intermediate tables and default job outputs."""

import contextlib
import functools
import logging
import tempfile
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from meterline.errors import OutputError
from meterline.sources import files

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)


class MaterializedResult(NamedTuple):
    """A materialized intermediate result and an upper bound on its row count."""

    rows: DataFrame
    size: int


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder from ``spark.checkpoint.dir`` or the SparkContext.

    If none is configured, a local session falls back to a temporary folder. A cluster cannot,
    because each executor would see a different local folder.
    """
    sc = spark.sparkContext
    checkpoint_folder = (
        spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise OutputError(
            f"Set {_CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@functools.cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="meterline-")


def _get_application_folder(spark: SparkSession) -> str:
    return (
        f"{get_checkpoint_folder(spark)}/meterline/{spark.sparkContext.applicationId}"
    )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the checkpoint folder."""
    if output:
        return output.rstrip("/")
    folder = f"{_get_application_folder(spark)}/output-{uuid.uuid4().hex}"
    _log.info("No output folder was named; storing results in %s", folder)
    return folder


def materialize(rows: DataFrame) -> MaterializedResult:
    """Materialize ``rows`` as a Parquet table under the checkpoint folder.

    Later passes read that table, so losing an executor never triggers a rescan of the input.
    Rows are counted during the write; task retries can overcount but never undercount.
    """
    spark = rows.sparkSession
    folder = f"{files.create_temp_folder(spark, _get_application_folder(spark))}/rows"
    observation = Observation()
    rows.observe(observation, count("*").alias("size")).write.parquet(folder)
    return MaterializedResult(
        spark.read.schema(rows.schema).parquet(folder), observation.get["size"]
    )


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block and unpersist on exit.

    This suits micro-batches: they are cheap to recompute if an executor is lost, and materializing
    them would accumulate files in the checkpoint folder for as long as the stream runs.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
