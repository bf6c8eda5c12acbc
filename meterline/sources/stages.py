"""Multi-stage runs that persist each stage's result and resume from the first incomplete stage."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterline.errors import OutputError
from meterline.sources.files import Journal
from meterline.sources.stored_table import StoredTable


def ensure_same_source(spark: SparkSession, folder: str, source: str) -> None:
    """Record the run's source and fail if it is resumed with another, which would mix results."""
    journal = Journal(spark, f"{folder}/_run")
    current_run = {"source": source.rstrip("/")}
    previous_run = journal.latest()
    if previous_run is None:
        journal.append(current_run)
    elif previous_run != current_run:
        raise OutputError(
            f"{folder} holds the analysis of {previous_run['source']}; use a new folder"
        )


def stored_stage(
    spark: SparkSession,
    path: str,
    compute: Callable[..., DataFrame],
    *arguments: object,
) -> StoredTable:
    """Return the table at ``path``, computing it unless a previous run already committed it."""
    table = StoredTable(spark, path)
    if not table.exists:
        table.replace(compute(*arguments))
    return table
