"""Write streams to output tables and manage the lifecycle of their queries."""

from collections.abc import Callable, Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterline.session import configured
from meterline.sources.frames import create_small_df
from meterline.sources.stored_table import StoredTable
from meterline.sources.streams import Pace

Settings = Mapping[str, str]

# For state with a few rows per hour or day, where more partitions only add commit overhead.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}

_POLL_SECONDS = 1


class Sinks:
    """Manage a job's streaming queries. Exiting the ``with`` block awaits their termination."""

    def __init__(self, spark: SparkSession, trigger_config: Pace) -> None:
        self._spark = spark
        self._pace = trigger_config
        self._queries: list[StreamingQuery] = []
        self._when_done: list[Callable[[], None]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            if exc_type is None:
                self._wait()
        finally:
            for query in self._queries:
                query.stop()

    def append(self, stream_df: DataFrame, path: str) -> None:
        """Append the stream to a Parquet table, exactly once. Read it with ``read_appended``."""
        self._start(stream_df.writeStream.format("parquet").option("path", path), path)

    def update(
        self,
        stream_df: DataFrame,
        mode: str,
        table: StoredTable,
        write_batch: Callable[[DataFrame], None],
        state_conf: Settings | None = None,
    ) -> None:
        """Update ``table`` by calling ``write_batch`` on each micro-batch.

        The last batch may be replayed after a restart, so ``write_batch`` must be idempotent.
        """

        def create_table_if_missing() -> None:
            if not table.exists:
                write_batch(create_small_df(self._spark, [], stream_df.schema))

        writer = stream_df.writeStream.outputMode(mode).foreachBatch(
            lambda df, _: write_batch(df)
        )
        self._start(writer, table.path, state_conf)
        self._when_done.append(create_table_if_missing)

    def _start(
        self, writer: DataStreamWriter, path: str, state_conf: Settings | None = None
    ) -> None:
        interval = self._pace.every
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{path}_checkpoint"
        )
        with configured(self._spark, state_conf or {}):
            self._queries.append(writer.start())

    def _wait(self) -> None:
        active = list(self._queries)
        while active:
            active = [
                query for query in active if not query.awaitTermination(_POLL_SECONDS)
            ]
        for callback in self._when_done:
            callback()


def read_appended(stream_df: DataFrame, path: str) -> DataFrame:
    """Read the committed rows that ``Sinks.append`` has written for ``stream_df``."""
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)
