"""Incremental analysis that processes one batch at a time without rereading earlier batches."""

from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, stack, try_divide

from meterline.columns import COLUMN_NAME, MODE_IMPUTED_COLUMNS, RATE_CODE
from meterline.models.summary import TripSummary
from meterline.operators import charts
from meterline.operators.imputation import (
    ImputationStats,
    FillValues,
    get_imputable_columns,
    known_for_cleaning,
)
from meterline.operators.order_statistics import mode
from meterline.operators.tally import WEIGHT
from meterline.session import run_concurrently
from meterline.sources.files import Journal
from meterline.sources.stored_table import read_stored, write_table


class RollingAnalysis:
    """Maintains cumulative summaries and the results after each batch.

    Each step writes its summaries to a separate directory before committing one journal entry, so
    an interrupted run leaves the previous step intact.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self._spark, self._folder = spark, state_dir
        self._journal = Journal(spark, f"{state_dir}/results")

    def steps(self) -> list[dict[str, Any]]:
        """Return the results after each batch: fill values, four charts, fences and fare line."""
        return (self._journal.latest() or {}).get("steps", [])

    def has(self, source: str) -> bool:
        """Return whether the batch named ``source`` has been processed."""
        return any(step["source"] == source for step in self.steps())

    def add(self, source: str, trips: DataFrame) -> None:
        """Add a batch of raw ``trips``, skipping it if ``source`` has already been processed."""
        if self.has(source):
            return
        steps = self.steps()
        summary, fill_stats_df, row_count = run_concurrently(
            self._spark,
            lambda: TripSummary.of(trips),
            lambda: _aggregate_fill_stats(trips),
            trips.count,
        )
        previous_dir, output_dir = (
            f"{self._folder}/step-{len(steps) + offset}" for offset in (0, 1)
        )
        if steps:
            summary = summary.plus(read_stored(self._spark, f"{previous_dir}/trips"))
            fill_stats_df = fill_stats_df.union(
                read_stored(self._spark, f"{previous_dir}/fills")
            )
            row_count += steps[-1]["row_count"]
        write_table(summary.tally.entries, f"{output_dir}/trips")
        sum_exprs = (F.sum(name).alias(name) for name in (WEIGHT, "total"))
        fill_stats_df = write_table(
            fill_stats_df.groupBy(COLUMN_NAME, "value").agg(*sum_exprs),
            f"{output_dir}/fills",
        )
        step = {"step": len(steps) + 1, "source": source, "row_count": row_count}
        self._journal.append(
            {
                "steps": [
                    *steps,
                    step | _results(summary, _compute_fill_values(fill_stats_df)),
                ]
            }
        )


def _aggregate_fill_stats(trips: DataFrame) -> DataFrame:
    """Return value counts for mode-imputed columns, and count and sum for mean-imputed columns."""
    stats = ImputationStats.of(
        trips, *get_imputable_columns(trips), known=known_for_cleaning
    )
    mode_exprs = {
        name: (f"double({alias})", WEIGHT, "NULL")
        for name, alias in stats.modes.items()
    }
    mean_exprs = {
        name: ("NULL", f"{alias}_count", f"{alias}_sum")
        for name, alias in stats.means.items()
    }
    stack_args = [
        arg
        for name, exprs in (mode_exprs | mean_exprs).items()
        for arg in (lit(name.lower()), *map(expr, exprs))
    ]
    stack_expr = stack(lit(len(mode_exprs | mean_exprs)), *stack_args)
    return stats.entries.select(stack_expr.alias(COLUMN_NAME, "value", WEIGHT, "total"))


def _compute_fill_values(fill_stats_df: DataFrame) -> FillValues:
    mean_expr = try_divide(F.sum("total"), F.sum(WEIGHT))
    column_stats = sorted(
        fill_stats_df.groupBy(COLUMN_NAME).agg(mode("value"), mean_expr).collect()
    )
    return FillValues(
        {
            name: mode_value
            for name, mode_value, _ in column_stats
            if name in MODE_IMPUTED_COLUMNS
        },
        {
            name: mean
            for name, _, mean in column_stats
            if name not in MODE_IMPUTED_COLUMNS
        },
    )


def _results(summary: TripSummary, fill_values: FillValues) -> dict[str, Any]:
    def collect_records(df: DataFrame) -> list[dict[str, Any]]:
        return [row.asDict() for row in sorted(df.collect())]

    tasks = {
        "fare_histogram": lambda: collect_records(
            charts.fare_distribution(summary.fares())
        ),
        "fare_histogram_0_100": lambda: collect_records(
            charts.fare_distribution(summary.charted_fares())
        ),
        "fare_center": summary.fare_center,
        "hourly_demand": lambda: collect_records(summary.hourly_profile()),
        "distance_fare_relation": summary.trend,
        "fare_line": lambda: summary.fare_line(fill_values.modes.get(RATE_CODE)),
    }
    results = run_concurrently(summary.tally.entries.sparkSession, *tasks.values())
    return {
        "fill_values": asdict(fill_values),
        **dict(zip(tasks, results, strict=True)),
    }
