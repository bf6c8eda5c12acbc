"""Size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from meterline.sources.workspace import MaterializedResult


def bounded_sample(
    table: MaterializedResult, sample_hash: Column, max_rows: int
) -> DataFrame:
    """Sample approximately ``max_rows`` rows of ``table`` by ``sample_hash``, and never more.

    A smaller table is returned in full. Rows are filtered within each partition before the limit,
    so the number collected in one place does not grow with the number of tasks.
    """
    sampled_df = table.rows.where(pmod(sample_hash, lit(max(table.size, 1))) < max_rows)
    return sampled_df.orderBy(sample_hash).limit(max_rows)
