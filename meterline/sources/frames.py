"""Create small DataFrames from driver-side values."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from ``rows``, with a size known to the optimizer.

    Using Arrow avoids starting Python workers on the executors just to read the rows.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = [
        [field.toInternal(row[i]) for row in rows]
        for i, field in enumerate(struct_type)
    ]
    arrow_table = pa.table(columns, schema=to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)
