"""Lossless CSV exports for tools that do not read Parquet.

Files follow RFC 4180 and each has a header. A null is an empty field and an empty string is a
pair of quotes. Timestamps keep microsecond precision, and strings keep whitespace and line breaks.
"""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from meterline.errors import OutputError
from meterline.sources import files

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Only needed for writing: Spark's default parser reads these faster than an explicit pattern does.
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
}
_SUCCESS_MARKER = "_SUCCESS"
# Glob for the files and folders that Spark leaves after a completed or interrupted export.
_EXPORT_FILES = "{part-*.csv,_SUCCESS,.*.crc,_temporary,__magic*,.spark-staging-*}"


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to ``folder`` as CSV, overwriting any previous export.

    Raises ``OutputError`` if the folder holds anything else, so a mistyped path cannot delete
    unrelated data.
    """
    if not files.all_entries_match(df.sparkSession, folder, _EXPORT_FILES):
        raise OutputError(
            f"{folder} holds something other than a CSV export; not replacing it"
        )
    try:
        df.write.mode("overwrite").options(**_DIALECT, **_TIME_FORMATS).csv(folder)
    except (PySparkException, Py4JJavaError) as error:
        raise OutputError(f"The CSV export to {folder} failed") from error


def is_exported(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a completed export."""
    return files.exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export with the given schema, failing on malformed records."""
    return spark.read.options(**_DIALECT).csv(
        folder,
        schema=schema,
        mode="FAILFAST",
        # Multiline files are not splittable, so enable this only when there are string columns.
        multiLine=any(isinstance(field.dataType, StringType) for field in schema),
        # Use a sentinel that never occurs in the data, so only unquoted empty fields become null.
        nullValue=uuid.uuid4().hex,
    )


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as CSV and return the rows read back from the export."""
    write_csv(df, folder)
    return read_csv(df.sparkSession, folder, df.schema)
