"""Taxi trip cleaning, fare analytics and fare models on Apache Spark.

The main steps operate on DataFrames and can be imported from the top-level package::

    cleaned = clean(read_trips(spark, "trips/2022-01.parquet"))
    charts.hourly_profile(cleaned).show()
    train(cleaned).summary().show()

The package is layered; each layer imports only from those listed before it:

- ``functions``: column expressions.
- ``sources``: reading input data and writing results.
- ``operators``: DataFrame transformations and statistics.
- ``models``: fitting and scoring.
- ``plans`` and ``streaming``: runnable batch and streaming jobs.
"""

from meterline.models.training import train
from meterline.operators import charts
from meterline.operators.cleaning import clean
from meterline.operators.outliers import trim
from meterline.sources.csv_export import write_csv
from meterline.sources.stored_table import read_stored
from meterline.sources.tables import read_trips

__all__ = ["charts", "clean", "read_stored", "read_trips", "train", "trim", "write_csv"]
