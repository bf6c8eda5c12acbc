"""Operators that turn raw text into training data for language models.

- Ingestion: ``html_extraction``, ``url_filters``, ``chats``.
- Filtering: ``quality``, ``toxicity``.
- Near-duplicate removal: ``simhash``, ``embedding_dedup``.
- Training preparation: ``token_counts``, ``mixing``, ``packing``.

Each operator takes DataFrames and reads only the columns it references. ``jobs`` applies them to
a directory of tables. The rest of Meterline does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
