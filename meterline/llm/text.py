"""Column expressions for text processing.

A word is a run of characters other than the space and U+0009 to U+000D, which is exactly what
``\\S+`` matches in Spark.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

from meterline.functions.values import ColumnOrName


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def words(text: Column) -> Column:
    """Split ``text`` into an array of words, preserving order."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains at least one word."""
    return text.rlike(r"\S")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression referenced in a lambda for every array element. Binding it as
    a lambda argument turns each reference into a lookup.
    """
    return transform(array(value), body)[0]


def sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each window of ``width`` elements in an array bound by ``let``."""
    last_start = size(items) - width
    starts = when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())
    return transform(
        starts, lambda i: combine(*(get(items, i + k) for k in range(width)))
    )
