"""Column expressions for validating numbers and handling missing values."""

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(number: float) -> str:
    """Return a SQL expression for the exact double value, including infinities."""
    return f"double('{float(number)!r}')"


def is_positive_sql(name: str) -> str:
    """Return a SQL predicate that is true for finite positive numbers and false otherwise.

    Spark sorts NaN above infinity, so plain comparisons suffice and are pushed down to Parquet.
    """
    column = quoted(name)
    return f"({column} IS NOT NULL AND {column} > 0 AND {column} < double('inf'))"


def is_finite_sql(name: str) -> str:
    """Return a SQL predicate that is false for null, NaN or infinite values and true otherwise."""
    column = quoted(name)
    return f"({column} IS NOT NULL AND abs(double({column})) < double('inf'))"


def as_column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return expr(quoted(value)) if isinstance(value, str) else value


def constant_doubles(values: Mapping[str, float | None]) -> dict[str, Column]:
    """Return a literal double column for each value, keyed by name."""
    return {name: lit(value).cast("double") for name, value in values.items()}


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning a true literal if there are none."""
    return functools.reduce(operator.and_, list(conditions) or [lit(True)])


def is_positive(name: str) -> Column:
    """True for a finite positive number; never null."""
    return expr(is_positive_sql(name))


def is_finite(name: str) -> Column:
    """True for a number that is not null, NaN or infinite; never null."""
    return expr(is_finite_sql(name))


def is_between(name: str, low: float, high: float) -> Column:
    """True for a number between ``low`` and ``high``, inclusive."""
    return expr(
        f"{quoted(name)} >= {double_sql(low)} AND {quoted(name)} <= {double_sql(high)}"
    )


def finite(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"if({is_finite_sql(name)}, {quoted(name)}, NULL)")


def null_if_int_overflow(name: str) -> Column:
    """Replace values outside the 32-bit integer range with null."""
    return when(is_between(name, -(2**31), 2**31 - 1), as_column(name))
