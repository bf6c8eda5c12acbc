"""Lossless schema merging and alignment for inputs with different columns and types."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StructField,
    StructType,
)

from meterline.errors import InputError
from meterline.functions.values import quoted

_EXACT_SUFFIX = "_exact"


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Return the union of the given schemas, matching columns by lowercase name.

    Mixed integer types widen to bigint, and a mix with floating point widens to double. A double
    cannot represent every bigint, so a widened bigint column gets an extra ``<name>_exact`` column
    for values that could lose precision. Any other type conflict raises ``InputError``.
    """
    types_by_column: dict[str, set[DataType]] = {}
    for schema in schemas:
        for field in schema:
            types_by_column.setdefault(field.name.lower(), set()).add(field.dataType)

    merged_types = {
        name: _resolve_common_type(name, types)
        for name, types in types_by_column.items()
    }
    for name, types in types_by_column.items():
        if LongType() in types and merged_types[name] == DoubleType():
            merged_types.setdefault(name + _EXACT_SUFFIX, LongType())
    return StructType(
        [StructField(name, data_type) for name, data_type in merged_types.items()]
    )


def _resolve_common_type(name: str, types: set[DataType]) -> DataType:
    if len(types) == 1:
        return next(iter(types))
    if all(isinstance(data_type, IntegralType) for data_type in types):
        return LongType()
    if all(
        isinstance(data_type, IntegralType | FloatType | DoubleType)
        for data_type in types
    ):
        return DoubleType()
    type_names = ", ".join(sorted(data_type.simpleString() for data_type in types))
    raise InputError(f"Column {name} has types that cannot be combined: {type_names}")


def align_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Align ``df`` to a schema from ``merge_schemas``, filling missing columns with null."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}

    def build_column_sql(name: str) -> str:
        if name in source_types:
            return quoted(name)
        base_name = name.removesuffix(_EXACT_SUFFIX)
        if source_types.get(base_name) != LongType():
            return "NULL"
        return f"if({quoted(base_name)} BETWEEN {-(2**53)} AND {2**53}, NULL, {quoted(base_name)})"

    select_exprs = [
        f"{build_column_sql(name)} AS {quoted(name)}" for name in target_schema.names
    ]
    return df.selectExpr(*select_exprs).to(target_schema)
