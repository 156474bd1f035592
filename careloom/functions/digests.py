"""Row hashes and checksums for change detection without a row-by-row comparison."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, size, struct, transform, xxhash64
from pyspark.sql.types import ArrayType, DataType, StructType

# Hashes are summed in three parts of this bit width, to avoid overflow for up to 2**41 rows.
_PART_BITS = 22


def hash_row(schema: StructType) -> Column:
    """Compute a 64-bit hash of an entire row, including arrays and structs.

    Spark's built-in hashes skip nulls, so moving a code to an adjacent null field would not change
    them. This hash also includes the position of each null.
    """
    return xxhash64(*_fields(col, schema))


def checksum(hash_col: str) -> Column:
    """Aggregate row hashes into an order-independent checksum that counts duplicate rows."""
    high, middle, low = (
        shiftright(hash_col, _PART_BITS * part_index) for part_index in (2, 1, 0)
    )
    total = F.sum(high).cast("decimal(19,0)")
    base = 1 << _PART_BITS
    for part in (middle, low):
        total = total * base + F.sum(part.bitwiseAND(base - 1))
    return total.cast("decimal(30,0)")


def _fields(get_field: Callable[[str], Column], schema: StructType) -> list[Column]:
    return [
        expr
        for field in schema
        for expr in _with_null_flags(get_field(field.name), field.dataType)
    ]


def _with_null_flags(value: Column, data_type: DataType) -> list[Column]:
    if isinstance(data_type, StructType):
        hash_inputs = _fields(value.getField, data_type)
    elif isinstance(data_type, ArrayType):
        elements = transform(
            value,
            lambda element: struct(*_with_null_flags(element, data_type.elementType)),
        )
        hash_inputs = [size(value), elements]
    else:
        hash_inputs = [value]
    return [value.isNull(), *hash_inputs]
