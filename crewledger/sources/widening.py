"""Lossless schema widening, limited to the type promotions that Spark's Parquet reader supports without a rewrite."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    MapType,
    NullType,
    StructField,
    StructType,
)

# Each type can be read as any later type in its chain.
WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("date", "timestamp_ntz"))
EXACT_AS_DOUBLE = {"tinyint", "smallint", "int", "float", "double"}
# The narrowest decimal that each integral type can be read as, determined by its physical storage width.
INTEGRAL_TO_DECIMAL = {
    **dict.fromkeys(["tinyint", "smallint", "int"], DecimalType(10, 0)),
    "bigint": DecimalType(20, 0),
}
MAX_DECIMAL_PRECISION = 38
# Pairs of a declared type and the type that some writers store it as. The reader accepts the second as the first.
EQUIVALENT_TYPES = {("timestamp_ntz", "timestamp"), ("string", "binary")}


def widened(stored: StructType, incoming: StructType, prefix: str = "") -> StructType:
    """Merge two schemas, widening the stored columns to fit the incoming types and appending new columns.

    Applies recursively to structs, arrays and maps. Field names are matched case-insensitively.
    """
    fields: dict[str, StructField] = {}
    for field in (*stored.toNullable(), *incoming.toNullable()):
        existing_field = fields.get(field.name.lower(), field)
        widened_type = _widen_type(
            prefix + existing_field.name, existing_field.dataType, field.dataType
        )
        fields[field.name.lower()] = StructField(existing_field.name, widened_type)
    return StructType(list(fields.values()))


def widen_schema(declared: StructType, actual: StructType) -> StructType:
    """Widen the declared fields to fit the actual types, ignoring undeclared fields, including those inside arrays."""
    return widened(declared, _prune_to_declared(declared, actual))


def _prune_to_declared(declared: DataType, actual: DataType) -> DataType:
    match declared, actual:
        case StructType(), StructType():
            declared_types = {field.name.lower(): field.dataType for field in declared}
            matched = (
                (field, declared_types[field.name.lower()])
                for field in actual
                if field.name.lower() in declared_types
            )
            return StructType(
                [
                    StructField(field.name, _prune_to_declared(dtype, field.dataType))
                    for field, dtype in matched
                ]
            )
        case ArrayType(), ArrayType():
            return ArrayType(
                _prune_to_declared(declared.elementType, actual.elementType)
            )
    return (
        declared
        if (declared.simpleString(), actual.simpleString()) in EQUIVALENT_TYPES
        else actual
    )


def _widen_type(name: str, stored: DataType, incoming: DataType) -> DataType:
    match stored, incoming:
        case StructType(), StructType():
            return widened(stored, incoming, f"{name}.")
        case ArrayType(), ArrayType():
            return ArrayType(
                _widen_type(name, stored.elementType, incoming.elementType)
            )
        case MapType(), MapType() if stored.keyType == incoming.keyType:
            return MapType(
                stored.keyType, _widen_type(name, stored.valueType, incoming.valueType)
            )
        case (NullType(), other) | (other, NullType()):
            return other

    type_names = stored.simpleString(), incoming.simpleString()
    if type_names[0] == type_names[1]:
        return stored
    for chain in WIDENING_CHAINS:
        if set(type_names) <= set(chain):
            return (
                stored
                if chain.index(type_names[0]) > chain.index(type_names[1])
                else incoming
            )
    if set(type_names) <= EXACT_AS_DOUBLE:
        return DoubleType()
    decimals = [
        INTEGRAL_TO_DECIMAL.get(dtype.simpleString(), dtype)
        for dtype in (stored, incoming)
    ]
    if all(isinstance(dtype, DecimalType) for dtype in decimals):
        scale = max(dtype.scale for dtype in decimals)
        precision = scale + max(dtype.precision - dtype.scale for dtype in decimals)
        if precision <= MAX_DECIMAL_PRECISION:
            return DecimalType(precision, scale)
    raise ValueError(
        f"The column {name} cannot be widened from {type_names[0]} to hold {type_names[1]}"
    )
