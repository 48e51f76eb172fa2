"""Typed access to JSON values stored as variants.

A JSON reader with a schema coerces the number 7 to the title "7", and a variant cast coerces the string "7" to
an id. These accessors return null unless the value already has the expected type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    parse_json,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from reelmill.functions.dates import (
    UTC_TIME_FORMAT,
    parse_day,
    parse_epoch_millis,
    parse_instant,
)

# Extended JSON wrapper keys.
DATE_WRAPPER = "$date"
LONG_WRAPPER = "$numberLong"

# JSON has no literals for these numbers, so writers quote them.
_NON_FINITE = ["NaN", "Infinity", "-Infinity"]

# Maps variant types to JSON type names. All other variant types are numbers.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def get_json_field(value: Column, key: str) -> Column:
    """Return the field `key`, or null if it is missing or `value` is not an object."""
    return try_variant_get(value, f"$['{key}']", "variant")


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    type_names = create_map(
        *(lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    variant_type = coalesce(
        substring_index(schema_of_variant(value), "<", 1), lit("VOID")
    )
    return coalesce(try_element_at(type_names, variant_type), lit("number"))


def to_variant_leaf_schema(data_type: DataType) -> DataType:
    """Replace every leaf type in `data_type` with variant, preserving its arrays and structs.

    A single cast to this schema unpacks a whole document, with null wherever an expected array or object is not one.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(to_variant_leaf_schema(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, to_variant_leaf_schema(field.dataType))
                for field in data_type
            ]
        )
    return VariantType()


def typed(value: Column, data_type: DataType) -> Column:
    """Convert `value` from `to_variant_leaf_schema(data_type)` to `data_type`, nulling only mistyped leaves."""
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: typed(item, data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [
            typed(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, TimestampNTZType):
        return unwrap_date(value)
    variant_type = schema_of_variant(value)
    if isinstance(data_type, DoubleType):
        type_matches = ~variant_type.isin("STRING", "BOOLEAN") | value.try_cast(
            "string"
        ).isin(_NON_FINITE)
    else:
        type_matches = variant_type == data_type.simpleString().upper()
    return when(type_matches, value.try_cast(data_type.simpleString()))


def wrap_date(timestamp: Column) -> Column:
    """Encode a timestamp as {"$date": "yyyy-MM-ddTHH:mm:ss.SSSZ"}. Null input returns null."""
    json_text = to_json(
        struct(timestamp.alias(DATE_WRAPPER)), {"timestampNTZFormat": UTC_TIME_FORMAT}
    )
    return when(timestamp.isNotNull(), parse_json(json_text))


def unwrap_date(value: Column) -> Column:
    """Parse a timestamp from a {"$date": ...} wrapper in any encoding, or a plain yyyy-MM-dd string as midnight."""
    date_value = get_json_field(value, DATE_WRAPPER)
    return coalesce(
        parse_instant(_integer_or_string_as_text(date_value)),
        parse_epoch_millis(
            _integer_or_string_as_text(get_json_field(date_value, LONG_WRAPPER))
        ),
        parse_day(value.try_cast("string")),
    )


def _integer_or_string_as_text(value: Column) -> Column:
    return when(
        schema_of_variant(value).isin("BIGINT", "STRING"), value.try_cast("string")
    )
