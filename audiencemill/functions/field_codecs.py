"""Lossless encoding and decoding of typed values as CSV field strings.

Spark's CSV writer rejects arrays, structs and maps, so they are encoded as JSON. Binary values
are hex-encoded. Timestamps use ISO 8601 with microsecond precision, and time-zone-aware ones are
written in UTC regardless of the session time zone. Unsupported types, such as variants and
year-month intervals, are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from audiencemill.functions.times import to_utc_timestamp_ntz

_NESTED_TYPES = (ArrayType, MapType, StructType)
# JSON represents these types natively. All other scalars are embedded as encoded strings.
_JSON_NATIVE_TYPES = (BooleanType, IntegralType, DecimalType, DoubleType)
_CASTABLE_TYPES = (
    *(StringType, NumericType, BooleanType, DateType),
    *(DayTimeIntervalType, NullType),
)


def encode_field(value: Column, data_type: DataType) -> Column:
    """Encode a value of ``data_type`` as a string, preserving nulls."""
    if isinstance(data_type, _NESTED_TYPES):
        return F.to_json(
            _to_json_value(value, data_type), {"ignoreNullFields": "false"}
        )
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, TimestampType):
        return F.concat(
            encode_field(to_utc_timestamp_ntz(value), TimestampNTZType()), F.lit("Z")
        )
    if isinstance(data_type, TimestampNTZType):
        return F.replace(value.cast("string"), F.lit(" "), F.lit("T"))
    if isinstance(data_type, _CASTABLE_TYPES):
        return value.cast("string")
    raise ValueError(
        f"A value of type {data_type.simpleString()} cannot be written as a CSV field"
    )


def decode_field(text: Column, data_type: DataType) -> Column:
    """Decode a string produced by ``encode_field`` back to ``data_type``."""
    if isinstance(data_type, _NESTED_TYPES):
        return _from_json_value(
            F.from_json(text, _json_type(data_type), {"mode": "FAILFAST"}), data_type
        )
    if isinstance(data_type, BinaryType):
        return F.unhex(text)
    return F.lit(None) if isinstance(data_type, NullType) else text.cast(data_type)


def _map_entries_type(map_type: MapType) -> ArrayType:
    """Return the array-of-entries type used to encode a map, since JSON keys must be strings."""
    return ArrayType(
        StructType().add("key", map_type.keyType).add("value", map_type.valueType)
    )


def _json_type(data_type: DataType) -> DataType:
    if isinstance(data_type, MapType):
        return _json_type(_map_entries_type(data_type))
    if isinstance(data_type, ArrayType):
        return ArrayType(_json_type(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(field.name, _json_type(field.dataType)) for field in data_type]
        )
    return data_type if isinstance(data_type, _JSON_NATIVE_TYPES) else StringType()


def _to_json_value(value: Column, data_type: DataType) -> Column:
    """Recursively convert a value to the JSON-compatible type given by ``_json_type``."""
    if data_type == _json_type(data_type):
        return value
    if isinstance(data_type, MapType):
        return _to_json_value(F.map_entries(value), _map_entries_type(data_type))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _to_json_value(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _to_json_value(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return encode_field(value, data_type)


def _from_json_value(value: Column, data_type: DataType) -> Column:
    """Convert the output of ``_to_json_value`` back to ``data_type``."""
    if data_type == _json_type(data_type):
        return value
    if isinstance(data_type, MapType):
        return F.map_from_entries(_from_json_value(value, _map_entries_type(data_type)))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _from_json_value(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _from_json_value(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return decode_field(value, data_type)
