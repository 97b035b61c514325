"""Strict parsing and type inference for string fields.

Spark's built-in casts trim spaces and accept values such as ``2024-1-5T`` or ``1.5d``. These
expressions accept only standard formats and return null instead of failing. They are independent
of the session time zone: a ``Z`` or offset is honored, and timestamps without one are read as UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from audiencemill.functions.text import fully_matches
from audiencemill.functions.times import to_utc_timestamp_ntz

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_FIXED_POINT_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,3})?"
_ZERO_PATTERN = r"[+-]?[0.]++(?:[eE].*)?"
_NON_FINITE_PATTERN = r"NaN|[+-]?(?:Infinity|Inf|inf)"
_DECIMAL_38_PATTERN = r"[+-]?0*+[0-9]{0,38}"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Digits beyond microsecond precision would be truncated, so only zeros are allowed there.
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6}0{0,3})?)?"
_LOCAL_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?:{_TIME_PATTERN})?"
_ZONED_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + _TIME_PATTERN + r" ?(?:Z|UTC|[+-][0-9]{2}(?::?[0-9]{2})?)"
)
_BOOLEAN_PATTERN = r"(?i:true|false)"

# Maps this module's parse type aliases to Spark types.
_SPARK_TYPES = {
    "decimal": "decimal(38,0)",
    "any_double": "double",
    "timestamp": "timestamp_ntz",
}
_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _NUMBER_PATTERN,
    "double": _NUMBER_PATTERN,
    "any_double": f"{_NUMBER_PATTERN}|{_NON_FINITE_PATTERN}",
    "date": _DATE_PATTERN,
    "boolean": _BOOLEAN_PATTERN,
}
_TYPE_BITS = {
    parse_type: 1 << bit
    for bit, parse_type in enumerate([*_PATTERNS, "timestamp", "timestamp_ltz"])
}
# Wider parse types, used when a column contains NaN, infinities or time zone offsets.
_WIDER_PARSE_TYPES = {"double": "any_double", "timestamp": "timestamp_ltz"}


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as ``data_type``, returning null if it is invalid.

    Leading zeros are allowed (``007`` is 7) and decimals round half up. In addition to Spark's
    types, ``any_double`` is a double that also accepts NaN and infinities. A bare ``decimal``
    means ``decimal(38,0)``, and a bare ``timestamp`` means ``timestamp_ntz`` in UTC.
    """
    base_type = data_type.partition("(")[0].strip().lower()
    spark_type = _SPARK_TYPES.get(data_type, data_type)
    if base_type == "string":
        return text
    if base_type == "timestamp_ltz":
        return _parse_instant(text)
    if base_type in ("timestamp", "timestamp_ntz"):
        local_ts = F.when(
            fully_matches(text, _LOCAL_TIMESTAMP_PATTERN),
            _cast_timestamp(text, "timestamp_ntz"),
        )
        return local_ts.otherwise(to_utc_timestamp_ntz(_parse_instant(text)))
    if base_type not in _PATTERNS:
        return text.try_cast(spark_type)
    return F.when(fully_matches(text, _PATTERNS[base_type]), text.try_cast(spark_type))


def compatible_type_mask(text: Column, plain_numbers: bool = False) -> Column:
    """Return a bitmask of the types that can represent the string, or null for null input.

    Aggregating with ``bit_and`` gives the types compatible with every value in a column. Unlike
    sampling, this merges exactly across partitions. A number is compatible with double unless it
    underflows or overflows. With ``plain_numbers``, double instead accepts only integer and
    fixed-point notation.
    """
    double_mask = F.lit(_build_type_mask("double", "any_double"))
    if not plain_numbers:
        magnitude = F.abs(text.try_cast("double"))
        in_range = (magnitude < float("inf")) & (
            (magnitude > 0) | fully_matches(text, _ZERO_PATTERN)
        )
        double_mask = F.when(in_range, double_mask).otherwise(0)

    # Failed casts incur exception overhead, so check the 32-bit range instead of casting to int.
    bigint_value = text.try_cast("bigint")
    wide_mask = _build_type_mask("decimal", "double", "any_double")
    integer_mask = (
        F.when(
            bigint_value.between(-(2**31), 2**31 - 1),
            wide_mask + _build_type_mask("bigint", "int"),
        )
        .when(bigint_value.isNotNull(), wide_mask + _build_type_mask("bigint"))
        .when(fully_matches(text, _DECIMAL_38_PATTERN), wide_mask)
        .otherwise(double_mask)
    )

    def temporal_mask(spark_type: str, *parse_types: str) -> Column:
        is_valid = _cast_timestamp(text, spark_type).isNotNull()
        return F.when(
            is_valid, _build_type_mask("timestamp_ltz", *parse_types)
        ).otherwise(0)

    return (
        F.when(fully_matches(text, _INTEGER_PATTERN), integer_mask)
        .when(
            fully_matches(
                text, _FIXED_POINT_PATTERN if plain_numbers else _NUMBER_PATTERN
            ),
            double_mask,
        )
        .when(
            fully_matches(text, _DATE_PATTERN),
            temporal_mask("date", "date", "timestamp"),
        )
        .when(
            fully_matches(text, _LOCAL_TIMESTAMP_PATTERN),
            temporal_mask("timestamp_ntz", "timestamp"),
        )
        .when(
            fully_matches(text, _ZONED_TIMESTAMP_PATTERN),
            temporal_mask("timestamp_ltz"),
        )
        .when(fully_matches(text, _BOOLEAN_PATTERN), _build_type_mask("boolean"))
        .when(
            fully_matches(text, _NON_FINITE_PATTERN),
            0 if plain_numbers else _build_type_mask("any_double"),
        )
        .when(text.isNotNull(), 0)
    )


def narrowest_type(mask: Column, candidate_types: Sequence[str]) -> Column:
    """Return the first of ``candidate_types`` allowed by ``mask``, falling back to ``string``."""
    matches = [
        F.when(_mask_has_type(mask, _WIDER_PARSE_TYPES.get(name, name)), name)
        for name in candidate_types
    ]
    return F.coalesce(*matches, F.lit("string"))


def narrowest_parse_type(mask: Column, candidate_types: Sequence[str]) -> Column:
    """Return the ``parse_as`` type that reads a column as its ``narrowest_type`` without loss."""
    parse_types = dict.fromkeys(
        t
        for name in candidate_types
        for t in (name, _WIDER_PARSE_TYPES.get(name, name))
    )
    return F.coalesce(
        *[F.when(_mask_has_type(mask, t), t) for t in parse_types], F.lit("string")
    )


def type_name(spark_type: str) -> str:
    """Convert an inferred Spark type to the name used in candidate type lists."""
    return spark_type.partition("(")[0].removesuffix("_ntz")


def _build_type_mask(*parse_types: str) -> int:
    return sum(_TYPE_BITS[parse_type] for parse_type in parse_types)


def _mask_has_type(mask: Column, parse_type: str) -> Column:
    if parse_type not in _TYPE_BITS:
        raise ValueError(f"The type {parse_type!r} cannot be inferred")
    return mask.bitwiseAND(_TYPE_BITS[parse_type]) != 0


def _parse_instant(text: Column) -> Column:
    zoned_text = (
        F.when(fully_matches(text, _ZONED_TIMESTAMP_PATTERN), text)
        .when(fully_matches(text, _DATE_PATTERN), F.concat(text, F.lit("T00:00Z")))
        .when(fully_matches(text, _LOCAL_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")))
    )
    return _cast_timestamp(zoned_text, "timestamp_ltz")


def _cast_timestamp(text: Column, spark_type: str) -> Column:
    """Add missing seconds before casting, since Spark only accepts a time zone after seconds."""
    return F.regexp_replace(text, r"\A(.{16})(?!:)", "$1:00").try_cast(spark_type)
