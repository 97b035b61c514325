"""Column expressions for parsing raw CSV lines, for jobs that must account for every line.

Spark's CSV reader silently repairs malformed quoting and pads short rows, which hides
the errors these jobs need to report.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from audiencemill.functions.text import as_column, fully_matches

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^"{separator}\r\n]*+'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def is_blank(line: Column | str) -> Column:
    return F.trim(line) == ""


def parse_header(line: Column | str) -> Column:
    """Split a header on commas into lowercase column names, trimming spaces and any BOM."""
    return F.transform(
        F.split(line, ","),
        lambda name: F.lower(F.btrim(name, F.lit(" " + _BYTE_ORDER_MARK))),
    )


def split_fields(line: Column | str, separator: str = ",") -> Column:
    """Split a line into unquoted fields, or return null if its quoting violates RFC 4180."""
    line = as_column(line)
    escaped_sep = re.escape(separator)
    field = _FIELD_PATTERN.format(separator=escaped_sep)
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(f"({field}){escaped_sep}"), 1
    )
    return F.when(fully_matches(line, r'[^"\r\n]*+'), F.split(line, escaped_sep)).when(
        fully_matches(line, f"(?:{field})(?:{escaped_sep}(?:{field}))*+"),
        F.transform(raw_fields, _unquote),
    )


def clear_field(line: Column | str, index: int) -> Column:
    """Return the line with the field at the zero-based ``index`` emptied.

    If quoting is malformed at or before ``index``, truncate the line before the malformed field.
    """
    field = r'(?:"(?:[^"]++|"")*+"(?=,|\z)|(?!")[^,]*+)'
    return F.when(
        as_column(line).rlike(rf"\A(?:{field},){{0,{index}}}+(?!{field})"),
        F.concat(F.regexp_extract(line, rf"\A(?:{field},)*+", 0), F.lit(",")),
    ).otherwise(F.regexp_replace(line, rf"\A((?:{field},){{{index}}}){field}", "$1"))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
