"""Row filters, written as plain predicates so they can be pushed down to the scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencemill.operators.columns import column, require_columns


def is_in(name: str, values: Iterable[object]) -> Column:
    """Return a predicate for an exact match against any of ``values``. Nulls never match."""
    if isinstance(values, str):
        raise TypeError(f"Expected a list of values, not the single text {values!r}")
    return column(name).isin([value for value in values if value is not None])


def filter_in(df: DataFrame, name: str, values: Iterable[object]) -> DataFrame:
    """Keep rows whose column ``name`` is in ``values``. An empty list matches no rows."""
    require_columns(df, [name])
    return df.filter(is_in(name, values))


def filter_sql(df: DataFrame, predicate: str) -> DataFrame:
    """Keep rows that satisfy a SQL predicate."""
    try:
        return df.filter(predicate)
    except ParseException as error:
        raise ValueError(f"The predicate {predicate!r} does not parse") from error
    except AnalysisException as error:
        reason = str(error).splitlines()[0]
        raise ValueError(
            f"The predicate {predicate!r} does not fit the input: {reason}"
        ) from error


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order_by``, ascending with nulls last.

    An ordered preview takes the top ``n`` of each partition, avoiding a full sort.
    """
    if order_by:
        df = df.orderBy(*[column(name).asc_nulls_last() for name in order_by])
    return df.limit(n)


def is_in_with_pushdown(name: str, values: Iterable[int]) -> Column:
    """Build an ``IN`` predicate for thousands of integers that still lets Parquet skip pages.

    For lists longer than ``spark.sql.parquet.pushdown.inFilterThreshold``, only the minimum and
    maximum are pushed down, so the values are sorted and split into small chunks.
    """
    literals = [f"{value}L" for value in sorted(values)]
    chunks = [literals[start : start + 256] for start in range(0, len(literals), 256)]
    return F.expr(
        " OR ".join(f"`{name}` IN ({','.join(chunk)})" for chunk in chunks) or "false"
    )
