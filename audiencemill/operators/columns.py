"""Select, rename and drop columns. Names are case-insensitive, as they are in Spark."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RenameRules = Mapping[str, str | None] | Iterable[tuple[str | None, str | None]]


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(
    df: DataFrame, names: Iterable[str], dataset: str = "the input"
) -> None:
    existing = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in existing]
    if missing:
        raise ValueError(f"Unknown columns {missing}: {dataset} has {df.columns}")


def require_distinct_names(names: Iterable[str], operation: str) -> None:
    counts = Counter(name.lower() for name in names)
    duplicates = [name for name, count in counts.items() if count > 1]
    if duplicates:
        raise ValueError(f"{operation} would yield these columns twice: {duplicates}")


def select_columns(
    df: DataFrame, names: Sequence[str] | None, dataset: str = "the input"
) -> DataFrame:
    """Select the given columns in order, or all columns if ``names`` is ``None`` or empty."""
    if not names:
        return df
    require_columns(df, names, dataset)
    require_distinct_names(names, "The selection")
    return df.select(*map(column, names))


def rename_columns(df: DataFrame, rules: RenameRules) -> DataFrame:
    """Apply ``(old, new)`` rename rules sequentially, preserving column order and values.

    ``a -> b`` followed by ``b -> c`` renames ``a`` to ``c``. Rules with an empty name, or
    for a missing column, are ignored.
    """
    names = df.columns
    for old, new in rules.items() if isinstance(rules, Mapping) else rules:
        if old and new:
            names = [new if name.lower() == old.lower() else name for name in names]
    require_distinct_names(names, "Renaming")
    return df.toDF(*names)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*names)
