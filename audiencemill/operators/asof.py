"""As-of (point-in-time) join of rows to the latest event with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencemill.operators.ordered import with_running_aggregates, running_max


def asof_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    tie_break: str,
    name: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a struct column ``name`` with the key's latest event at or before each row's time.

    Ties on event time go to the greatest ``tie_break``. Null times sort first, so an event
    without a time acts as an initial value. The struct is null if no event qualifies.
    The inputs are unioned and sorted once, which avoids a many-to-many join between a
    key's rows and events.
    """
    payload_columns = [
        column
        for column in events.columns
        if column not in (key, event_time, tie_break)
    ]
    timeline = df.withColumns(
        {"_time": F.col(row_time), "_is_row": F.lit(True)}
    ).unionByName(
        events.filter(F.col(key).isNotNull()).select(
            key,
            F.col(event_time).alias("_time"),
            F.lit(False).alias("_is_row"),
            F.struct(event_time, tie_break, *payload_columns).alias("_event"),
        ),
        allowMissingColumns=True,
    )
    aggregates = {name: running_max(F.col("_event"))}
    return (
        with_running_aggregates(timeline, [key], ["_time", "_is_row"], aggregates, like)
        .filter("_is_row")
        .select(*df.columns, name)
    )
