"""Process the client change (CDC) feed, which may contain duplicate and out-of-order rows.

Changes to an id are applied in order of ``changed_at``, then ``change_id``. Every change
except a delete contains the client's full new record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencemill.operators.ordered import top_n_per_key

CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


def is_delete() -> Column:
    return F.col("change_type").eqNullSafe("delete")


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change for each id."""
    return top_n_per_key(
        updates, ["id"], [F.desc(name) for name in CHANGE_ORDER_COLUMNS]
    )


def changes_to_client_rows(changes: DataFrame) -> DataFrame:
    """Convert changes to client rows, dropping deletes. Expects only the latest change per id."""
    return changes.filter(~is_delete()).select("id", "email", "country")
