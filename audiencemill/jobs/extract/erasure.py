"""Apply erasure requests to the stored datasets and the stored extract."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.text import normalize_email
from audiencemill.operators.skew import lookup_join
from audiencemill.plans.extract import build_extract
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES, standard_spec
from audiencemill.session import run_concurrently
from audiencemill.sources.keyed_table import KeyedTable
from audiencemill.sources.tables import read_datasets, read_table
from audiencemill.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

_ERASE_FLAG_COLUMN = "_erased"


class ErasableStore:
    """Stored copies of both datasets and the extract that support per-client erasure."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.clients = KeyedTable(spark, f"{output}/clients", ["id"])
        self.financials = KeyedTable(spark, f"{output}/financials", ["id"])
        self.extract = KeyedTable(spark, f"{output}/extract", ["client_identifier"])

    def store(
        self,
        clients: DataFrame,
        financials: DataFrame,
        countries: Sequence[str] = CAMPAIGN_COUNTRIES,
    ) -> None:
        """Write only the missing tables, since overwriting one could restore erased rows."""
        extract = build_extract(clients, financials, standard_spec(countries))
        df_by_table = {
            self.clients: clients,
            self.financials: financials,
            self.extract: extract,
        }
        write_tasks = [
            partial(table.replace, df_by_table[table])
            for table in df_by_table
            if not table.exists()
        ]
        run_concurrently(self.spark, *write_tasks)

    def erase(self, opt_outs: DataFrame) -> dict[str, int]:
        """Apply erasure requests to all three tables and return the deleted row count for each.

        Only affected partitions are rewritten. Client rows are deleted last because they hold
        the only mapping from mailbox to id. A rerun after an interruption therefore resolves
        the same ids and completes the erasure.
        """
        erasure_requests = opt_outs.filter(F.col("reason") == "erase").select(
            normalize_email("email").alias("mailbox")
        )
        clients = self.clients.read().withColumn("mailbox", normalize_email("email"))
        ids = lookup_join(
            clients.select("mailbox", "id"), erasure_requests, ["mailbox"], "semi"
        )
        # Cache instead of writing a scratch table, which would leave a record of the erased ids.
        ids = ids.select("id").distinct().persist()
        try:
            # count() populates the cache, giving Spark the size statistics to choose a broadcast.
            log.info("Ids to erase: %d", ids.count())
            deleted_counts = {}
            deleted_counts["extract"], deleted_counts["financials"] = run_concurrently(
                self.spark,
                partial(erase_keys, self.extract, ids.toDF("client_identifier")),
                partial(erase_keys, self.financials, ids),
            )
            flag_fn = partial(_flag_clients, ids=ids, mailboxes=erasure_requests)
            null_id = self.spark.range(1).select(F.lit(None))
            deleted_counts["clients"] = _delete_flagged_rows(
                self.clients, flag_fn, ids.union(null_id)
            )
        finally:
            ids.unpersist()
        log.info("Rows erased: %s", deleted_counts)
        return deleted_counts


def _mark(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Flag the rows whose key is in ``keys``, a deduplicated single-column DataFrame."""
    flagged = lookup_join(
        rows, keys.withColumn(_ERASE_FLAG_COLUMN, F.lit(True)), keys.columns, "left"
    )
    return flagged.select(*rows.columns, _ERASE_FLAG_COLUMN)


def _flag_clients(
    clients: DataFrame, ids: DataFrame, mailboxes: DataFrame
) -> DataFrame:
    """Flag client rows for erasure by id, or by mailbox when the id is null."""
    has_id = F.col("id").isNotNull()
    flagged_by_id = _mark(clients.filter(has_id), ids)
    null_id_clients = clients.filter(~has_id).withColumn(
        "mailbox", normalize_email("email")
    )
    return flagged_by_id.unionByName(
        _mark(null_id_clients, mailboxes.distinct()).drop("mailbox")
    )


def erase_keys(table: KeyedTable, ids: DataFrame) -> int:
    """Delete the rows of the distinct ``ids``, leaving no readable copy, and return the count."""
    return _delete_flagged_rows(table, partial(_mark, keys=ids), ids)


def _delete_flagged_rows(
    table: KeyedTable, flag_fn: Callable[[DataFrame], DataFrame], keys: DataFrame
) -> int:
    """Delete the rows of ``keys`` that ``flag_fn`` flags, and return the deleted row count.

    Only partitions that contain such rows are rewritten.
    """
    observation = Observation()
    if affected_partitions := table.partitions_of(
        flag_fn(table.rows_for(keys)).filter(_ERASE_FLAG_COLUMN)
    ):
        flagged = flag_fn(table.read(affected_partitions)).observe(
            observation, F.count(_ERASE_FLAG_COLUMN).alias("rows")
        )
        table.replace(
            flagged.filter(F.col(_ERASE_FLAG_COLUMN).isNull()).drop(_ERASE_FLAG_COLUMN),
            affected_partitions,
        )
    table.blank_old_copies()
    return observation.get["rows"] if affected_partitions else 0


def client_erasure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Sequence[str] = CAMPAIGN_COUNTRIES,
) -> DataFrame:
    """Apply erasure requests to the working copies and return the remaining extract."""
    store = ErasableStore(spark, resolve_output_folder(spark, "client_erasure", output))
    store.store(*read_datasets(spark, data_dir), countries)
    store.erase(read_table(spark, data_dir, "opt_outs"))
    return store.extract.read()
