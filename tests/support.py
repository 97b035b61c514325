"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from audiencemill.catalog import Job, get_equivalent_sql

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")
_LINE_COLUMNS = {
    "file_name": TEXT,
    "line_no": LONG,
    "line_text": TEXT,
    "delivered_at": TIME,
}
SCHEMAS = {
    "client_records": {
        "id": LONG,
        "first_name": TEXT,
        "last_name": TEXT,
        "email": TEXT,
        "country": TEXT,
        "signed_up_at": TIME,
        "notes": TEXT,
    },
    "financial_records": {
        "id": LONG,
        "btc_a": TEXT,
        "cc_t": TEXT,
        "cc_n": TEXT,
        "amount": pa.decimal128(14, 2),
        "added_at": TIME,
    },
    "client_updates": {
        "change_id": LONG,
        "id": LONG,
        "change_type": TEXT,
        "email": TEXT,
        "country": TEXT,
        "merged_into": LONG,
        "changed_at": TIME,
        "received_at": TIME,
    },
    "campaign_mails": {
        "mail_id": LONG,
        "request_id": LONG,
        "id": LONG,
        "email": TEXT,
        "sent_at": TIME,
        "responded": pa.bool_(),
    },
    "opt_outs": {"email": TEXT, "reason": TEXT, "opted_out_at": TIME},
    "match_reviews": {
        "review_id": LONG,
        "id_a": LONG,
        "id_b": LONG,
        "same_person": pa.bool_(),
        "reviewed_at": TIME,
    },
    "extract_requests": {
        "request_id": LONG,
        "countries": pa.list_(TEXT),
        "requested_at": TIME,
    },
    "country_aliases": {"spelling": TEXT, "country": TEXT},
    "client_csv_lines": _LINE_COLUMNS,
    "financial_csv_lines": _LINE_COLUMNS,
    "branch_csv_lines": _LINE_COLUMNS,
    "customer": {"c_custkey": LONG, "c_name": TEXT, "c_mktsegment": TEXT},
    "orders": {"o_orderkey": LONG, "o_custkey": LONG, "o_totalprice": pa.float64()},
}

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def to_arrow_table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(to_arrow_schema(StructType.fromDDL(schema)), rows)
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write each dataset as a directory of three Parquet files, or one empty file if no rows."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        for part in range(3 if rows else 1):
            append_file(data_dir, name, rows[part::3])
    return str(data_dir)


def append_file(data_dir: Path | str, name: str, rows: Sequence[Sequence]) -> None:
    """Append a Parquet file to a dataset. Increasing mtimes set the streaming read order."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index:03}.parquet"
    pq.write_table(to_arrow_table(pa.schema(SCHEMAS[name]), rows), path)
    os.utime(path, (1_700_000_000 + file_index, 1_700_000_000 + file_index))


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def as_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, so comparisons ignore order but count duplicates."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in rows)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return conn.sql(sql)


def assert_matches_sql(result: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the job's equivalent SQL."""
    expected = run_sql(data_dir, get_equivalent_sql(job))
    types = [
        _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types))
    assert as_multiset(result) == as_multiset(expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counting_actions(spark: SparkSession) -> Iterator[list[str]]:
    """Collect the physical plans of the queries that run inside the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_executions() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = store.executionsList().takeRight(100)
        return (recent.apply(n) for n in range(recent.size()))

    last_id = max((e.executionId() for e in get_executions()), default=-1)
    yield plans
    plans += [
        e.physicalPlanDescription()
        for e in get_executions()
        if e.executionId() > last_id
    ]


def list_part_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function to crash on its ``call``-th call, and assert the block fails with it."""
    original, calls = getattr(owner, name), []

    def crashing_wrapper(*args: object, **kwargs: object) -> object:
        calls.append(name)
        if len(calls) == call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, crashing_wrapper)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
