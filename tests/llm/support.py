"""Helpers and small corpora for the corpus operator tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.catalog import Job, get_equivalent_sql
from tests.support import as_multiset, make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
EDGE_CASE_TEXTS = [
    *[None, "", " \t\n", "\x00", "1 2 3 !"],
    *["ÄÖ İ ß ΟΔΟΣ 😀 漢字", "x" * 200_000, "ab c " * 50_000],
]

_SYLLABLES = {
    "en": "th er on ing and wh ly sh ou ea".split(),
    "de": "sch ung keit ü ein ver pf tz ach ö".split(),
    "es": "ción ñ ado que ll rr os ez í mente".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words from syllables typical of ``lang``."""
    syllables = _SYLLABLES[lang]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with IDs from 0 and all metadata columns null."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    return df.withColumns({name: F.lit("the caller's own") for name in column_names})


def assert_matches_sql(spark: SparkSession, query: Job, data_dir: str) -> None:
    conn = duckdb.connect()
    for table_name in ("documents", "embeddings", "pages"):
        conn.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
    expected = conn.sql(get_equivalent_sql(query))
    result = query(spark, data_dir)
    assert result.columns == expected.columns
    assert as_multiset(result) == as_multiset(expected.fetchall())
