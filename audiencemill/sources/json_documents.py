"""Read and write nested JSON documents of any size without loading a whole one into memory.

Each document is one line of JSON, written as a sorted stream of fragments: its parent row, each
child row, and the brackets between them. Fragments are tab-separated. JSON parsers treat tabs as
whitespace, and a raw tab cannot occur in a JSON string, so Spark can split a document across tasks.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencemill.sources.outputs import resolve_readable_folder, replace_output

SECTION_COLUMN = "section"

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_HEAD_SECTION_INDEX = -1
# The low 33 bits of monotonically_increasing_id hold the row number within a task.
_ROWS_PER_TASK = 1 << 33


def write_documents(
    parent_df: DataFrame, sections: Mapping[str, DataFrame], key: str, path: str
) -> None:
    """Write one document per row of ``parent_df``, replacing the previous output.

    A document has the parent's fields and, per section, an array of the child rows with the same
    ``key``. Each child row includes its key and ``section``, and must have exactly one parent.
    """
    brackets = [
        f"{']' * bool(i)},{json.dumps(name)}:[" for i, name in enumerate(sections)
    ]
    brackets.append("]}" if sections else "}")
    fragments = [
        parent_df.select(
            key, F.lit(_HEAD_SECTION_INDEX).alias("place"), _row_to_json().alias("row")
        ),
        parent_df.select(
            key, F.explode(F.lit(list(range(len(brackets))))), F.lit(None)
        ),
        *[
            child_df.withColumn(SECTION_COLUMN, F.lit(name)).select(
                key, F.lit(index), _row_to_json()
            )
            for index, (name, child_df) in enumerate(sections.items())
        ],
    ]
    follows_row = (
        F.lag("row").over(Window.partitionBy(key).orderBy("place", "row")).isNotNull()
    )
    fragments_df = reduce(DataFrame.union, fragments).withColumn(
        "follows_row", follows_row
    )

    row = F.col("row")
    starts_file = F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
    unclosed_parent = F.concat_ws(
        "", F.when(~starts_file, "\n"), F.left(row, F.length(row) - 1)
    )
    text = (
        F.when(F.col("place") == _HEAD_SECTION_INDEX, unclosed_parent)
        .when(row.isNull(), F.lit(brackets)[F.col("place")])
        .otherwise(F.concat_ws("\t", F.when(F.col("follows_row"), ","), row))
    )
    writer = (
        fragments_df.sortWithinPartitions(key, "place", "row")
        .select(text)
        .write.format("text")
    )
    replace_output(
        parent_df.sparkSession, path, writer.options(lineSep="\t", maxRecordsPerFile=0)
    )


def read_document_rows(spark: SparkSession, path: str, fields: str) -> DataFrame:
    """Read ``fields`` from all parent and child rows, plus ``section`` (null for parents)."""
    fragment = F.ltrim("value", F.lit("\n"))
    fragments_df = spark.read.text(resolve_readable_folder(spark, path), lineSep="\t")
    # The appended brace closes a parent row. Child rows are already closed, so there it is ignored.
    parsed = F.from_json(
        F.concat(fragment, F.lit("}")),
        f"{fields}, {SECTION_COLUMN} STRING",
        _JSON_OPTIONS,
    )
    return fragments_df.filter(fragment.startswith("{")).select(
        F.inline(F.array(parsed))
    )


def _row_to_json() -> Column:
    return F.to_json(F.struct("*"), _JSON_OPTIONS)
