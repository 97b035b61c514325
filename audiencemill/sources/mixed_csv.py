"""Read CSV files with different layouts into one typed table, matching columns by header name.

Spark's reader assumes one header and one separator for all files. Here each file has its own. The
layouts form a table with one row per file that is joined to the lines, so the number of Spark jobs
does not depend on the number of files or layouts. Only column names are collected to the driver.
Records must be single lines of UTF-8.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencemill.functions.csv_lines import is_blank, split_fields
from audiencemill.functions.text import normalize_lookup_key, null_if_empty
from audiencemill.functions.times import to_utc_timestamp_ntz
from audiencemill.operators.columns import select_columns
from audiencemill.operators.skew import lookup_join
from audiencemill.sources.csv_files import ALL_TYPES, infer_types, cast_columns
from audiencemill.sources.deliveries import filter_data_lines
from audiencemill.sources.files import is_folder, glob_exists, qualify_path
from audiencemill.sources.workspace import materialize

SEPARATORS = ",;\t|"
LINEAGE_COLUMNS = ("source_file", "source_line")
REJECT_REASONS = ("bad_header", "bad_quoting", "bad_field_count")
# More distinct column names than this suggests that files start with data instead of a header.
MOST_COLUMNS = 10_000


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob as ``file_name``, ``line_no``, ``line_text``, ``delivered_at``.

    This is the schema of the delivery archive, so line-level reconciliation jobs can also take raw
    files. File names are relative to the folder. Large files are read in parallel and lines are
    never sorted: each block's line numbers are offset by the line count of the preceding blocks.
    """
    if not glob_exists(spark, path):
        raise FileNotFoundError(f"No CSV input at {path}")
    root = qualify_path(spark, path)
    root = (root if is_folder(spark, path) else root.rpartition("/")[0]) + "/"
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        *[
            "_metadata.file_path",
            "_metadata.file_block_start",
            "_metadata.file_modification_time",
        ],
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    # Materialize, since a second scan could split the files differently and generate other IDs.
    lines = materialize(lines, "lines")
    block_keys = ["file_path", "file_block_start"]
    blocks = lines.groupBy(*block_keys, "file_modification_time").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    # The path is URI-encoded. Escape plus signs, which url_decode would turn into spaces.
    file_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    relative_path = F.when(
        file_path.startswith(root), F.substr(file_path, F.lit(len(root) + 1))
    ).otherwise(file_path)
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    blocks = blocks.select(
        *block_keys,
        relative_path.alias("file_name"),
        (cumulative_lines - F.col("last")).alias("shift"),
        to_utc_timestamp_ntz(F.col("file_modification_time")).alias("delivered_at"),
    )
    joined_df = lookup_join(lines, materialize(blocks, "blocks"), block_keys)
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return joined_df.select("file_name", line_no, "line_text", "delivered_at")


class MixedCsvParser:
    """Parse numbered lines into valid ``rows``, ``rejected`` lines and a per-file ``report``.

    A file's separator is the one in ``separators`` that splits its header into the most fields,
    with ties going to the first. Column names are lowercased, trimmed and mapped through
    ``aliases``. An empty name becomes ``column_<position>``, and duplicates become ``<name>_2`` and
    so on. Blank lines are skipped. Every other line is either parsed or rejected with a reason: a
    blank or malformed header, invalid quoting, or a field count that differs from the header's.
    Duplicate lines are kept, and empty input yields no rows.
    """

    def __init__(
        self,
        lines: DataFrame,
        aliases: Mapping[str, str] | None = None,
        separators: Sequence[str] = SEPARATORS,
    ) -> None:
        if not separators or any(len(sep) != 1 or sep in '"\r\n' for sep in separators):
            raise ValueError(
                "Each separator must be one character, and no quote or line break"
            )
        self._lines = filter_data_lines(lines)
        self._separators = separators
        self._layouts = materialize(
            _layouts(lines, aliases or {}, separators), "layouts"
        )

    def column_names(self) -> list[str]:
        """Return the column names of all files, ordered by their lowest position in any header."""
        positions = self._layouts.select(F.posexplode("names").alias("place", "name"))
        min_positions = positions.groupBy("name").agg(F.min("place").alias("place"))
        name_rows = (
            min_positions.orderBy("place", "name").limit(MOST_COLUMNS + 1).collect()
        )
        if len(name_rows) > MOST_COLUMNS:
            raise ValueError(
                f"The files name over {MOST_COLUMNS} columns; do all have a header?"
            )
        return [row.name for row in name_rows]

    def rows(
        self,
        columns: Sequence[str] | None = None,
        types: Mapping[str, str] | None = None,
        inferred: Sequence[str] = ALL_TYPES,
    ) -> DataFrame:
        """Return ``source_file``, ``source_line`` and ``columns`` (all if empty) for valid lines.

        Empty fields and columns missing from a file are null. As in ``read_csv``, ``types``
        specifies the columns to cast. If it is omitted, each column gets the first of the
        ``inferred`` types that fits its values across all files.
        """
        names = self.column_names()
        field_indexes = F.transform(
            F.lit(names).cast("array<string>"),
            lambda name: (F.array_position("names", name) - 1).cast("int"),
        )
        values = [
            null_if_empty(F.get("fields", F.col("places")[index])).alias(name)
            for index, name in enumerate(names)
        ]
        valid_df = self._judged(
            self._layouts.withColumn("places", field_indexes)
        ).filter("fault IS NULL")
        untyped_df = valid_df.select("file_name", "line_no", *values).toDF(
            *LINEAGE_COLUMNS, *names
        )
        selected_columns = list(columns or names)
        if types is None:
            types = (
                infer_types(select_columns(untyped_df, selected_columns), inferred)
                if selected_columns
                else {}
            )
        return cast_columns(
            select_columns(untyped_df, [*LINEAGE_COLUMNS, *selected_columns]), types
        )

    def rejected(self) -> DataFrame:
        """Return ``file_name``, ``line_no``, ``fault`` and ``line_text`` for rejected lines."""
        rejected_df = self._judged(self._layouts).filter("fault IS NOT NULL")
        return rejected_df.select("file_name", "line_no", "fault", "line_text")

    def report(self) -> DataFrame:
        """Return each file's ``separator``, ``names``, ``row_count`` and rejects per reason."""
        counts = self._judged(self._layouts).groupBy("file_name")
        counts = counts.agg(
            F.count_if(F.col("fault").isNull()).alias("row_count"),
            *[
                F.count_if(F.col("fault") == reason).alias(reason)
                for reason in REJECT_REASONS
            ],
        )
        return self._layouts.join(counts, "file_name", "full").fillna(0)

    def _judged(self, layouts: DataFrame) -> DataFrame:
        layouts = layouts.withColumn("width", F.array_size("names")).drop("names")
        splits = [
            F.when(F.col("separator") == sep, split_fields("line_text", sep))
            for sep in self._separators
        ]
        reject_reason = (
            F.when(F.col("width").isNull(), "bad_header")
            .when(F.col("fields").isNull(), "bad_quoting")
            .when(F.size("fields") != F.col("width"), "bad_field_count")
        )
        joined_df = lookup_join(self._lines, layouts, ["file_name"], "left")
        # The explode blocks predicate pushdown, so each line is split only once.
        joined_df = joined_df.withColumn(
            "fields", F.explode(F.array(F.coalesce(*splits)))
        )
        return joined_df.withColumn("fault", reject_reason)


def _layouts(
    lines: DataFrame, aliases: Mapping[str, str], separators: Sequence[str]
) -> DataFrame:
    """Detect each file's ``separator`` and column ``names``; both are null for a bad header."""
    header = F.ltrim("line_text", F.lit("\N{BYTE ORDER MARK}"))
    splits = F.array(
        *[F.when(~is_blank(header), split_fields(header, sep)) for sep in separators]
    )
    field_counts = F.transform("cuts", F.array_size)
    best_index = (F.array_position(field_counts, F.array_max(field_counts)) - 1).cast(
        "int"
    )
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", splits.alias("cuts")
    )
    headers = headers.select(
        "file_name",
        F.get(F.lit(list(separators)), best_index).alias("separator"),
        _normalize_column_names(F.get("cuts", best_index), aliases).alias("names"),
    )
    headers = headers.withColumn("names", _suffix_duplicate_names(F.col("names")))
    # A suffixed duplicate can collide with a name that is already in the header.
    has_unique_names = F.array_distinct("names") == F.col("names")
    return headers.withColumns(
        {c: F.when(has_unique_names, F.col(c)) for c in ("separator", "names")}
    )


def _normalize_column_names(fields: Column, aliases: Mapping[str, str]) -> Column:
    def normalize_name(field: Column, index: Column) -> Column:
        name = normalize_lookup_key(field)
        alias_matches = [
            F.when(
                name == normalize_lookup_key(F.lit(alias)),
                normalize_lookup_key(F.lit(canonical)),
            )
            for alias, canonical in aliases.items()
        ]
        default_name = F.when(name == "", F.format_string("column_%d", index + 1))
        return F.coalesce(*alias_matches, default_name, name)

    return F.transform(fields, normalize_name)


def _suffix_duplicate_names(names: Column) -> Column:
    def add_suffix(name: Column, index: Column) -> Column:
        seen_names = F.concat(
            F.lit(list(LINEAGE_COLUMNS)), F.slice(names, 1, index + 1)
        )
        count = F.size(seen_names) - F.size(F.array_remove(seen_names, name))
        return F.when(count > 1, F.format_string("%s_%d", name, count)).otherwise(name)

    return F.transform(names, add_suffix)
