"""Resample sources to target weights using hash thresholds, without sorting the documents.

Each document has a deterministic pseudo-random rank. A source is repeated in full as many times
as its target allows, and documents ranked below a threshold are sampled once more. The threshold
comes from a histogram of tokens by rank, in which only the boundary bucket is refined. Samples
are nested: with the same seed, a larger target selects a superset of a smaller one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencemill.llm.frames import unique_column_name, word_count
from audiencemill.operators.columns import column
from audiencemill.sources.workspace import materialize

# The quota table has one row per source and is broadcast, so inputs with more sources are rejected.
MOST_SOURCES = 100_000
_RANK_BITS = 60
_BUCKET_BITS = 10

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass
class _SamplingQuota:
    """Sampling plan for a source: ``passes`` full copies, plus rows ranked below ``threshold``."""

    source: Source
    source_size: int
    target: float
    passes: int
    threshold: int = 0


_QUOTA_TYPES = (pa.string(), pa.int64(), pa.float64(), pa.int64(), pa.int64())


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: float,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's ``max_repeats``."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_tokens = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        share = remaining_tokens * active_weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_repeats) * sizes[source])
        remaining_tokens -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


class DataMixture:
    """Resample documents so that each source approximates its target share of tokens.

    ``weights`` maps each source to its weight, or is a callable that builds the mapping from the
    list of sources (in code point order, nulls last). Sources without a weight are excluded. The
    mixture targets ``total_share`` times the corpus token count, and no document appears more than
    ``max_repeats`` times. ``size`` is a document's token count and defaults to the word count of
    ``text``.

    Documents are never split, so a source deviates from its target by at most half a document. A
    null source is treated as a distinct source. A null or empty text has zero tokens and is
    sampled by rank like any other. Rows are not deduplicated: rows with the same id, or with a null
    id, share a rank and are sampled together. Texts are never truncated. Empty input produces
    empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        total_share: float = 1.0,
        max_repeats: int = 1,
        size: Column | None = None,
        id_column: str = "doc_id",
        source_column: str = "source",
        seed: int = 0,
    ) -> None:
        self._docs = docs
        self._source = column(source_column).cast("string")
        self._rank = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), column(id_column)), 64 - _RANK_BITS
        )
        size = (
            word_count("text")
            if size is None
            else F.greatest(size.cast("bigint"), F.lit(0))
        )
        doc_sizes = docs.select(
            column(id_column).alias("doc_id"),
            self._source.alias("source"),
            size.alias("size"),
            self._rank.alias("rank"),
        )
        self._sized = materialize(doc_sizes, "sizes")

        source_sizes = self._source_sizes()
        weights = weights(list(source_sizes)) if callable(weights) else weights
        total_tokens = Fraction(total_share) * sum(source_sizes.values())
        quotas, budgets = {}, {}
        for source, target in compute_source_targets(
            source_sizes, weights, total_tokens, max_repeats
        ).items():
            passes, budgets[source] = divmod(target, source_sizes[source] or 1)
            quotas[source] = _SamplingQuota(
                source, source_sizes[source], float(target), passes
            )
        self._find_thresholds(
            quotas,
            {source: float(budget) for source, budget in budgets.items() if budget},
        )
        self._quotas = _create_small_df(
            docs.sparkSession,
            dict(zip(_SamplingQuota.__annotations__, _QUOTA_TYPES)),
            [astuple(quota) for quota in quotas.values()],
        )

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``
        and ``source``.
        """
        with_quota = self._with_quota(self._sized, F.col("source"), "quota")
        copies = _num_copies(F.col("quota"), F.col("rank"))
        return with_quota.select(
            "doc_id",
            "size",
            "quota.source_size",
            "quota.target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy, with the original columns and without a shuffle."""
        quota_column = unique_column_name(self._docs, "_quota")
        copy_column = unique_column_name(self._docs, "_copy")
        with_quota = self._with_quota(self._docs, self._source, quota_column)
        repeats = F.array_repeat(
            F.lit(0), _num_copies(F.col(quota_column), self._rank).cast("int")
        )
        return with_quota.withColumn(copy_column, F.explode(repeats)).drop(
            quota_column, copy_column
        )

    def _with_quota(self, rows: DataFrame, source: Column, name: str) -> DataFrame:
        quotas = F.broadcast(self._quotas.select(F.struct("*").alias(name)))
        return rows.join(quotas, source.eqNullSafe(F.col(name)["source"]))

    def _source_sizes(self) -> dict[Source, int]:
        totals = self._sized.groupBy("source").agg(F.sum("size"))
        rows = (
            totals.orderBy(F.asc_nulls_last("source")).limit(MOST_SOURCES + 1).collect()
        )
        if len(rows) > MOST_SOURCES:
            raise ValueError(
                f"Cannot weigh more than {MOST_SOURCES} sources; group them first"
            )
        return dict(rows)

    def _find_thresholds(
        self, quotas: dict[Source, _SamplingQuota], budgets: dict[Source, float]
    ) -> None:
        """Refine each threshold by ten bits per pass until its boundary bucket holds one rank."""
        for shift in range(_RANK_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
            if not budgets:
                return
            search_ranges = [
                (source, quotas[source].threshold, budget)
                for source, budget in budgets.items()
            ]
            for boundary in self._boundary_buckets(search_ranges, shift):
                remaining = budgets.pop(boundary.source) - boundary.before
                if boundary.first == boundary.last:
                    quotas[boundary.source].threshold = boundary.first + (
                        2 * remaining >= boundary.tokens
                    )
                else:
                    quotas[boundary.source].threshold = boundary.bucket << shift
                    budgets[boundary.source] = remaining

    def _boundary_buckets(self, search_ranges: list[tuple], shift: int) -> list:
        """Return, per source, the sub-bucket where cumulative tokens reach the remaining budget."""
        types = {"searched": pa.string(), "start": pa.int64(), "budget": pa.float64()}
        ranges_df = F.broadcast(
            _create_small_df(self._sized.sparkSession, types, search_ranges)
        )
        in_range = (
            F.shiftright(F.col("rank") - F.col("start"), shift + _BUCKET_BITS) == 0
        )
        histogram = (
            self._sized.filter("size > 0")
            .join(ranges_df, F.col("source").eqNullSafe(F.col("searched")) & in_range)
            .groupBy("source", "budget", F.shiftright("rank", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("tokens"),
                F.min("rank").alias("first"),
                F.max("rank").alias("last"),
            )
        )
        cumulative_tokens = F.sum("tokens").over(
            Window.partitionBy("source").orderBy("bucket")
        )
        histogram = histogram.withColumn("before", cumulative_tokens - F.col("tokens"))
        return histogram.filter(
            "before < budget AND budget <= before + tokens"
        ).collect()


def _num_copies(quota: Column, rank: Column) -> Column:
    return quota["passes"] + (rank < quota["threshold"]).cast("bigint")


def _create_small_df(spark: SparkSession, types: dict, rows: list[tuple]) -> DataFrame:
    records = [dict(zip(types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(types)))
