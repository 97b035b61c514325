"""Near-duplicate detection with SetSketch: LSH banding, likelihood filtering, exact verification.

Documents whose registers match across a whole band share an LSH bucket. A candidate pair is
verified on its full shingle sets if its sketches suggest it may reach the similarity threshold.
There are therefore no false positives. A pair at the threshold is missed with a probability of
about ``miss``, and more similar pairs far less often.

Candidate pairs are never shuffled. Documents are assigned to cells (comparison blocks), and each
cell is split into tiles of bounded size that are compared within a task: first on sketches, then
on the shingle sets of the documents that have a candidate match. Each document is first compared
with the anchor (most central member) of each of its buckets, which connects clusters of near
duplicates. Only buckets that still span several components are searched after that.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencemill.llm.bloom import bloom_prefilter
from audiencemill.llm.frames import (
    materialize_and_count,
    deduplicate_by_id,
    materialize_and_cleanup,
    exclude_ids,
)
from audiencemill.llm.link_groups import (
    assign_components,
    select_ids_and_texts,
    assign_set_classes,
)
from audiencemill.llm.set_sketch import JointLikelihood, sketch_sets
from audiencemill.llm.shingles import set_keys, build_shingle_sets
from audiencemill.llm.text_arrays import (
    sizes_to_bounds,
    packed,
    concat_ranges,
    segment_sums,
    slice_batches,
    unpacked,
)
from audiencemill.operators.skew import lookup_join
from audiencemill.sources.workspace import materialize

# Average number of shingles and registers on each side of a tile.
VALUES_PER_TILE = 1 << 19
_DEFAULT_REGISTERS = 300
_SKETCH_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class SimilarityRule:
    """Match sets of ``width``-word shingles whose Jaccard similarity is at least ``percent``."""

    width: int = 5
    percent: int = 75
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100 or not 0 < self.miss < 1:
            raise ValueError(
                "width must be positive, percent from 1 to 100, and miss in (0, 1)"
            )

    def banding(self) -> tuple[int, int]:
        """Return the band count and length, using the longest bands that fit the default sketch."""

        def required_bands(band_length: int) -> int:
            band_miss_prob = 1 - (self.percent / 100) ** band_length
            return (
                math.ceil(math.log(self.miss, band_miss_prob)) if band_miss_prob else 1
            )

        band_length = 1
        while (band_length + 1) * required_bands(band_length + 1) <= _DEFAULT_REGISTERS:
            band_length += 1
        return required_bands(band_length), band_length


def find_minhash_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
    values_per_tile: int = VALUES_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Matches are transitive, and the smallest id in each connected component is kept. Text is split
    into words on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle width
    forms a single shingle; a null or blank text has no shingles and matches nothing. Texts are
    never truncated, and the threshold is inclusive. Rows with a null id are skipped, and among rows
    with the same id only the one with the greatest text is used. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """

    def build_components() -> DataFrame:
        search = _CandidateSearch(
            select_ids_and_texts(docs, id_column, text_column), rule, values_per_tile
        )
        components = assign_components(
            search.classes, search.anchor_links(), search.links_across
        )
        return components.withColumn("kept", F.col("doc_id") == F.col("component_id"))

    return materialize_and_cleanup(
        docs.sparkSession, "minhash_duplicates", build_components
    )


def drop_minhash_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_minhash_duplicates`` keeps, with all their columns."""
    docs = deduplicate_by_id(docs, id_column, text_column)
    duplicates = find_minhash_duplicates(docs, rule, id_column, text_column).filter(
        "NOT kept"
    )
    return exclude_ids(docs, id_column, duplicates.select("doc_id"))


class _CandidateSearch:
    """Materialized LSH buckets of a corpus, with the sketches and shingle sets of their members."""

    def __init__(
        self, docs: DataFrame, rule: SimilarityRule, values_per_tile: int
    ) -> None:
        self._rule = rule
        self._values_per_tile = values_per_tile
        sketches = materialize(
            _sketch_documents(docs, rule, with_sets=False), "sketches"
        )
        self.classes = assign_set_classes(sketches)
        duplicate_ids = self.classes.filter("doc_id != class_id").select("doc_id")

        num_bands, band_length = rule.banding()
        band_bytes = F.substring(
            "registers", F.col("band") * (2 * band_length) + 1, 2 * band_length
        )
        postings = (
            exclude_ids(sketches.filter("size > 0"), "doc_id", duplicate_ids)
            .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))))
            .select(
                "doc_id", "size", "band", F.xxhash64("band", band_bytes).alias("bucket")
            )
        )
        bucket_sizes = postings.groupBy("bucket").agg(F.count("*").alias("holders"))
        shared_buckets, num_buckets = materialize_and_count(
            bucket_sizes.filter("holders > 1"), "shared_buckets"
        )
        prefiltered = materialize(
            bloom_prefilter(postings, shared_buckets, "bucket", num_buckets),
            "possible_members",
        )
        self._members = materialize(
            lookup_join(prefiltered, shared_buckets, ["bucket"]), "members"
        )

        centrality = self._members.groupBy("doc_id").agg(
            F.sum("holders").alias("centrality")
        )
        self._centrality, num_candidates = materialize_and_count(
            centrality, "centrality"
        )
        candidate_docs = bloom_prefilter(
            docs, self._centrality, "doc_id", num_candidates
        )
        self._sets = materialize(
            _sketch_documents(candidate_docs, rule, with_sets=True), "sets"
        )

    def anchor_links(self) -> DataFrame:
        """Return verified edges between each bucket's most central member and its other members."""
        by_bucket = self._members.join(self._centrality, "doc_id").groupBy("bucket")
        anchors = by_bucket.agg(
            F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("cell")
        )
        cell_members = lookup_join(
            self._members, materialize(anchors, "anchors"), ["bucket"]
        )
        cell_members = cell_members.select("cell", "doc_id", "size").distinct()
        is_anchor = F.col("doc_id") == F.col("cell")
        return self._links(
            cell_members.withColumns(
                {"band": F.lit(0), "group": F.col("doc_id"), "probes": is_anchor}
            )
        )

    def links_across(self, groups: DataFrame) -> DataFrame:
        """Return verified edges between different ``groups`` that share a bucket.

        A bucket's largest group is never compared with itself, so the cost scales with the
        documents outside it. Buckets with two members are already covered by ``anchor_links``.
        """
        members = self._members.filter("holders > 2").withColumnRenamed(
            "bucket", "cell"
        )
        with_groups = members.join(groups, "doc_id", "left").drop("holders")
        with_groups = with_groups.withColumn("group", F.coalesce("group", "doc_id"))
        largest_group = F.max(F.struct("count", "group"))["group"].alias("largest")
        cell_stats = with_groups.groupBy("cell", "group").count().groupBy("cell")
        cell_stats = cell_stats.agg(largest_group, F.count("*").alias("groups"))
        multi_group_cells = materialize(
            cell_stats.filter("groups > 1").drop("groups"), "contested"
        )
        cell_members = lookup_join(
            with_groups, multi_group_cells, ["cell"], like=members
        )
        return self._links(
            cell_members.withColumn("probes", F.col("group") != F.col("largest"))
        )

    def _links(self, cell_members: DataFrame) -> DataFrame:
        """Return verified edges between groups in a ``cell``, where one side has ``probes`` set."""
        cell_members, row_count = materialize_and_count(cell_members, "seats")
        if not row_count:
            return cell_members.select(
                F.col("doc_id").alias("a"), F.col("doc_id").alias("b")
            )
        tiled = self._in_tiles(cell_members)
        with_sketches = tiled.join(self._sets.select("doc_id", "registers"), "doc_id")
        candidates = materialize(
            self._per_tile(with_sketches, _Tile.hopeful, with_sketches.schema),
            "hopeful",
        )
        with_shingles = lookup_join(
            candidates, self._sets.select("doc_id", "shingles"), ["doc_id"]
        )
        return self._per_tile(with_shingles, _Tile.links, "a BIGINT, b BIGINT")

    def _in_tiles(self, cell_members: DataFrame) -> DataFrame:
        """Partition each cell into a grid of tiles.

        Every member is replicated across one grid column, and probe members also across one row.
        """
        tile_fraction = (
            F.col("size") + math.prod(self._rule.banding())
        ) / self._values_per_tile
        grids = cell_members.groupBy("cell").agg(
            F.ceil(F.sum(F.when(F.col("probes"), tile_fraction))).alias("rows"),
            F.ceil(F.sum(tile_fraction)).alias("columns"),
        )
        grids = materialize(grids.filter("columns > 1"), "grids")
        num_rows, num_cols = (
            F.coalesce(name, F.lit(1)) for name in ("rows", "columns")
        )
        row_idx, col_idx = (
            F.pmod(F.xxhash64("doc_id"), count) for count in (num_rows, num_cols)
        )

        def build_tile_ids(
            count: Column, to_tile_id: Callable[[Column], Column]
        ) -> Column:
            return F.transform(F.sequence(F.lit(0), count - 1), to_tile_id)

        build_tiles = build_tile_ids(num_rows, lambda i: i * num_cols + col_idx)
        probe_tiles = build_tile_ids(num_cols, lambda j: row_idx * num_cols + j)
        tiles = F.when(
            F.col("probes"), F.array_union(build_tiles, probe_tiles)
        ).otherwise(build_tiles)
        tiled = lookup_join(cell_members, grids, ["cell"], "left").withColumn(
            "tile", F.explode(tiles)
        )
        return tiled.select(
            *["doc_id", "cell", "tile", "band", "size", "group", "probes"],
            (F.col("probes") & (F.floor(F.col("tile") / num_cols) == row_idx)).alias(
                "probes_here"
            ),
            (F.col("tile") % num_cols == col_idx).alias("held_here"),
        )

    def _per_tile(
        self, tile_members: DataFrame, func: Callable[[_Tile], pa.Table], schema: object
    ) -> DataFrame:
        rule, (_, band_length) = self._rule, self._rule.banding()
        tiles = tile_members.groupBy("cell", "tile")
        return tiles.applyInArrow(
            lambda table: func(_Tile(table, rule, band_length)), schema
        )


class _Tile:
    """A block of documents that are compared together within one task."""

    def __init__(
        self, members: pa.Table, rule: SimilarityRule, band_length: int
    ) -> None:
        self._seats, self._rule = members, rule
        self._ids, self._sizes, self._groups, self._probes, self._held, is_probe = (
            members[name].to_numpy().copy()
            for name in (
                "doc_id",
                "size",
                "group",
                "probes",
                "held_here",
                "probes_here",
            )
        )
        self._probing = np.flatnonzero(is_probe)
        self._registers = unpacked(members["registers"], np.uint16).reshape(
            len(members), -1
        )
        bands = self._registers.reshape(len(members), -1, band_length)
        self._earlier_bands = bands[:, : members["band"][0].as_py()]

    def hopeful(self) -> pa.Table:
        """Return the rows that have at least one candidate match in this tile."""
        has_candidate = np.zeros(len(self._ids), bool)
        for probe_idx in self._probing:
            candidates = self._plausible(probe_idx)
            has_candidate[candidates] = True
            has_candidate[probe_idx] |= len(candidates) > 0
        return self._seats.filter(has_candidate)

    def links(self) -> pa.Table:
        """Verify candidates by exact Jaccard similarity and return one edge per group merge."""
        shingles = unpacked(self._seats["shingles"])
        offsets = sizes_to_bounds(self._sizes)
        edges = []
        for probe_idx in self._probing:
            candidates = self._plausible(probe_idx)
            probe_set = shingles[offsets[probe_idx] : offsets[probe_idx + 1]]
            sizes = self._sizes[candidates]
            candidate_sets = shingles[concat_ranges(offsets[candidates], sizes)]
            is_shared = (
                probe_set.take(np.searchsorted(probe_set, candidate_sets), mode="clip")
                == candidate_sets
            )
            overlap = segment_sums(is_shared, sizes_to_bounds(sizes), np.int64)
            matches = candidates[
                100 * overlap >= self._rule.percent * (len(probe_set) + sizes - overlap)
            ]

            matched_groups, first_indices = np.unique(
                self._groups[matches], return_index=True
            )
            edges += [
                (self._ids[probe_idx], match_id)
                for match_id in self._ids[matches[first_indices]]
            ]
            self._groups[np.isin(self._groups, matched_groups)] = self._groups[
                probe_idx
            ]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    def _plausible(self, probe_idx: int) -> np.ndarray:
        """Return indices of candidate matches in other groups, except pairs compared elsewhere."""
        probe_size = self._sizes[probe_idx]
        sizes = self._sizes
        percent = self._rule.percent
        candidates = np.flatnonzero(
            self._held
            & (self._groups != self._groups[probe_idx])
            & (~self._probes | (self._ids > self._ids[probe_idx]))
            & (
                100 * np.minimum(probe_size, sizes)
                >= percent * np.maximum(probe_size, sizes)
            )
        )
        shares_earlier_band = (
            (self._earlier_bands[candidates] == self._earlier_bands[probe_idx])
            .all(2)
            .any(1)
        )
        candidates = candidates[~shares_earlier_band]
        if not len(candidates):
            return candidates
        probe_sketch = self._registers[probe_idx]
        candidate_sketches = self._registers[candidates]
        likelihood = JointLikelihood(
            probe_sketch, probe_size, candidate_sketches, sizes[candidates]
        )
        return candidates[likelihood.may_reach(percent / 100, self._rule.miss)]


def _sketch_documents(
    docs: DataFrame, rule: SimilarityRule, with_sets: bool
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``registers``, and either sorted ``shingles`` or ``set_key``."""
    num_registers = math.prod(rule.banding())
    set_column = "shingles" if with_sets else "set_key"

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SKETCH_SLICE_BYTES):
            shingles, bounds = build_shingle_sets(batch["text"], rule.width)
            registers = sketch_sets(shingles, bounds, num_registers).reshape(-1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": np.diff(bounds),
                    "registers": packed(
                        registers, np.arange(len(bounds)) * num_registers
                    ),
                    set_column: (packed if with_sets else set_keys)(shingles, bounds),
                }
            )

    return docs.mapInArrow(
        sketch_batches,
        f"doc_id BIGINT, size BIGINT, registers BINARY, {set_column} BINARY",
    )
