"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

If two sets are similar enough, their prefixes overlap under every ordering of the shingles (Rong
et al., 2013). The first ordering, rarest passage first, generates candidate id pairs through an
equi-join. Candidates are then joined to their short prefixes under the remaining orderings. Only
pairs that overlap under all of them are joined to their full shingle sets for verification.

All operators handle edge cases the same way. Text is tokenized on ASCII whitespace, with A to Z
lowercased. A text shorter than the shingle width is one shingle; a null or blank text has none
and matches nothing. Texts are never truncated, and the similarity threshold is inclusive. Rows
with a null id are dropped, and for duplicate ids only the row with the greatest text is used.
Other columns are ignored, and empty input returns an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencemill.llm.frames import (
    deduplicate_by_id,
    materialize_and_cleanup,
    exclude_ids,
)
from audiencemill.llm.link_groups import (
    assign_components,
    select_ids_and_texts,
    assign_set_classes,
)
from audiencemill.llm.shingles import find_candidate_sets, profile_shingle_sets
from audiencemill.operators.skew import lookup_join, skew_join
from audiencemill.sources.workspace import materialize

SHINGLE_WIDTH = 5
JACCARD_THRESHOLD_PERCENT = 75
NUM_ORDERINGS = 3


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = SHINGLE_WIDTH,
    percent: int = JACCARD_THRESHOLD_PERCENT,
    orders: int = NUM_ORDERINGS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent``; ``component_id`` is the smallest id in the connected component. To avoid
    all-pairs comparison within a cluster, each document is first compared with the most central
    document for each of its prefix passages. Only candidates not yet connected are then verified.
    """

    def build() -> DataFrame:
        join = _SelfJoin(docs, id_column, text_column, width, percent, orders)
        return assign_components(
            join.classes,
            join.verified(join.anchor_candidates()),
            lambda groups: join.verified(join.candidates_across(groups)),
        )

    return materialize_and_cleanup(docs.sparkSession, "near_duplicates", build)


def find_similar_pairs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = SHINGLE_WIDTH,
    percent: int = JACCARD_THRESHOLD_PERCENT,
    orders: int = NUM_ORDERINGS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The first table has ``a``, ``b`` (class ids, ``a < b``) and ``jaccard``. The second has
    ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same set. A cluster of n
    near-duplicates has up to n * n / 2 pairs; ``find_near_duplicates`` avoids enumerating them.
    """
    join = _SelfJoin(docs, id_column, text_column, width, percent, orders)
    return join.verified(join.all_candidates()), join.classes


def with_link_counts(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Add each document's link count, ``n_links``, to ``classes`` from ``find_similar_pairs``."""
    pairs = materialize(pairs, "pairs")
    class_sizes = materialize(classes.groupBy("class_id").count(), "members")
    symmetric_pairs = (
        pairs.select("a", "b").union(pairs.select("b", "a")).toDF("own", "class_id")
    )
    neighbor_sizes = lookup_join(symmetric_pairs, class_sizes, ["class_id"]).select(
        "own", "count"
    )
    link_counts = class_sizes.union(neighbor_sizes).groupBy("class_id")
    link_counts = materialize(
        link_counts.agg((F.sum("count") - 1).alias("n_links")), "link_counts"
    )
    return lookup_join(classes, link_counts, ["class_id"]).select(
        *classes.columns, "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **settings: int,
) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate cluster, with all its columns."""
    docs = deduplicate_by_id(docs, id_column, text_column)
    components = find_near_duplicates(docs, id_column, text_column, **settings)
    return exclude_ids(
        docs, id_column, components.filter("doc_id != component_id").select("doc_id")
    )


class _SelfJoin:
    """Candidate generation and verification over the materialized shingle sets of one corpus."""

    def __init__(
        self,
        docs: DataFrame,
        id_column: str,
        text_column: str,
        width: int,
        percent: int,
        orders: int,
    ) -> None:
        if width < 1 or orders < 1 or not 0 < percent <= 100:
            raise ValueError(
                "width and orders must be positive, and percent from 1 to 100"
            )
        self._percent, self._orders = percent, orders
        docs = select_ids_and_texts(docs, id_column, text_column)
        profiles = materialize(profile_shingle_sets(docs, width), "profiles")
        self.classes = assign_set_classes(profiles)
        sets = find_candidate_sets(docs, profiles, self.classes, width, percent, orders)
        self._sets = materialize(sets, "sets")

        # ``rest`` counts the set's shingles from this passage onward, which bounds the overlap.
        first_prefix = F.arrays_zip(
            F.col("prefixes")[0].alias("passage"), F.col("rests")[0].alias("rest")
        )
        postings = self._sets.select(
            "doc_id", "size", "centrality", F.inline(first_prefix)
        )
        # In a similar pair, the first shared passage occurs early in the smaller set's prefix.
        is_early = self._enough(F.col("rest"), 2 * F.col("size"))
        self._postings = postings.withColumn("early", is_early)

    def anchor_candidates(self) -> DataFrame:
        """Pair each set with the most central set in the posting list of each prefix passage."""
        posting = F.struct("centrality", "doc_id", "size", "rest")
        anchors = self._postings.groupBy("passage").agg(
            F.max(posting).alias("other"), F.count("*").alias("holders")
        )
        anchors = anchors.filter("holders > 1").select("passage", "other")
        posting_pairs = lookup_join(
            self._postings, materialize(anchors, "anchors"), ["passage"]
        )
        return self._promising(posting_pairs.filter("doc_id != other.doc_id"))

    def candidates_across(self, groups: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets belong to different groups.

        Within a passage's posting list, members of the largest group are never paired with each
        other, so the cost scales with the remaining pairs rather than the size of that group.
        """
        postings = self._postings.join(groups, "doc_id", "left")
        postings = postings.withColumn("group", F.coalesce("group", "doc_id"))
        group_stats = postings.groupBy("passage", "group").agg(
            F.count("*").alias("holders"), F.max("early").alias("early")
        )
        shared_passages = group_stats.groupBy("passage").agg(
            F.max(F.struct("holders", "group"))["group"].alias("largest"),
            ((F.count("*") > 1) & F.max("early")).alias("contested"),
        )
        shared_passages = materialize(
            shared_passages.filter("contested").drop("contested"), "contested"
        )
        shared_postings = materialize(
            lookup_join(postings, shared_passages, ["passage"], like=self._postings),
            "open_postings",
        )
        posting_pairs = self._paired(
            shared_postings.filter("group != largest"), shared_postings
        )
        return self._promising(posting_pairs.filter("group != other.group"))

    def all_candidates(self) -> DataFrame:
        posting_pairs = self._paired(self._postings, self._postings)
        return self._promising(posting_pairs.filter("doc_id < other.doc_id"))

    def filtered(self, candidates: DataFrame, orders: int) -> DataFrame:
        """Keep candidates ``(a, b)`` whose prefixes overlap under the first ``orders`` orderings."""
        pairs = self._with_sets(candidates, "size", "prefixes", "rests")
        total_size = F.col("set_a.size") + F.col("set_b.size")

        def trim_prefix(shingle_set: Column, ordering: int) -> Column:
            """Keep the passages with enough remaining shingles for this pair's threshold."""
            eligible = F.filter(
                shingle_set["rests"][ordering],
                lambda remaining: self._enough(remaining, total_size),
            )
            return F.slice(shingle_set["prefixes"][ordering], 1, F.size(eligible))

        for ordering in range(1, orders):
            prefixes = (
                trim_prefix(F.col(side), ordering) for side in ("set_a", "set_b")
            )
            pairs = pairs.filter(F.arrays_overlap(*prefixes))
        return pairs.select("a", "b")

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that pass all prefix filters and the threshold, with ``jaccard``."""
        pairs = self._with_sets(
            self.filtered(candidates, self._orders), "size", "shingles"
        )
        overlap = F.size(F.array_intersect("set_a.shingles", "set_b.shingles"))
        total_size = F.col("set_a.size") + F.col("set_b.size")
        return pairs.filter(self._enough(overlap, total_size)).select(
            "a", "b", (overlap / (total_size - overlap)).alias("jaccard")
        )

    def _with_sets(self, pairs: DataFrame, *fields: str) -> DataFrame:
        """Join only the given fields of both sets, as the structs ``set_a`` and ``set_b``."""
        pairs = joined = materialize(pairs, "pairs")
        for side in "ab":
            sets = self._sets.select("doc_id", F.struct(*fields)).toDF(
                side, f"set_{side}"
            )
            joined = lookup_join(joined, sets, [side], like=pairs)
        return joined

    def _paired(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join postings on passage where at least one is early, with ``right`` as ``other``."""
        sides = F.when(F.col("early"), F.array(F.lit(True), F.lit(False)))
        left = left.withColumn("side", F.explode(sides.otherwise(F.array(F.lit(True)))))
        right = right.select(
            "passage", F.col("early").alias("side"), F.struct("*").alias("other")
        )
        return skew_join(left, right, ["passage", "side"])

    def _promising(self, posting_pairs: DataFrame) -> DataFrame:
        """Apply the positional filter: keep distinct pairs with enough shingles left to match."""
        max_overlap = F.least("rest", "other.rest")
        id_columns = ("doc_id", "other.doc_id")
        return (
            posting_pairs.filter(
                self._enough(max_overlap, F.col("size") + F.col("other.size"))
            )
            .select(F.least(*id_columns).alias("a"), F.greatest(*id_columns).alias("b"))
            .distinct()
        )

    def _enough(self, overlap: Column, total_size: Column) -> Column:
        """Check if ``overlap`` meets the Jaccard threshold for sizes that sum to ``total_size``."""
        return (
            overlap.cast("bigint") * (100 + self._percent) >= total_size * self._percent
        )
