"""Group documents into classes of identical shingle sets, then into connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencemill.llm.frames import (
    materialize_and_count,
    deduplicate_by_id,
    sanitize_text,
)
from audiencemill.operators.columns import column
from audiencemill.operators.graphs import connected_components
from audiencemill.operators.skew import lookup_join
from audiencemill.sources.workspace import materialize

_EDGES_PER_TASK = 500_000


def select_ids_and_texts(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one row per ``doc_id`` with a non-null ``text``."""
    docs = docs.select(
        column(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    return deduplicate_by_id(docs, "doc_id", "text")


def assign_set_classes(profiles: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``class_id``, the minimum ID with the same ``set_key``.

    Each document with an empty shingle set gets its own class.
    """
    profiles = profiles.select("doc_id", "size", "set_key")
    classes = profiles.filter("size > 0").groupBy("set_key")
    classes = classes.agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("members")
    )
    duplicate_sets = materialize(
        classes.filter("members > 1").drop("members"), "repeated_sets"
    )
    assigned_df = lookup_join(profiles, duplicate_sets, ["set_key"], "left")
    assigned_df = assigned_df.select("doc_id", "size", F.coalesce("class_id", "doc_id"))
    return materialize(assigned_df.toDF("doc_id", "n_shingles", "class_id"), "classes")


def assign_components(
    classes: DataFrame,
    initial_edges: DataFrame,
    find_cross_group_edges: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the minimum ID in the component.

    ``initial_edges`` connect most of each near-duplicate cluster. ``find_cross_group_edges``
    receives the ``group`` of each ``doc_id`` in those edges, and only needs to search for edges
    between different groups.
    """
    groups = _groups(initial_edges.select("a", "b"))
    extra_edges, num_extra_edges = materialize_and_count(
        find_cross_group_edges(groups).select("a", "b"), "other_links"
    )
    if num_extra_edges:
        groups = _groups(extra_edges.union(groups))
    assigned_df = lookup_join(
        classes, groups.toDF("class_id", "group"), ["class_id"], "left"
    )
    return assigned_df.select(
        "doc_id", "n_shingles", F.coalesce("group", "class_id").alias("component_id")
    )


def _groups(edges: DataFrame) -> DataFrame:
    components = connected_components(edges, _EDGES_PER_TASK)
    min_ids = components.groupBy("component").agg(F.min("id").alias("group"))
    labelled_df = lookup_join(components, min_ids, ["component"])
    return materialize(
        labelled_df.select(F.col("id").alias("doc_id"), "group"), "groups"
    )
