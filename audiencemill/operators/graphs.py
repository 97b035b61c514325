"""Graph operators on linked ids: connected components and chain resolution.

Both need a number of iterations logarithmic in the length of the longest chain. Each iteration
is materialized to shared storage, so losing an executor recomputes at most part of one iteration.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencemill.operators.combiners import find_local_roots
from audiencemill.operators.skew import lookup_join, materialize_for_broadcast
from audiencemill.sources.workspace import materialize, materialize_measured

# Edges that a task contracts in memory at a time (about 300 MB).
EDGES_PER_TASK = 2_000_000


def find_shared_tokens(members: DataFrame, token_column: str) -> DataFrame:
    """Return the tokens shared by multiple ``id`` values, with the smallest id as ``first_id``."""
    id_ranges = members.groupBy(token_column).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    shared_tokens = id_ranges.filter(F.col("first_id") != F.col("last_id")).drop(
        "last_id"
    )
    return materialize_for_broadcast(shared_tokens, "shared_tokens")


def build_star_edges(members: DataFrame, token_column: str) -> DataFrame:
    """Build edges ``(a, b)`` that connect all ``id`` values sharing a token.

    Each id is linked to the token's smallest id, so n ids give n - 1 edges instead of all pairs.
    """
    joined = lookup_join(
        members, find_shared_tokens(members, token_column), [token_column]
    )
    return joined.filter(F.col("id") != F.col("first_id")).select(
        F.col("first_id").alias("a"), F.col("id").alias("b")
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component`` for each node of edges ``(a, b)``, labeled by a member id.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is merged into
    the lowest-ranked node in its neighborhood, shrinking the graph by a constant factor per
    iteration. Extending the neighborhood to all nodes reachable within a task saves most iterations.
    """
    root_mappings = []
    edges, num_edges = _materialize_edges(edges)
    while num_edges:
        num_tasks = math.ceil(num_edges / edges_per_task)
        local_roots = find_local_roots(
            edges.coalesce(num_tasks), len(root_mappings), edges_per_task
        )
        roots = local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
        root_mappings.append(materialize(roots, "roots"))
        edges, num_edges = _materialize_edges(
            _replace_with_roots(
                _replace_with_roots(edges, "a", root_mappings[-1]),
                "b",
                root_mappings[-1],
            )
        )

    if not root_mappings:
        return edges.toDF("id", "component")
    # Compose the mappings from last (smallest) to first, so join sizes follow the contracted graph.
    components = root_mappings.pop()
    for mapping in reversed(root_mappings):
        components = materialize(
            _replace_with_roots(mapping, "root", components), "components"
        )
    return components.select(
        F.col("node").alias("id"), F.col("root").alias("component")
    )


def assign_groups(
    ids: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each distinct ``id`` its component's smallest id (``group_id``) and ``group_size``."""
    components = connected_components(edges, edges_per_task)
    groups = components.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    assignments = lookup_join(components, groups, ["component"], "left")
    return ids.join(assignments, "id", "left").select(
        "id",
        F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve links ``(id, target)``, one per id, to the final ``target`` and number of ``hops``.

    Both are null for an id that is on a cycle or leads into one. Each iteration doubles the
    reach of every unresolved path (pointer jumping). Distances to a chain's end are contiguous,
    so once an iteration resolves no path of the maximum possible length, only cycles remain.
    """
    unresolved = materialize(
        links.select("id", "target", F.lit(1).cast("bigint").alias("hops")), "links"
    ).withColumn("ended", F.lit(False))
    resolved_parts: list[DataFrame] = []
    while True:
        successors = reduce(DataFrame.unionByName, resolved_parts, unresolved).toDF(
            "target", "next_target", "next_hops", "next_ended"
        )
        extended = lookup_join(unresolved, successors, ["target"], "left").select(
            "id",
            F.coalesce("next_target", "target").alias("target"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"),
        )
        extended, metrics = materialize_measured(
            extended,
            "paths",
            open=F.count_if(~F.col("ended")),
            longest=F.max(F.when(F.col("ended"), F.col("hops"))),
        )
        resolved_parts.append(extended.filter("ended"))
        unresolved = extended.filter(~F.col("ended"))
        if not metrics["open"] or metrics["longest"] != 2 ** len(resolved_parts) - 1:
            break
    resolved = reduce(DataFrame.unionByName, resolved_parts).drop("ended")
    return resolved.unionByName(unresolved.select("id"), allowMissingColumns=True)


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    distinct_edges = normalized.filter(F.col("a") != F.col("b")).distinct()
    materialized, metrics = materialize_measured(
        distinct_edges, "edges", rows=F.count("*")
    )
    return materialized, metrics["rows"]


def _replace_with_roots(df: DataFrame, id_column: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in ``id_column`` with their roots, leaving unmapped ids unchanged."""
    lookup = roots.select(F.col("node").alias(id_column), F.col("root").alias("_moved"))
    joined = lookup_join(df, lookup, [id_column], "left")
    return joined.withColumn(id_column, F.coalesce("_moved", id_column)).select(
        *df.columns
    )
