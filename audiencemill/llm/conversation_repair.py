"""Repair conversation structure with minimum-cost edits.

A valid conversation is empty, or has at most one system turn followed by user/assistant pairs.
Spark sorts the turns, detects faults and splits each conversation into segments of bounded size,
shuffling the texts once. Python receives only one symbol per turn.

Most conversations fit in one segment. Longer ones are distributed across tasks: the segments'
transfer matrices, a few hundred bytes each, are multiplied to find the state at every boundary, and
each segment is then repaired independently. Segmentation does not change the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencemill.llm.frames import sanitize_text
from audiencemill.llm.text_arrays import apply_text_udf
from audiencemill.llm.turn_grammar import (
    FAULTS,
    ROLE_CODES,
    START_STATE,
    EditCosts,
    TransferMatrix,
    EditPath,
    iter_leaves,
    product,
    iter_repaired_turns,
    build_transfer_matrices,
    best_path_to_end,
)
from audiencemill.operators.columns import column
from audiencemill.operators.ordered import (
    with_running_aggregates,
    running_max,
    running_sum,
)
from audiencemill.operators.skew import detect_hot_keys, lookup_join
from audiencemill.sources.workspace import materialize, materialize_measured

SEGMENT_BYTES = 1 << 20
# Per-turn overhead on top of the text size. Also bounds the number of turns in a segment.
_BYTES_PER_TURN = 256

_COUNT_COLUMNS = ("gaps", *FAULTS[1:], "illegal")
_EDITS_ARROW_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        "audit": pa.string(),
        "steps": pa.list_(
            pa.struct(
                {"edit": pa.string(), "place": pa.int32(), "initial": pa.string()}
            )
        ),
    }
)
_EDITS_DDL = (
    "STRUCT<cost: BIGINT, audit: STRING, "
    "steps: ARRAY<STRUCT<edit: STRING, place: INT, initial: STRING>>>"
)
# Sentinel exit state for the last segment, which must end its conversation.
_END_MARKER = -1


class ConversationRepair:
    """Detect faults in a table of turns, find the minimum-cost edits, and apply them.

    Each turn is assigned its first matching fault: ``blank`` (only ASCII whitespace), ``duplicate``
    (same role and text as an earlier turn in the conversation) or ``truncated`` (does not end in
    ``.``, ``!`` or ``?``). Blank and duplicate turns must be deleted. Other turns are kept, deleted,
    or relabeled as user or assistant, and empty user or assistant turns can be inserted anywhere.
    Ties in cost are broken by the ASCII order of the audit string.

    Roles are identified by their first letter. A null role or text is treated as empty. Null turn
    numbers sort first, and ties are ordered by role and text, so a repeated row is a duplicate.
    Texts and conversations may be of any length. Rows with a null conversation id are dropped,
    other columns are ignored, and empty input returns an empty result.
    """

    def __init__(
        self,
        turns: DataFrame,
        costs: EditCosts = EditCosts(),
        id_column: str = "conv_id",
        turn_column: str = "turn",
        role_column: str = "role",
        text_column: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> None:
        turns = turns.select(
            column(id_column).alias("conv_id"),
            column(turn_column).cast("bigint").alias("turn"),
            sanitize_text(role_column).alias("role"),
            sanitize_text(text_column).alias("text"),
        )
        segments, metrics = materialize_measured(
            _segments(turns.dropna(subset="conv_id"), segment_bytes),
            "turns",
            last=F.max("segment"),
        )
        defaults = {
            "entry": START_STATE,
            "exit": _END_MARKER,
            "position": 0,
            "is_whole": True,
        }
        self._any_long = bool(metrics["last"])
        if self._any_long:
            boundaries = materialize(
                _compute_segment_boundaries(segments, costs), "borders"
            )
            segments = segments.join(boundaries, ["conv_id", "segment"], "left").fillna(
                defaults
            )
        else:
            segments = segments.withColumns(
                {name: F.lit(value) for name, value in defaults.items()}
            )
        inputs = map(F.col, ("symbols", "entry", "exit"))
        edits = apply_text_udf(
            partial(_find_min_cost_edits, costs), _EDITS_DDL, *inputs
        )
        self._segments = segments.withColumn("edits", edits)

    def report(self) -> DataFrame:
        """Return the fault counts, repair ``cost`` and ``audit`` string for each ``conv_id``.

        ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between
        adjacent turns. The audit has one letter per edit: Keep, Rerole, Delete or Insert.
        """
        audits = F.sort_array(F.collect_list(F.struct("segment", "edits.audit")))
        return self._segments.groupBy("conv_id").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            F.sum("edits.cost").alias("cost"),
            F.array_join(audits["audit"], "").alias("audit"),
        )

    def turns(self) -> DataFrame:
        """Return the repaired turns with 0-based ``position``, ``edit`` and original ``turn``."""
        repaired = F.posexplode(_apply_edits()).alias("step", "new")
        return self._segments.select("conv_id", "position", repaired).select(
            "conv_id",
            (F.col("position").cast("bigint") + F.col("step")).alias("position"),
            "new.*",
        )

    def digests(self) -> DataFrame:
        """Return ``repaired_sha256``, the hash of the repaired ``role:text`` lines, per ``conv_id``.

        SHA-256 cannot be computed in parallel, so the segments of a long conversation are streamed
        through a single task, one batch at a time.
        """
        lines = F.transform(
            _apply_edits(), lambda turn: F.concat_ws(":", turn["role"], turn["text"])
        )
        segments = self._segments.withColumn(
            "lines", F.array_join(lines, "\n").cast("binary")
        )
        single_segment = segments.filter("is_whole")
        single_segment = single_segment.select(
            "conv_id", F.sha2("lines", 256).alias("repaired_sha256")
        )
        if not self._any_long:
            return single_segment
        multi_segment = segments.filter("NOT is_whole").select(
            "conv_id", "segment", "lines"
        )
        sorted_segments = multi_segment.repartition("conv_id").sortWithinPartitions(
            "conv_id", "segment"
        )
        return single_segment.union(
            sorted_segments.mapInArrow(_hash_in_order, single_segment.schema)
        )


def _segments(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Return sorted ``turns``, ``symbols`` and fault counts per ``conv_id`` and ``segment``."""
    turn_bytes = (
        F.octet_length("role").cast("bigint") + F.octet_length("text") + _BYTES_PER_TURN
    )
    running_aggs = {
        "offset": running_sum(turn_bytes),
        "previous": running_max(F.struct("turn", "role")),
    }
    annotated = with_running_aggregates(
        turns, ["conv_id"], ["turn", "role", "text"], running_aggs
    )
    # A text can only be a hot key within a hot conversation, so this scan can usually be skipped.
    skew_reference = turns if detect_hot_keys(turns, ["conv_id"]) else turns.limit(0)
    duplicate_aggs = {"seen": running_max(F.lit(True))}
    annotated = annotated.fillna({"offset": 0})
    annotated = with_running_aggregates(
        annotated,
        ["conv_id", "role", "text"],
        ["offset"],
        duplicate_aggs,
        skew_reference,
    )

    last_char = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (
        F.when(last_char == "", FAULTS.index("blank"))
        .when(F.col("seen"), FAULTS.index("duplicate"))
        .when(~last_char.isin(*".!?"), FAULTS.index("truncated"))
        .otherwise(FAULTS.index(None))
    )
    role_code, previous_role_code = (
        F.left(role, F.lit(1)) for role in ("role", "previous.role")
    )
    symbol = F.col("fault") * len(ROLE_CODES) + F.array_position(
        F.lit(list(ROLE_CODES[1:])), role_code
    )
    turn = F.struct("offset", F.char(symbol).alias("symbol"), "turn", "role", "text")
    segment = F.call_function("div", F.col("offset"), F.lit(segment_bytes)).alias(
        "segment"
    )
    segments = annotated.withColumn("fault", fault).groupBy("conv_id", segment)
    segments = segments.agg(
        F.sum(F.greatest(F.col("turn") - F.col("previous.turn") - 1, F.lit(0))).alias(
            "gaps"
        ),
        *[
            F.count_if(F.col("fault") == FAULTS.index(name)).alias(name)
            for name in FAULTS[1:]
        ],
        F.count_if(
            ~F.concat(previous_role_code, role_code).isin("su", "ua", "au")
        ).alias("illegal"),
        F.sort_array(F.collect_list(turn)).alias("turns"),
    )
    return segments.withColumn(
        "symbols", F.array_join("turns.symbol", "").cast("binary")
    )


def _compute_segment_boundaries(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return the entry state, exit state and start position of each long conversation's segments."""

    def serialize_matrices(symbols: pa.Array) -> pa.Array:
        serialized = [
            [
                [[exit_state, *path[:3]] for exit_state, path in paths.items()]
                for paths in matrix
            ]
            for matrix in build_transfer_matrices(symbols.to_pylist(), costs)
        ]
        return pa.array(serialized, pa.list_(pa.list_(pa.list_(pa.int64()))))

    def deserialize_matrix(serialized: list) -> TransferMatrix:
        return [
            {
                exit_state: EditPath(
                    cost, rank, num_turns, [entry_state, exit_state, num_turns]
                )
                for exit_state, cost, rank, num_turns in paths
            }
            for entry_state, paths in enumerate(serialized)
        ]

    def resolve_boundaries(conversation: pa.Table) -> pa.Table:
        conversation = conversation.sort_by("segment")
        combined_matrix = reduce(
            product,
            (
                deserialize_matrix(serialized.as_py())
                for serialized in conversation["matrix"]
            ),
        )
        *transitions, _closing_edits = iter_leaves(
            best_path_to_end(combined_matrix, START_STATE, costs).rope
        )
        entries, exits, turn_counts = map(list, zip(*transitions))
        return pa.table(
            {
                "conv_id": conversation["conv_id"],
                "segment": conversation["segment"],
                "entry": entries,
                "exit": [*exits[:-1], _END_MARKER],
                "position": [0, *accumulate(turn_counts[:-1])],
            }
        )

    multi_segment_ids = materialize(
        segments.filter("segment > 0").select("conv_id").distinct(), "long_ids"
    )
    multi_segment = lookup_join(
        segments.select("conv_id", "segment", "symbols"), multi_segment_ids, ["conv_id"]
    )
    matrix = apply_text_udf(
        serialize_matrices, "ARRAY<ARRAY<ARRAY<BIGINT>>>", F.col("symbols")
    )
    boundary_cols = [
        F.lit(None).cast("bigint").alias(name) for name in ("entry", "exit", "position")
    ]
    schema = multi_segment.select("conv_id", "segment", *boundary_cols).schema
    grouped = multi_segment.select(
        "conv_id", "segment", matrix.alias("matrix")
    ).groupBy("conv_id")
    return grouped.applyInArrow(resolve_boundaries, schema).withColumn(
        "is_whole", F.lit(False)
    )


def _find_min_cost_edits(
    costs: EditCosts, symbols: pa.Array, entries: pa.Array, exits: pa.Array
) -> pa.Array:
    """Find the edits for a batch of segments, solving duplicates once and sharing one grammar."""
    index_by_key: dict[tuple, int] = {}
    segment_keys = zip(symbols.to_pylist(), entries.to_pylist(), exits.to_pylist())
    indices = [index_by_key.setdefault(key, len(index_by_key)) for key in segment_keys]
    matrices = build_transfer_matrices(
        [sequence for sequence, _, _ in index_by_key], costs
    )

    edits = []
    for (sequence, entry_state, exit_state), matrix in zip(index_by_key, matrices):
        path = (
            best_path_to_end(matrix, entry_state, costs)
            if exit_state == _END_MARKER
            else matrix[entry_state][exit_state]
        )
        audit = "".join(iter_leaves(path.rope))
        edits.append(
            (path.cost, audit, list(iter_repaired_turns(audit, sequence, entry_state)))
        )
    return pa.array(edits, _EDITS_ARROW_TYPE).take(indices)


def _apply_edits() -> Column:
    """Return a segment's turns with its edits applied."""

    def apply_step(step: Column) -> Column:
        original_turn = F.get("turns", step["place"])
        new_role = F.when(step["initial"] == "u", "user").otherwise("assistant")
        return F.struct(
            F.when(step["edit"] == "K", original_turn["role"])
            .otherwise(new_role)
            .alias("role"),
            F.coalesce(original_turn["text"], F.lit("")).alias("text"),
            step["edit"].alias("edit"),
            original_turn["turn"].alias("turn"),
        )

    return F.transform("edits.steps", apply_step)


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (
        segment
        for batch in batches
        for segment in zip(batch["conv_id"], batch["lines"])
    )
    for conv_id, conv_segments in groupby(segments, itemgetter(0)):
        digest, separator = hashlib.sha256(), b""
        for lines in filter(None, (lines.as_py() for _, lines in conv_segments)):
            digest.update(separator + lines)
            separator = b"\n"
        yield pa.record_batch(
            {"conv_id": [conv_id], "repaired_sha256": [digest.hexdigest()]}
        )
