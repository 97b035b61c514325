"""Tests for conversation repair, checked against an exhaustive search over edit scripts.

All chat turns are synthetic.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from audiencemill.llm import turn_grammar
from audiencemill.llm.conversation_repair import ConversationRepair
from audiencemill.llm.turn_grammar import (
    FAULTS,
    ROLE_CODES,
    START_STATE,
    EditCosts,
    iter_leaves,
    re_pair_compress,
    build_transfer_matrices,
    best_path_to_end,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import as_multiset, make_df

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ROLES = {"u": "user", "a": "assistant"}
LEGAL = re.compile(r"(s?(ua)+)?")
MAY_BECOME_LEGAL = re.compile(r"s?(ua)*u?")


def find_min_cost_edit_script(turns, costs=EditCosts(), every_script=False):
    """Return the minimum (cost, audit, role codes) for a sequence of (role code, fault) turns.

    Role sequences are validated with a regex. Unless ``every_script`` is set, the search
    only extends the best script for each final role.
    """

    def prune(scripts):
        scripts = [
            script for script in scripts if MAY_BECOME_LEGAL.fullmatch(script[2])
        ]
        best_by_last_role = {
            script[2][-1:]: script for script in sorted(scripts, reverse=True)
        }
        return scripts if every_script else list(best_by_last_role.values())

    def with_inserts(scripts):
        return [
            (
                cost + costs.insert * len(inserted),
                audit + "I" * len(inserted),
                role_codes + inserted,
            )
            for cost, audit, role_codes in scripts
            for inserted in ("", "u", "a", "ua", "au", "uau", "aua")
        ]

    scripts = [(0, "", "")]
    for role_code, fault in turns:
        edits, penalty = [(costs.delete, "D", "")], costs.truncated * (
            fault == "truncated"
        )
        if fault not in ("blank", "duplicate"):
            edits += [
                (penalty, "K", role_code),
                *[(penalty + costs.rerole, "R", new_code) for new_code in ROLES],
            ]
        scripts = prune(
            tuple(a + b for a, b in zip(script, edit))
            for script, edit in product(with_inserts(scripts), edits)
        )
    return min(script for script in with_inserts(scripts) if LEGAL.fullmatch(script[2]))


def reference_repair(rows):
    """Map each conversation ID to its report (with digest) and repaired (role, text) turns."""
    conversations, results = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    conversations.pop(None, None)
    for conv_id, conv_rows in conversations.items():
        turn_numbers = {turn for has_number, turn, _, _ in conv_rows if has_number}
        turns, faults = [row[2:] for row in sorted(conv_rows)], []
        for position, (role, text) in enumerate(turns):
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            fault_flags = [
                not last_char,
                (role, text) in turns[:position],
                last_char not in ".!?",
                True,
            ]
            faults.append(
                ["blank", "duplicate", "truncated", None][fault_flags.index(True)]
            )
        original_codes = [role[:1] or "?" for role, _ in turns]
        cost, audit, repaired_codes = find_min_cost_edit_script(
            zip(original_codes, faults)
        )

        remaining_turns, repaired = iter(turns), []
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(remaining_turns)
            if edit != "D":
                repaired.append(
                    (
                        role if edit == "K" else ROLES[repaired_codes[len(repaired)]],
                        text,
                    )
                )
        report = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, FAULTS[1:]),
            sum(a + b not in ("su", "ua", "au") for a, b in pairwise(original_codes)),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
        results[conv_id] = report, repaired
    return results


def assert_repair_matches_reference(repair, rows):
    expected = reference_repair(rows)
    reports = repair.report().join(repair.digests(), "conv_id")
    assert as_multiset(reports) == as_multiset(
        (conv_id, *report) for conv_id, (report, _) in expected.items()
    )
    assert as_multiset(
        repair.turns().select("conv_id", "position", "role", "text")
    ) == as_multiset(
        (conv_id, position, *turn)
        for conv_id, (_, turns) in expected.items()
        for position, turn in enumerate(turns)
    )


def make_edge_case_turns():
    """Build short conversations covering every fault, plus a skewed one and an all-blank one.

    The skewed conversation holds about a third of the rows.
    """
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = ["Yes.", "No!\n", "Why? ", "and then", "é", "", " \t", None]

    def make_row(conv_id, num_turns):
        text = rng.choice([*texts, *[f"Number {rng.randrange(10**6)}."] * 12])
        return (
            conv_id,
            rng.choice([None, *range(-1, num_turns)]),
            rng.choice(roles),
            text,
        )

    rows = [make_row(rng.choice([None, *range(150)]), 9) for _ in range(800)]
    rows += [make_row(1000, 300) for _ in range(400)] + [(1001, 0, "user", "")] * 40
    rows += [(1002, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    return rows + rows[::9]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(2, 2, 1, 0), EditCosts(0, 9, 1, 5)]
)
def test_grammar_finds_min_cost_edit_script(costs):
    rng = random.Random(2)
    turn_types = [(role_code, fault) for fault in FAULTS for role_code in ROLE_CODES]
    sequences = [rng.choices(range(16), k=rng.randint(1, 3)) for _ in range(150)]
    sequences += [
        rng.choices([1, 2, 2, 3, 3, 6, 14], k=rng.randint(4, 60)) for _ in range(150)
    ]
    for sequence, matrix in zip(sequences, build_transfer_matrices(sequences, costs)):
        path = best_path_to_end(matrix, START_STATE, costs)
        turns = [turn_types[symbol] for symbol in sequence]
        expected = find_min_cost_edit_script(turns, costs, every_script=len(turns) <= 3)
        assert (path.cost, "".join(iter_leaves(path.rope))) == expected[:2]


def test_re_pair_is_lossless_and_leaves_no_repeated_pairs():
    rng = random.Random(3)
    sequences = [rng.choices(range(3), k=rng.randint(0, 80)) for _ in range(100)] + [
        [1] * 77
    ]
    rules, compressed = re_pair_compress(sequences, 3)
    expansions = [[0], [1], [2]]
    for left, right in rules:
        expansions.append(expansions[left] + expansions[right])
    assert [
        sum((expansions[symbol] for symbol in sequence), []) for sequence in compressed
    ] == sequences
    assert (
        max(
            Counter(
                pair for sequence in compressed for pair in pairwise(sequence)
            ).values()
        )
        == 1
    )


def test_rule_matrices_are_reused_across_conversations(monkeypatch):
    calls, original_product = [], turn_grammar.product
    monkeypatch.setattr(
        turn_grammar,
        "product",
        lambda *args: calls.append(1) or original_product(*args),
    )
    sequences = [[2, 3] * num_pairs for num_pairs in range(400, 500)]
    build_transfer_matrices(sequences, EditCosts())
    assert len(calls) < sum(map(len, sequences)) / 200


def test_handles_edge_case_turns_and_conflicting_columns(spark):
    turns = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, make_edge_case_turns()),
        ["segment", "edits", "cost"],
    )
    assert_repair_matches_reference(ConversationRepair(turns), make_edge_case_turns())


def test_segmenting_conversations_does_not_change_results(spark, as_if_large):
    turns = make_df(spark, TURNS_SCHEMA, make_edge_case_turns()).repartition(3)
    assert_repair_matches_reference(
        ConversationRepair(turns, segment_bytes=1500), make_edge_case_turns()
    )


def test_repairs_example_with_custom_column_names(spark):
    rows = [
        ("chat", 0, "system", "Be brief."),
        ("chat", 1, "assistant", "Hello!"),
        ("chat", 4, "user", "What is"),
        ("chat", 4, "user", "What is"),
        ("chat", 5, "user", "A number."),
    ]
    turns = make_df(spark, "`chat.id` STRING, n INT, who STRING, said STRING", rows)
    repair = ConversationRepair(turns, EditCosts(), *turns.columns)
    assert as_multiset(repair.report()) == as_multiset(
        [("chat", 2, 0, 1, 1, 3, 13, "KIKKDR")]
    )
    assert list(
        map(tuple, repair.turns().orderBy("position").drop("conv_id").collect())
    ) == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "", "I", None),
        (2, "assistant", "Hello!", "K", 1),
        (3, "user", "What is", "K", 4),
        (4, "assistant", "A number.", "R", 5),
    ]


def test_empty_input(spark):
    assert_repair_matches_reference(
        ConversationRepair(make_df(spark, TURNS_SCHEMA, [])), []
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="insert"):
        EditCosts(insert=0)
