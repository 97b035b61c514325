"""Tests for graph operators and near-duplicate detection against brute-force references."""

import itertools
import random
from collections import defaultdict

import pytest

from audiencemill.jobs.identity import links
from audiencemill.jobs.identity.links import (
    linked_clients,
    find_similar_mailboxes,
    near_duplicate_emails,
)
from audiencemill.operators.graphs import connected_components, resolve_chains
from audiencemill.sources.tables import read_datasets
from tests import brute_force
from tests.support import as_multiset, make_df, read_rows


def find_typo_pairs(mailboxes):
    by_domain = defaultdict(set)
    for mailbox in filter(None, mailboxes):
        if mailbox.count("@") == 1 and all(mailbox.split("@")):
            by_domain[mailbox.split("@")[1]].add(mailbox)
    return [
        pair
        for domain_mailboxes in by_domain.values()
        for pair in itertools.combinations(sorted(domain_mailboxes), 2)
        if brute_force.is_one_edit_apart(*pair)
    ]


def expected_identity_clusters(data_dir):
    clients, records = (
        read_rows(data_dir, n) for n in ("client_records", "financial_records")
    )
    ids_by_key = defaultdict(list)
    for row in clients:
        if brute_force.normalize_email(row["email"]) not in (
            None,
            "none@unknown.example",
        ):
            ids_by_key["mailbox", brute_force.normalize_email(row["email"])].append(
                row["id"]
            )
    for row in records:
        if row["btc_a"] not in (None, "", "n/a"):
            ids_by_key["wallet", row["btc_a"]].append(row["id"])
    edges = [
        edge
        for ids in ids_by_key.values()
        for edge in itertools.pairwise(set(ids) - {None})
    ]
    clusters = brute_force.components(
        {row["id"] for row in clients + records} - {None}, edges
    )
    return [
        (client_id, min(cluster), len(cluster))
        for cluster in clusters
        for client_id in cluster
    ]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_linked_clients(spark, data_dir, either_size):
    assert as_multiset(linked_clients(spark, data_dir)) == as_multiset(
        expected_identity_clusters(data_dir)
    )


def test_near_duplicate_emails(spark, data_dir, either_size):
    mailboxes = [
        brute_force.normalize_email(row["email"])
        for row in read_rows(data_dir, "client_records")
    ]
    expected = find_typo_pairs(mailboxes)
    assert expected
    assert as_multiset(near_duplicate_emails(spark, data_dir)) == as_multiset(expected)


def test_finds_typos_at_every_position_of_short_local_parts(spark):
    local_parts = [
        "".join(n) for size in range(5) for n in itertools.product("a.😀", repeat=size)
    ]
    local_parts += ["x" * 400, "x" * 399 + "y", "y" + "x" * 400]
    mailboxes = [
        f"{local_part}@{domain}" for local_part in local_parts for domain in ("p", "q")
    ]
    actual = find_similar_mailboxes(
        make_df(spark, "mailbox STRING", zip(mailboxes * 2))
    )
    assert as_multiset(actual) == as_multiset(find_typo_pairs(mailboxes))


def test_finds_isolated_typo_at_every_position_of_longer_local_parts(
    spark, either_size
):
    pairs = []
    for local_part in ("abcdefghijklm"[:size] for size in range(2, 14)):
        for position in range(len(local_part) + 1):
            prefix = local_part[:position]
            suffix = local_part[position:]
            for typo in {
                prefix + "?" + suffix,
                prefix + "?" + suffix[1:],
                prefix + suffix[1:],
            } - {local_part}:
                # Give each pair its own domain so it cannot be matched via a third mailbox.
                pairs.append(
                    sorted(f"{text}@{len(pairs)}" for text in (local_part, typo))
                )
    mailboxes = make_df(spark, "mailbox STRING", zip(itertools.chain(*pairs)))
    assert as_multiset(find_similar_mailboxes(mailboxes)) == as_multiset(pairs)


def test_connected_components_when_graph_spans_multiple_tasks(spark, as_if_large):
    rng = random.Random(1)
    ids = rng.sample(range(-(10**18), 10**18), 900)
    edges = [
        *itertools.pairwise(ids[:400]),
        *[(ids[400], leaf) for leaf in ids[400:700]],
    ]
    edges += [tuple(rng.sample(ids[700:], 2)) for _ in range(150)]
    rng.shuffle(edges)

    actual = defaultdict(set)
    edges_df = make_df(spark, "a BIGINT, b BIGINT", edges * 2)
    for node, component in connected_components(edges_df, edges_per_task=150).collect():
        actual[component].add(node)
    expected = brute_force.components(set(itertools.chain(*edges)), edges)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_resolve_chains_handles_long_chains_cycles_and_high_fan_in(spark, either_size):
    chain = [(n, n + 1) for n in range(70)]
    fan_in = [(n, 0) for n in range(100, 160)]
    cycles = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 201), (205, 204)]
    expected = [(n, 70, 70 - n) for n, _ in chain] + [(n, 70, 71) for n, _ in fan_in]
    expected += [(n, None, None) for n, _ in cycles]
    merges = make_df(spark, "id BIGINT, target BIGINT", chain + fan_in + cycles)
    assert as_multiset(resolve_chains(merges)) == as_multiset(expected)


def test_linked_clients_when_graph_spans_multiple_tasks(spark, sample_dir):
    distributed_df = links.find_linked_components(
        *read_datasets(spark, sample_dir), edges_per_task=100
    )
    assert as_multiset(distributed_df) == as_multiset(linked_clients(spark, sample_dir))
