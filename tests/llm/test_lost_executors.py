"""Tests that operators that shuffle return the same rows when shuffle files are lost mid-job."""

import pytest

from audiencemill.llm import queries
from audiencemill.llm.conversation_repair import ConversationRepair
from audiencemill.sources.tables import read_table
from tests.support import as_multiset
from tests.test_lost_executors import losing_shuffle_files


def repaired_in_segments(spark, data_dir):
    repair = ConversationRepair(
        read_table(spark, data_dir, "conversations"), segment_bytes=2000
    )
    return repair.report().join(repair.digests(), "conv_id")


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.source_mix,
        queries.packed_sequences,
        queries.nearest_vectors,
        queries.minhash_groups,
        queries.phrase_collocations,
        repaired_in_segments,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, sample_dir, as_if_large, query
):
    expected = as_multiset(query(spark, sample_dir))
    with losing_shuffle_files(spark) as affected_jobs:
        actual = as_multiset(query(spark, sample_dir))
    assert affected_jobs
    assert actual == expected
