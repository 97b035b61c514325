"""Tests for the select, filter, join, rename, count and preview operators."""

import pytest
from pyspark.testing import assertDataFrameEqual

from audiencemill.operators.columns import drop_columns, select_columns, rename_columns
from audiencemill.operators.filters import preview, filter_in, filter_sql
from audiencemill.operators.joins import join_on
from audiencemill.plans.extract import count_rows_by_stage, preview_extract
from audiencemill.plans.spec import ExtractSpec
from tests.support import as_multiset, make_df

CODES = ["PL", "GB", "USA", "CAN", "FIN", "RUS", "UA", "CZ", "JPN", "KOR"]
CODE_ROWS = [(n, code, 100 + n) for n, code in enumerate(CODES, 1)]


@pytest.fixture
def codes(spark):
    return make_df(spark, "id BIGINT, attribute1 STRING, attribute2 BIGINT", CODE_ROWS)


def test_select_uses_requested_order_and_case(codes):
    assert select_columns(codes, ["attribute2", "ID"]).columns == ["attribute2", "ID"]


@pytest.mark.parametrize("names", [None, []])
def test_select_without_column_list_keeps_all_columns(codes, names):
    assert select_columns(codes, names).columns == codes.columns


def test_select_error_names_unknown_or_duplicate_column(codes):
    with pytest.raises(ValueError, match="iban"):
        select_columns(codes, ["id", "iban"])
    with pytest.raises(ValueError, match="twice.*'id'"):
        select_columns(codes, ["id", "ID"])


def test_column_names_can_contain_dots_and_backticks(spark, either_size):
    left = make_df(spark, "k INT, v STRING", [(1, "x")] * 5).toDF("a.b", "c`d")
    right = make_df(spark, "k INT, v STRING", [(1, "y")] * 5).toDF("a.b", "e.f")
    joined = join_on(
        filter_in(select_columns(left, ["c`d", "a.b"]), "c`d", ["x"]), right, "a.b"
    )
    assert as_multiset(drop_columns(joined, ["e.f"])) == as_multiset([("x", 1)] * 25)


def test_rename_preserves_column_order_and_values(spark, codes):
    expected = make_df(
        spark, "id BIGINT, attribute3 STRING, attribute2 BIGINT", CODE_ROWS
    )
    assertDataFrameEqual(rename_columns(codes, {"attribute1": "attribute3"}), expected)


def test_rename_chains_rules_and_skips_incomplete_rules_and_missing_columns(codes):
    rules = [
        ("ID", "a"),
        ("a", "b"),
        ("attribute1", ""),
        (None, "x"),
        ("iban", "account"),
    ]
    assert rename_columns(codes, rules).columns == ["b", "attribute1", "attribute2"]


@pytest.mark.parametrize(
    "rules", [{"attribute1": "ID"}, [("id", "attribute1"), ("attribute1", "id")]]
)
def test_rename_rejects_name_collision(codes, rules):
    with pytest.raises(ValueError, match="twice.*'id'"):
        rename_columns(codes, rules)


def test_drop_ignores_missing_columns(codes):
    assert drop_columns(codes, ["ID", "iban"]).columns == ["attribute1", "attribute2"]


def test_filter_in_matches_exactly_and_never_matches_null(spark):
    df = make_df(spark, "v STRING", [("x",), ("X",), (" x",), ("",), (None,)])
    assert as_multiset(filter_in(df, "v", ("x", None))) == as_multiset([("x",)])


def test_filter_in_with_empty_list_returns_no_rows(codes):
    filtered = filter_in(codes, "attribute1", [])
    assert (filtered.count(), filtered.schema) == (0, codes.schema)


def test_filter_in_rejects_bare_string(codes):
    with pytest.raises(TypeError):
        filter_in(codes, "attribute1", "PL")


def test_filter_sql_returns_matching_rows(codes):
    assert as_multiset(filter_sql(codes, "id in (1, 10)")) == as_multiset(
        [(1, "PL", 101), (10, "KOR", 110)]
    )


@pytest.mark.parametrize(
    "predicate, message",
    [("id in (1,", "does not parse"), ("iban = 1", "iban"), ("id", "fit")],
)
def test_filter_sql_rejects_invalid_predicate(codes, predicate, message):
    with pytest.raises(ValueError, match=message):
        filter_sql(codes, predicate)


def test_join_returns_matched_rows_with_single_key_column(spark, either_size):
    left = make_df(
        spark,
        "id BIGINT, attribute10 STRING",
        [(n, f"{n:05}") for n in range(101, 106)],
    )
    right = make_df(
        spark, "id BIGINT, attribute11 BIGINT", [(n, n * 100) for n in (101, 102, 105)]
    )
    expected = make_df(
        spark,
        "id BIGINT, attribute10 STRING, attribute11 BIGINT",
        [(n, f"{n:05}", n * 100) for n in (101, 102, 105)],
    )
    assertDataFrameEqual(join_on(left, right, "id"), expected)


def test_join_fans_out_duplicates_drops_null_keys_and_keeps_left_column_order(
    spark, either_size
):
    left = make_df(spark, "a STRING, k INT", [("x", 1), ("x", 1), ("y", None)])
    right = make_df(spark, "b STRING, other INT", [("p", 1)] * 3 + [("q", None)])
    joined = join_on(left, right, "K", right_key="other")
    assert (joined.columns, as_multiset(joined)) == (
        ["a", "k", "b"],
        as_multiset([("x", 1, "p")] * 6),
    )


def test_join_rejects_ambiguous_column_name(codes):
    with pytest.raises(ValueError, match="attribute1"):
        join_on(codes, codes.select("id", "attribute1"))


def test_empty_stage_has_zero_row_count(codes):
    counts = count_rows_by_stage(
        codes, codes.select("id"), ExtractSpec(filter_column="attribute1")
    )
    assert as_multiset(counts) == as_multiset(
        [("clients", 10), ("financials", 10), ("filtered", 0), ("joined", 0)]
    )


def test_ordered_preview_sorts_nulls_last(spark):
    df = make_df(spark, "v INT", [(None,), (2,), (1,), (1,)])
    assert [row.v for row in preview(df, 3, ["v"]).collect()] == [1, 1, 2]
    assert preview(df).count() == 4


@pytest.mark.parametrize("n", [1, 3, 7, 100])
def test_preview_returns_first_n_rows_of_sorted_extract(spark, n):
    clients = [
        (1, "in"),
        (2, "out"),
        (3, "in"),
        (3, "also"),
        (3, "in"),
        (4, "in"),
        (None, "in"),
    ]
    records = [
        (2, "a"),
        (3, None),
        (3, "b"),
        (3, "a"),
        (3, "a"),
        (4, "a"),
        (5, "a"),
        (None, "a"),
    ]
    spec = ExtractSpec(filter_values=("in", "also"), dropped_columns=())
    joined_rows = [(*c, f[1]) for c in clients[2:6] for f in records if c[0] == f[0]]
    actual = preview_extract(
        make_df(spark, "id INT, country STRING", clients),
        make_df(spark, "id INT, wallet STRING", records),
        spec,
        n,
    )
    assert (
        actual.collect()
        == sorted(joined_rows, key=lambda row: (*row[:2], row[2] or "z"))[:n]
    )
