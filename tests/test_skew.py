"""Skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from audiencemill.operators.asof import asof_join
from audiencemill.operators.ordered import (
    top_n_per_key,
    with_row_numbers,
    with_running_aggregates,
    running_max,
    running_min,
    running_sum,
)
from audiencemill.operators.sketches import find_frequent_values
from audiencemill.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    detect_hot_keys,
    lookup_join,
    skew_join,
)
from tests.support import as_multiset, make_df, physical_plan, settings


def make_keyed_rows(seed, count, keys):
    rng = random.Random(seed)
    return [(rng.choice(keys), rng.choice([None, *range(5)])) for _ in range(count)]


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def sides(spark):
    return (
        make_df(
            spark,
            "k BIGINT, a INT",
            make_keyed_rows(1, 300, [1, 1, 1, 2, 2, None, *range(9)]),
        ),
        make_df(
            spark,
            "k BIGINT, b INT",
            make_keyed_rows(2, 60, [1, 1, 3, 3, 3, None, *range(3, 7)]),
        ),
    )


def test_skew_join_matches_standard_join(sides, as_if_large):
    left_df, right_df = sides
    salted_df = skew_join(left_df, right_df, ["k"])
    assert "_left_salt" in physical_plan(salted_df) and "_right_salt" in physical_plan(
        salted_df
    )
    assert salted_df.columns == ["k", "a", "b"]
    assert as_multiset(salted_df) == as_multiset(left_df.join(right_df, "k"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(sides, as_if_large, how):
    left_df, right_df = sides
    salted_df = lookup_join(left_df, right_df, ["k"], how)
    assert "_left_salt" in physical_plan(salted_df)
    assert salted_df.columns == left_df.join(right_df, "k", how).columns
    assert as_multiset(salted_df) == as_multiset(left_df.join(right_df, "k", how))


def test_join_keys_of_different_types_match(spark, as_if_large):
    left_df = make_df(spark, "k INT", [(1,)] * 50)
    assert (
        skew_join(left_df, make_df(spark, "k BIGINT", [(1,)] * 2), ["k"]).count() == 100
    )


@pytest.mark.parametrize("kind", ["int", "decimal(9,2)"])
def test_hot_key_of_different_numeric_type_is_salted(spark, as_if_large, kind):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).cast(kind)
    records_df = spark.range(40_000, numPartitions=8).select(
        key.alias("k"), F.col("id").alias("n")
    )
    joined_df = lookup_join(records_df, spark.range(40_000).toDF("k"), ["k"])
    assert joined_df.count() == 40_000 and largest_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_skew_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_side):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    records_df = spark.range(40_000, numPartitions=8).select(
        key.alias("k"), F.col("id").alias("n")
    )
    lookup_df = spark.range(40_000).groupBy(F.col("id").alias("k")).count()
    join_inputs = (
        (records_df, lookup_df) if hot_side == "left" else (lookup_df, records_df)
    )
    assert largest_partition_share(records_df.join(lookup_df, "k")) > 0.5
    assert largest_partition_share(skew_join(*join_inputs, ["k"])) < 0.25


def test_hot_key_is_distributed_when_lookup_size_is_underestimated(spark, as_if_large):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") * 2)
    records_df = spark.range(400_000, numPartitions=8).select(
        key.alias("k"), F.hex("id").alias("n")
    )
    # These keys are estimated at 8 bytes per row but take 16 bytes once shuffled.
    lookup_df = spark.range(400_000).select((F.col("id") * 2).alias("k"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4m"}):
        # Spark skips the broadcast when a downstream aggregation can reuse the shuffle on the join key.
        grouped_df = (
            lookup_join(records_df, lookup_df, ["k"], "semi").groupBy("k", "n").count()
        )
        assert largest_partition_share(grouped_df.filter("count = 1")) < 0.25


def test_duplicate_rows_are_distributed_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(32_000, numPartitions=32).select(
        F.lit(0).cast("bigint").alias("k")
    )
    assert (
        largest_partition_share(
            skew_join(duplicates_df.hint("merge"), spark.range(9).toDF("k"), ["k"])
        )
        < 0.5
    )


def test_minimum_salting_distributes_undetected_hot_key(spark, as_if_large):
    key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    records_df = spark.range(40_000, numPartitions=8).select(
        key.alias("k"), F.col("id").alias("n")
    )
    lookup_df = spark.range(40_000).toDF("k")
    empty_sample_df = records_df.limit(0)
    assert (
        largest_partition_share(
            lookup_join(records_df, lookup_df, ["k"], like=empty_sample_df)
        )
        > 0.75
    )
    joined_df = lookup_join(records_df, lookup_df, ["k"], like=empty_sample_df, least=8)
    assert joined_df.count() == 40_000 and largest_partition_share(joined_df) < 0.4


def test_hot_key_detection_skips_small_inputs(spark):
    failing_df = spark.range(10).select(
        F.raise_error("was read").cast("int").alias("k")
    )
    assert detect_hot_keys(failing_df, ["k"]) == {}


def test_finds_all_frequent_values_when_sketch_overflows(spark):
    value = F.when(F.col("id") % 100 < 2, F.col("id") % 100).otherwise(
        F.col("id") + 100
    )
    frequent_values = find_frequent_values(
        spark.range(300_000, numPartitions=70), value, 0.01
    ).collect()
    assert {row.value for row in frequent_values} == {0, 1}
    assert all(
        3000 <= row.rows < 4000 and row.total_rows == 300_000 for row in frequent_values
    )


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_aggregates_match_window_functions(spark, either_size, keys):
    values = make_keyed_rows(3, 400, [1] * 20 + [None] * 10 + list(range(40)))
    rows = [(n, *row) for n, row in enumerate(values)]
    df = make_df(spark, "n INT, k INT, v INT", rows)
    order = [F.desc("n")]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    v = F.col("v")
    expected_df = df.select(
        "*", *[agg_fn(v).over(preceding_window) for agg_fn in (F.sum, F.min, F.max)]
    )
    aggregates = {
        "total": running_sum(v),
        "least": running_min(v),
        "most": running_max(v),
    }
    assert as_multiset(
        with_running_aggregates(df, keys, order, aggregates)
    ) == as_multiset(expected_df)


def test_running_aggregates_distribute_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(40_000, numPartitions=8).withColumn("k", F.lit(1))
    result_df = with_running_aggregates(
        df, ["k"], ["id"], {"before": running_max(F.col("id"))}
    )
    assert (
        largest_partition_share(result_df.filter(F.col("before") == F.col("id") - 1))
        < 0.5
    )


def test_row_numbers_are_consecutive_despite_ties(spark, as_if_large):
    df = spark.range(3000, numPartitions=8).selectExpr("id % 2 AS g", "1 AS t")
    expected = [(g, 1, n) for g in (0, 1) for n in range(1, 1501)]
    assert as_multiset(with_row_numbers(df, ["t"], "n", within=["g"])) == as_multiset(
        expected
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("k", F.col("id") % 2)
    top_df = top_n_per_key(df, ["k"], [F.desc("id")], 2, "place")
    assert "Partial" in physical_plan(top_df)
    assert as_multiset(top_df) == as_multiset(
        [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)]
    )


def test_asof_join_matches_brute_force(spark, either_size):
    rows = make_keyed_rows(4, 200, [1, 1, 1, None, 2, 3, 4])
    events = [
        (*row, n) for n, row in enumerate(make_keyed_rows(5, 25, [1, 1, None, 2, 3]))
    ]

    def find_latest_event(key, time):
        def nulls_first(timestamp):
            return -1 if timestamp is None else timestamp

        candidates = [
            (nulls_first(t), n)
            for k, t, n in events
            if k == key and nulls_first(t) <= nulls_first(time)
        ]
        return max(candidates)[1] if candidates and key is not None else None

    joined_df = asof_join(
        make_df(spark, "k INT, t INT", rows),
        make_df(spark, "k INT, at INT, n INT", events),
        key="k",
        row_time="t",
        event_time="at",
        tie_break="n",
        name="event",
    )
    assert as_multiset(joined_df.select("k", "t", "event.n")) == as_multiset(
        [(*row, find_latest_event(*row)) for row in rows]
    )


def test_key_eight_times_average_partition_size_is_salted_at_high_partition_count(
    spark,
):
    # Two million rows over 20,000 partitions average 100 rows per partition.
    df = spark.range(2_000_000).select(F.greatest("id", F.lit(799)).alias("k"))
    conf = {"spark.sql.shuffle.partitions": "20000", HOT_KEY_ROWS_SETTING: "400"}
    with settings(spark, conf):
        assert list(detect_hot_keys(df, ["k"]).values()) in ([32], [64])
