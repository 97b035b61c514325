"""Entity resolution: match client ids that belong to one person and merge their records.

Two ids form a candidate pair if they directly share a mailbox, card or wallet, or have mailboxes
one edit apart. All their names are then compared, allowing one edit per name. In a large block,
such as an exchange's wallet, only ids with similar names can match. Similar names are found per
name field and linked through the smallest id with each name, regardless of block size. This gives
the same entities as scoring every pair, but the pair count grows linearly, not quadratically.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.cards import parse_card_number
from audiencemill.functions.text import (
    PLACEHOLDER_MAILBOX,
    PLACEHOLDER_WALLET,
    is_well_formed_email,
    normalize_email,
)
from audiencemill.functions.times import timestamp_literal
from audiencemill.jobs.identity.links import find_similar_mailboxes
from audiencemill.jobs.learning import match_weights
from audiencemill.jobs.learning.match_weights import (
    COMPARISON_FIELDS,
    NAMES,
    RARE_VALUES,
    INITIAL_WEIGHTS,
)
from audiencemill.operators.graphs import assign_groups
from audiencemill.operators.similarity import find_one_edit_pairs
from audiencemill.operators.skew import lookup_join, skew_join
from audiencemill.session import run_concurrently
from audiencemill.sources.files import exists
from audiencemill.sources.tables import read_datasets, read_table, table_path
from audiencemill.sources.workspace import materialize

log = logging.getLogger(__name__)

MATCH_THRESHOLD = 0.5
# Reviews from this time on are used only for evaluation.
HELD_OUT_FROM = datetime(2024, 7, 1)
# A value shared by more ids than this forms a large ("crowded") block.
MAX_SMALL_BLOCK_SIZE = 8

_MISSING_NAME = ""
_LARGE_BLOCK_KINDS = list(INITIAL_WEIGHTS["crowded"])
_REVIEWS_SCHEMA = (
    "id_a BIGINT, id_b BIGINT, same_person BOOLEAN, reviewed_at TIMESTAMP_NTZ"
)


def normalize_name(name: str) -> Column:
    """Lowercase a name and strip non-letters, prefixes like O' and suffixes like Jr."""
    normalized = F.regexp_replace(F.lower(name), r"""^\s*\p{L}'|,.*|".*"|\P{L}""", "")
    return F.when(F.length(normalized) > 1, normalized)


def build_candidate_pairs(clients: DataFrame, financials: DataFrame) -> DataFrame:
    """Return the candidate pairs ``a < b`` with their comparison level for each field.

    Pairs whose ids have several names get one row per distinct combination of name levels.
    """
    clients_with_id = clients.dropna(subset="id")
    names, block_members = run_concurrently(
        clients.sparkSession,
        partial(_get_name_pairs, clients_with_id),
        partial(_build_blocks, clients_with_id, financials),
    )
    is_small_block = F.col("block.holders") <= MAX_SMALL_BLOCK_SIZE
    large_blocks = block_members.filter(~is_small_block)
    pairs = _with_large_block_level(
        _candidates(block_members.filter(is_small_block), large_blocks, names),
        large_blocks,
    )

    names_by_side = [
        names.toDF(side, *[f"{name}_{side}" for name in NAMES]) for side in "ab"
    ]
    pairs_with_names = skew_join(
        skew_join(pairs, names_by_side[0], ["a"]),
        names_by_side[1],
        ["b"],
        left_like=pairs,
    )
    levels = []
    for name in NAMES:
        name_cols = f"{name}_a", f"{name}_b"
        edit_distance = F.levenshtein(*name_cols, 1)
        level = F.when(F.least(*name_cols) == _MISSING_NAME, "unknown").when(
            edit_distance == 0, "equal"
        )
        levels.append(
            level.when(edit_distance == 1, "one_edit")
            .otherwise("different")
            .alias(name)
        )
    return pairs_with_names.select(*pairs.columns, *levels).distinct()


def build_review_labels(
    reviews: DataFrame, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Return each reviewed pair ``a < b`` with its ``same_person`` label and ``held_out`` flag.

    A pair reviewed before ``held_out_from`` is labeled by majority vote of those reviews, ignoring
    later ones. Any other pair is held out, and is labeled only if its reviews are unanimous.
    """
    pair_cols = [
        F.least("id_a", "id_b").alias("a"),
        F.greatest("id_a", "id_b").alias("b"),
    ]
    vote = F.col("same_person").cast("int")
    is_before_cutoff = F.col("reviewed_at") < timestamp_literal(held_out_from)
    is_held_out = F.count_if(is_before_cutoff) == 0
    vote_share = F.when(is_held_out, F.avg(vote)).otherwise(
        F.avg(F.when(is_before_cutoff, vote))
    )
    votes = (
        reviews.filter(F.col("id_a") != F.col("id_b")).distinct().groupBy(*pair_cols)
    )
    votes = votes.agg(vote_share.alias("share"), is_held_out.alias("held_out"))
    decided_pairs = votes.filter("share IN (0, 1) OR NOT held_out AND share != 0.5")
    return decided_pairs.select(
        "a", "b", (F.col("share") > 0.5).alias("same_person"), "held_out"
    )


def fit_model(pairs: DataFrame, labels: DataFrame) -> match_weights.MatchModel:
    """Fit on the labeled candidate pairs that are not held out, using their best-matching names."""
    training_pairs = pairs.join(labels.filter(~F.col("held_out")), ["a", "b"])
    best_levels = F.max(
        F.struct(match_weights.fit([]).probability(), *COMPARISON_FIELDS)
    ).alias("levels")
    training_pairs = training_pairs.groupBy("a", "b", "same_person").agg(best_levels)
    patterns = training_pairs.select("same_person", "levels.*").groupBy(
        *COMPARISON_FIELDS
    )
    patterns = patterns.agg(
        F.count("*").alias("pairs"), F.count_if("same_person").alias("matches")
    )
    return match_weights.fit(sorted(patterns.collect(), key=repr))


def resolve_entities(
    clients: DataFrame,
    financials: DataFrame,
    labels: DataFrame,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Return each client ``id`` with ``person_id`` (the person's smallest id) and ``id_count``.

    The model is trained on the ``labels`` that are not held out, and also works without any.
    """
    pairs = materialize(build_candidate_pairs(clients, financials), "compared_pairs")
    matches = pairs.filter(fit_model(pairs, labels).probability() >= threshold).select(
        "a", "b"
    )
    ids = clients.select("id").dropna().distinct()
    return assign_groups(ids, matches).toDF("id", "person_id", "id_count")


def evaluate_holdout_matches(
    persons: DataFrame, labels: DataFrame
) -> dict[str, float | None]:
    """Compute the precision and recall of the resolved entities on the held-out labels."""
    holdout = labels.filter("held_out")
    for side in "ab":
        holdout = holdout.join(
            persons.select("id", "person_id").toDF(side, f"person_{side}"), side
        )
    predicted = F.col("person_a") == F.col("person_b")
    actual = F.col("same_person")
    metrics = holdout.agg(
        F.count("*").alias("held_out_pairs"),
        F.try_divide(F.count_if(predicted & actual), F.count_if(predicted)).alias(
            "precision"
        ),
        F.try_divide(F.count_if(predicted & actual), F.count_if(actual)).alias(
            "recall"
        ),
    )
    return metrics.first().asDict()


def build_golden_records(clients: DataFrame, persons: DataFrame) -> DataFrame:
    """Return every id with its person's golden record, built from unmodified source values.

    Each field takes the latest valid value, falling back to the latest non-empty one. Filter on
    ``id == person_id`` to get one row per person.
    """
    validity_checks = {
        **{name: normalize_name(name).isNotNull() for name in NAMES},
        "email": is_well_formed_email(normalize_email("email"))
        & (normalize_email("email") != PLACEHOLDER_MAILBOX),
        "country": F.trim("country") != "",
    }
    best_values = [
        F.max(F.when(F.col(name) != "", F.struct(is_valid, "signed_up_at", name)))[
            name
        ].alias(name)
        for name, is_valid in validity_checks.items()
    ]
    person_records = lookup_join(
        clients.select("id", "signed_up_at", *validity_checks), persons, ["id"]
    )
    merged = lookup_join(
        persons,
        person_records.groupBy("person_id").agg(*best_values),
        ["person_id"],
        "left",
    )
    return merged.select(*persons.columns, *validity_checks)


def _get_name_pairs(clients: DataFrame) -> DataFrame:
    """Return each id's distinct first/last name pairs, filling nulls from the id's other rows."""
    normalized = clients.select(
        "id", *[normalize_name(name).alias(name) for name in NAMES]
    ).distinct()
    fallback_names = normalized.groupBy("id").agg(
        *[F.max(name).alias(f"other_{name}") for name in NAMES]
    )
    filled_cols = [
        F.coalesce(name, f"other_{name}", F.lit(_MISSING_NAME)).alias(name)
        for name in NAMES
    ]
    joined = lookup_join(normalized, fallback_names, ["id"], like=clients)
    return materialize(joined.select("id", *filled_cols).distinct(), "names")


def _build_blocks(clients: DataFrame, financials: DataFrame) -> DataFrame:
    """Return one row per ``id`` and ``block``. A block is a field value shared by several ids."""
    mailboxes = clients.select(
        "id", normalize_email("email").alias("mailbox")
    ).distinct()
    mailboxes = materialize(
        mailboxes.filter(F.col("mailbox") != PLACEHOLDER_MAILBOX), "mailboxes"
    )
    mailbox_pair = F.array("mailbox_a", "mailbox_b")
    similar_mailboxes = find_similar_mailboxes(mailboxes).select(
        F.explode(mailbox_pair).alias("mailbox"), F.to_json(mailbox_pair).alias("value")
    )
    records = financials.dropna(subset="id")
    keys_by_field = {
        "mailbox": mailboxes,
        "similar_mailbox": lookup_join(
            mailboxes, similar_mailboxes, ["mailbox"]
        ).select("id", "value"),
        "card": records.select("id", "cc_n")
        .distinct()
        .select("id", parse_card_number("cc_n")),
        "wallet": records.select("id", "btc_a").filter(
            ~F.col("btc_a").isin("", PLACEHOLDER_WALLET)
        ),
    }
    tagged_dfs = [
        df.toDF("id", "value").withColumn("field", F.lit(field))
        for field, df in keys_by_field.items()
    ]
    blocking_keys = materialize(
        reduce(DataFrame.union, tagged_dfs).dropna().distinct(), "holdings"
    )
    shared_keys = (
        blocking_keys.groupBy("field", "value")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    block_members = lookup_join(
        blocking_keys, materialize(shared_keys, "shared_values"), ["field", "value"]
    )
    block = F.struct("field", "value", "holders").alias("block")
    return materialize(block_members.select(block, "id"), "blocks")


def _candidates(
    small_blocks: DataFrame, large_blocks: DataFrame, names: DataFrame
) -> DataFrame:
    """Generate pairs within each block, with a level per field from the rarest shared value."""
    ids_per_block = small_blocks.groupBy("block").agg(F.collect_list("id").alias("ids"))
    small_block_pairs = (
        ids_per_block.withColumn("a", F.explode("ids"))
        .withColumn("b", F.explode("ids"))
        .drop("ids")
    )
    pairs = small_block_pairs.union(_link_by_name(large_blocks, names))

    levels = []
    for field in RARE_VALUES:
        min_block_size = F.min(
            F.when(F.col("block.field") == field, F.col("block.holders"))
        )
        levels.append(
            F.when(min_block_size == 2, "pair")
            .when(min_block_size <= MAX_SMALL_BLOCK_SIZE, "few")
            .alias(field)
        )
    return materialize(
        pairs.filter("a < b").groupBy("a", "b").agg(*levels), "candidates"
    )


def _link_by_name(block_members: DataFrame, names: DataFrame) -> DataFrame:
    """Link the ids in each ``block`` that match on one name field and conflict on neither.

    Full names are matched with an equi-join: one side expands variants of the last name, the other
    of the first name. A name's variants are itself, the names one edit away, and a missing name.
    """
    name_keys = ["block", *NAMES]
    named_members = materialize(
        skew_join(block_members, names, ["id"], left_like=names), "named_members"
    )
    representatives = materialize(
        named_members.groupBy(*name_keys).agg(F.min("id").alias("first")), "firsts"
    )
    exact_matches = lookup_join(named_members, representatives, name_keys).select(
        "block", "first", "id"
    )

    name_parts = representatives.unpivot("block", list(NAMES), "part", "name").filter(
        F.col("name") != _MISSING_NAME
    )
    similar_names = find_one_edit_pairs(
        name_parts.withColumn("among", F.struct("block", "part")), "name", "among"
    )
    similar_names = materialize(
        similar_names.select("among.*", "text_a", "text_b"), "close_names"
    )

    def expand_variants(name_col: str, side: str) -> DataFrame:
        edit_pairs = (
            similar_names.filter(F.col("part") == name_col)
            .drop("part")
            .toDF("block", name_col, "variant")
        )
        symmetric_pairs = edit_pairs.union(
            edit_pairs.select("block", "variant", name_col)
        )
        edit_variants = skew_join(representatives, symmetric_pairs, ["block", name_col])
        base_variants = representatives.withColumn(
            "variant", F.explode(F.array(name_col, F.lit(_MISSING_NAME)))
        )
        variants = edit_variants.unionByName(base_variants).withColumn(
            name_col, F.col("variant")
        )
        has_name = F.greatest(*NAMES) != _MISSING_NAME
        return variants.filter(has_name).select(*name_keys, F.col("first").alias(side))

    fuzzy_matches = expand_variants("last_name", "a").join(
        expand_variants("first_name", "b"), name_keys
    )
    return exact_matches.union(
        fuzzy_matches.select("block", F.least("a", "b"), F.greatest("a", "b"))
    )


def _with_large_block_level(pairs: DataFrame, large_blocks: DataFrame) -> DataFrame:
    """Add a ``crowded`` column with the strongest kind of large block that each pair shares.

    The id in fewer large blocks drives the join, because the other may be a pooled account.
    """
    block_counts = large_blocks.groupBy("id").count()
    pairs_with_counts = pairs
    for side in "ab":
        pairs_with_counts = lookup_join(
            pairs_with_counts,
            block_counts.toDF(side, f"values_{side}"),
            [side],
            like=pairs,
        )
    a_is_probe_side = F.col("values_a") <= F.col("values_b")
    ordered_ids = F.when(a_is_probe_side, F.array("a", "b")).otherwise(
        F.array("b", "a")
    )
    probes = pairs_with_counts.select(
        "a", "b", ordered_ids[0].alias("id"), ordered_ids[1].alias("other")
    )
    shared_blocks = probes.join(large_blocks, "id").join(
        large_blocks.toDF("block", "other"), ["block", "other"]
    )
    strength = F.array_position(F.lit(_LARGE_BLOCK_KINDS), F.col("block.field"))
    strongest = shared_blocks.groupBy("a", "b").agg(
        F.max_by("block.field", strength).alias("crowded")
    )
    return materialize(pairs.join(strongest, ["a", "b"], "left"), "pairs")


def client_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to match client ids of the same person, and merge them into golden records."""
    clients, financials = read_datasets(spark, data_dir)
    reviews = spark.createDataFrame([], _REVIEWS_SCHEMA).limit(0)
    if exists(spark, table_path(data_dir, "match_reviews")):
        reviews = read_table(spark, data_dir, "match_reviews")
    labels = build_review_labels(reviews)
    persons = materialize(resolve_entities(clients, financials, labels), "persons")
    log.info("Client matching: %s", evaluate_holdout_matches(persons, labels))
    return build_golden_records(clients, persons)
