"""Impute client countries, so clients with a missing or unrecognised country are not dropped."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.text import (
    email_domain,
    normalize_lookup_key,
    normalize_email,
    null_if_empty,
)
from audiencemill.functions.times import timestamp_literal
from audiencemill.operators.skew import lookup_join
from audiencemill.sources.tables import read_datasets, read_table
from audiencemill.sources.workspace import materialize_measured

log = logging.getLogger(__name__)

HELD_OUT_FROM = datetime(2024, 7, 1)
# Number of feature hashing buckets, which bounds the model size regardless of the data.
NUM_FEATURES = 2**15
# Candidate weights for the name features; the first is the default if there is no validation set.
NAME_WEIGHTS = (0.2, 0.1, 0.3, 0.5, 1.0)


def build_client_features(
    clients: DataFrame,
    financials: DataFrame,
    aliases: DataFrame,
    held_out_from: datetime,
) -> DataFrame:
    """Return each id's ``known_country``, ``held_out`` flag, ``clues`` and ``name_clues``.

    The last two hold features derived from all of the id's email domains, card types and names,
    but not from its country. Features are hashed, so the set is bounded even for a hot key.
    """
    valid_clients = clients.dropna(subset="id")
    country_keys = valid_clients.select(
        "id", "signed_up_at", normalize_lookup_key("country").alias("spelling")
    )
    is_recent = F.min("signed_up_at") >= timestamp_literal(held_out_from)
    features = lookup_join(country_keys, aliases, ["spelling"], "left").groupBy("id")
    features = features.agg(
        F.min("country").alias("known_country"),
        F.coalesce(is_recent, F.lit(False)).alias("held_out"),
    )

    domain = email_domain(normalize_email("email"))
    # The domain suffix, such as "nl.example", generalises to unseen domains.
    email_features = F.array(
        _hash_feature("domain", domain),
        _hash_feature("ending", F.substring_index(domain, ".", -2)),
    )
    name_features = F.concat(
        _name_trigram_features("first_name"), _name_trigram_features("last_name")
    )
    card_feature = _hash_feature("card", null_if_empty(normalize_lookup_key("cc_t")))
    feature_groups = {
        "clues": valid_clients.select("id", F.explode(email_features)).union(
            financials.select("id", card_feature)
        ),
        "name_clues": valid_clients.select("id", F.explode(name_features)),
    }
    for name, df in feature_groups.items():
        feature_sets = (
            df.toDF("id", name).groupBy("id").agg(F.collect_set(name).alias(name))
        )
        features = features.join(feature_sets, "id", "left").withColumn(
            name, F.coalesce(name, F.array())
        )
    return features


def impute_countries(features: DataFrame) -> DataFrame:
    """Return ``predicted_country`` and ``confidence`` for each row from ``build_client_features``.

    The model is naive Bayes, so training only requires counting. It is trained on ids that have a
    known country and are not held out. Name trigrams overlap and would dominate the other
    features, so they get a weight that is tuned on a 10% validation split of those ids.
    """
    is_trainable = F.col("known_country").isNotNull() & ~F.col("held_out")
    is_validation = F.xxhash64("id") % 10 == 0
    # Known countries come from the alias lookup table, so the collected sets are small.
    features, metrics = materialize_measured(
        features,
        "clues",
        countries=F.collect_set(F.when(is_trainable, F.col("known_country"))),
        not_aside=F.collect_set(
            F.when(is_trainable & ~is_validation, F.col("known_country"))
        ),
    )
    countries = sorted(metrics["countries"])
    passthrough_cols = ["id", "known_country", "held_out"]
    if not countries:
        return features.select(
            *passthrough_cols,
            F.lit(None).cast("string").alias("predicted_country"),
            F.lit(None).cast("double").alias("confidence"),
        )
    if len(metrics["not_aside"]) < len(countries):
        is_validation = F.lit(False)

    label = F.array_position(F.lit(countries), F.col("known_country")) - 1
    scored = features.withColumn("label", label)
    for feature_col in ("clues", "name_clues"):
        scored = _with_log_likelihoods(
            scored, feature_col, is_trainable & ~is_validation
        )
    correct_counts = [
        F.count_if(_argmax(_log_odds(w)) == F.col("label") + 1) for w in NAME_WEIGHTS
    ]
    correct_counts = (
        scored.filter(is_trainable & is_validation).agg(*correct_counts).first()
    )
    best_weight = NAME_WEIGHTS[correct_counts.index(max(correct_counts))]

    scored = scored.withColumn("odds", _log_odds(best_weight)).withColumn(
        "best", F.array_max("odds")
    )
    softmax_denominator = F.aggregate(
        "odds", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("best"))
    )
    return scored.select(
        *passthrough_cols,
        F.element_at(F.lit(countries), _argmax(F.col("odds"))).alias(
            "predicted_country"
        ),
        (1 / softmax_denominator).alias("confidence"),
    )


def evaluate_holdout_accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Return the accuracy on held-out ids, along with the majority-class baseline."""
    country_counts = (
        predictions.filter(F.col("held_out") & F.col("known_country").isNotNull())
        .groupBy("known_country")
        .agg(
            F.count("*").alias("ids"),
            F.count_if(F.col("predicted_country") == F.col("known_country")).alias(
                "right"
            ),
        )
    )
    metrics = country_counts.agg(
        F.coalesce(F.sum("ids"), F.lit(0)).alias("held_out_ids"),
        F.try_divide(F.sum("right"), F.sum("ids")).alias("accuracy"),
        F.try_divide(F.max("ids"), F.sum("ids")).alias("commonest_share"),
    )
    return metrics.collect()[0].asDict()


def _with_log_likelihoods(
    df: DataFrame, feature_col: str, is_training: Column
) -> DataFrame:
    """Replace ``feature_col`` with its log likelihood per country, and add the log ``priors``."""
    hashing_tf = HashingTF(
        inputCol=feature_col, outputCol="features", numFeatures=NUM_FEATURES
    )
    features = hashing_tf.transform(df)
    estimator = NaiveBayes(smoothing=0.1, probabilityCol="", predictionCol="")
    model = estimator.fit(features.filter(is_training))
    log_priors = F.lit(model.pi.toArray().tolist())
    log_likelihoods = F.zip_with(
        vector_to_array("rawPrediction"), log_priors, lambda raw, prior: raw - prior
    )
    scored = model.transform(features).withColumns(
        {feature_col: log_likelihoods, "priors": log_priors}
    )
    return scored.drop("features", "rawPrediction")


def _log_odds(name_weight: float) -> Column:
    terms_by_country = F.arrays_zip("priors", "clues", "name_clues")
    return F.transform(
        terms_by_country, lambda x: x.priors + x.clues + name_weight * x.name_clues
    )


def _argmax(scores: Column) -> Column:
    return F.array_position(scores, F.array_max(scores)).cast("int")


def _hash_feature(namespace: str, value: Column) -> Column:
    return F.when(
        value.isNotNull(),
        F.pmod(F.xxhash64(F.lit(namespace), value), F.lit(NUM_FEATURES)),
    )


def _name_trigram_features(name_col: str) -> Column:
    """Return the hashed character trigrams of a name. Whole names are too sparse to learn from."""
    padded = F.concat(F.lit("<"), normalize_lookup_key(name_col), F.lit(">"))
    trigrams = F.regexp_extract_all(
        F.coalesce(padded, F.lit("")), F.lit("(?=(...))"), 1
    )
    return F.transform(trigrams, lambda trigram: _hash_feature(name_col, trigram))


def country_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each client's country from email, name and card types, and log the accuracy."""
    aliases = read_table(spark, data_dir, "country_aliases")
    features = build_client_features(
        *read_datasets(spark, data_dir), aliases, HELD_OUT_FROM
    )
    predictions = impute_countries(features)
    log.info("Country imputation: %s", evaluate_holdout_accuracy(predictions))
    return predictions
