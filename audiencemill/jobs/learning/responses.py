"""Train a response model on earlier campaign mails and score later ones."""

from __future__ import annotations

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.functions.text import normalize_lookup_key, null_if_empty
from audiencemill.functions.times import timestamp_literal
from audiencemill.operators.ordered import (
    with_running_aggregates,
    running_max,
    running_sum,
)
from audiencemill.operators.skew import lookup_join
from audiencemill.plans.audience import get_country_per_id
from audiencemill.sources.files import ProgressCheckpoint
from audiencemill.sources.tables import read_datasets, read_table
from audiencemill.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

SCORED_FROM = datetime(2024, 7, 1)

_FEATURE_COLUMNS = (
    "log_records",
    "has_amount",
    "log_amount",
    "log_responses",
    "log_silences",
    "card_type",
    "country",
)
_NUM_FEATURES = 2**12
# Centering the amounts (around 150 euros) lets the fit converge in a few iterations.
_TYPICAL_LOG_AMOUNT = 5.0
_SCORE_BINS = 1000


def build_mail_features(
    mails: DataFrame, clients: DataFrame, financials: DataFrame, scored_from: datetime
) -> DataFrame:
    """Return one row per mail with point-in-time features of its client as of the send time.

    Mails and financial records are ordered on one timeline per client, so no future data leaks
    into a mail's features. Only the outcomes of mails sent before ``scored_from`` are included.
    """
    sent_mails = mails.select("mail_id", "id", "sent_at", "responded").distinct()
    is_scored = F.col("sent_at") >= timestamp_literal(scored_from)
    sent_mails = sent_mails.withColumns(
        {
            "is_scored": is_scored,
            "outcome": F.when(~is_scored & F.col("id").isNotNull(), F.col("responded")),
        }
    )
    records = financials.dropna(subset=["id", "added_at"]).select(
        "id",
        F.col("added_at").alias("sent_at"),
        F.lit(1).alias("record"),
        F.when(F.col("amount") > 0, F.log1p("amount") - _TYPICAL_LOG_AMOUNT).alias(
            "paid"
        ),
        null_if_empty(normalize_lookup_key("cc_t")).alias("card"),
    )
    running_aggs = {
        "records": running_sum(F.col("record")),
        "payments": running_sum(F.col("paid").isNotNull().cast("int")),
        "paid_sum": running_sum(F.col("paid")),
        "last_card": running_max(
            F.when(F.col("card").isNotNull(), F.struct("sent_at", "card"))
        ),
        "responses": running_sum(F.col("outcome").cast("int")),
        "silences": running_sum((~F.col("outcome")).cast("int")),
    }
    # Records have a null mail_id, so on timestamp ties they sort after the mail and are excluded.
    timeline = with_running_aggregates(
        sent_mails.unionByName(records, allowMissingColumns=True),
        ["id"],
        ["sent_at", F.asc_nulls_last("mail_id")],
        running_aggs,
        like=mails.select("id").union(financials.select("id")),
    )
    features = timeline.filter(F.col("mail_id").isNotNull()).select(
        "mail_id",
        "id",
        "responded",
        "is_scored",
        _log_count("records").alias("log_records"),
        F.col("paid_sum").isNotNull().cast("double").alias("has_amount"),
        F.coalesce(F.try_divide("paid_sum", "payments"), F.lit(0.0)).alias(
            "log_amount"
        ),
        _log_count("responses").alias("log_responses"),
        _log_count("silences").alias("log_silences"),
        F.col("last_card.card").alias("card_type"),
    )
    client_countries = get_country_per_id(
        clients.withColumn("country", null_if_empty(normalize_lookup_key("country")))
    )
    return lookup_join(features, client_countries, ["id"], "left", like=mails)


def train_model(features: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the earlier mails whose outcome is known."""
    examples = features.filter(
        ~F.col("is_scored") & F.col("responded").isNotNull()
    ).select(*_FEATURE_COLUMNS, F.col("responded").cast("double").alias("label"))
    # Laplace smoothing: one featureless example per class keeps the fit defined on any data.
    prior = features.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    # Without standardization, regularization shrinks rare card type and country weights the most.
    estimator = LogisticRegression(
        regParam=0.001, standardization=False, maxIter=25, tol=1e-4
    )
    return estimator.fit(
        _vectorize_features(examples.unionByName(prior, allowMissingColumns=True))
    )


def load_or_train_model(features: DataFrame, folder: str) -> LogisticRegressionModel:
    """Load the model from ``folder``, training and saving it on the first run."""
    checkpoint = ProgressCheckpoint(features.sparkSession, folder)
    state = checkpoint.load()
    if state is None:
        state = {"model": f"model-{uuid4().hex}"}
        train_model(features).save(f"{folder}/{state['model']}")
        checkpoint.save(state)
    # Always reload: a newly trained model references the session and can't be serialized to tasks.
    return LogisticRegressionModel.load(f"{folder}/{state['model']}")


def score(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Return the ``is_scored`` mails with their predicted response probability as ``score``."""
    predictions = model.transform(_vectorize_features(features.filter("is_scored")))
    return predictions.select(
        "mail_id", "id", "responded", vector_to_array("probability")[1].alias("score")
    )


def evaluate_scores(scores: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC, mean score and response rate from a histogram of the scores."""
    bins = (
        scores.dropna(subset="responded")
        .groupBy(F.floor(F.col("score") * _SCORE_BINS).alias("bin"))
        .agg(
            F.count_if("responded").alias("responses"),
            F.count_if(~F.col("responded")).alias("silences"),
            F.sum("score").alias("score"),
        )
    )
    positives = negatives = concordant_pairs = score_sum = 0
    for row in sorted(bins.collect()):
        concordant_pairs += row.responses * (negatives + row.silences / 2)
        positives = positives + row.responses
        negatives = negatives + row.silences
        score_sum += row.score
    mail_count = positives + negatives
    return {
        "mails": mail_count,
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "mean_score": score_sum / mail_count if mail_count else None,
        "response_rate": positives / mail_count if mail_count else None,
    }


def _log_count(name: str) -> Column:
    return F.log1p(F.coalesce(name, F.lit(0)))


def _vectorize_features(features: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=_NUM_FEATURES,
    )
    return hasher.transform(features)


def response_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score later mails by response probability, using a model trained on earlier ones."""
    mails = read_table(spark, data_dir, "campaign_mails")
    features = build_mail_features(mails, *read_datasets(spark, data_dir), SCORED_FROM)
    output = resolve_output_folder(spark, "response_scores", output)
    if ProgressCheckpoint(spark, output).load() is not None:
        features = features.filter("is_scored")
    features = materialize(features, "mail_features")
    model = load_or_train_model(features, output)
    scores = score(model, features)
    log.info("Response scores: %s", evaluate_scores(scores))
    return scores
