"""Malicious account scoring with a model trained on past terminations.

The features are behavioural only. To prevent label leakage into the holdout evaluation, they exclude the status,
termination reason and notes of every account, including linked accounts.
"""

import logging
import posixpath
import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, count_if, expr, lit, when

from crewledger.functions.numbers import or_zero
from crewledger.loads.ip_feeds import SIGNAL_COLUMNS
from crewledger.marts.fraud.signals import summarise_ratings
from crewledger.marts.lookups import IP_LIST_KINDS, filter_by_kind
from crewledger.operators.joins import skew_join
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.sources.scratch import materialize
from crewledger.vocabulary import is_malicious

log = logging.getLogger(__name__)

QUALITY_REPORT = "quality_report"
HOLDOUT_MODULUS = 5
REGULARISATION = 0.01
MAX_ITERATIONS = 25
# Floating-point sums depend on task completion order, so round scores to drop the nondeterministic digits.
SCORE_DIGITS = 6

FEATURES = (
    "log1p(events)",
    "log1p(addresses)",
    "log1p(most_company)",
    "failures / events",
    "suspicious_events / events",
    "shared_events / events",
    "log1p(rated_logins)",
    "mean_fraud_score",
    "max_fraud_score",
    "abroad_logins / rated_logins",
    *(f"{signal}_logins / rated_logins" for signal in SIGNAL_COLUMNS),
    "log1p(array_size(languages))",
)


@model("activity_log", "lookups")
def summarise_behaviour(activity_log: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count each user's events, failed logins, distinct IPs, and events from suspicious or shared IPs."""
    listed_ips = (
        filter_by_kind(lookups, *IP_LIST_KINDS)
        .groupBy(col("code").alias("ip_address"))
        .agg(bool_or(col("kind") == "suspicious_ip").alias("suspicious"))
    )
    ip_usage = materialize(
        activity_log.filter(col("user_id").isNotNull())
        .groupBy("user_id", "ip_address")
        .agg(
            count("*").alias("events"),
            count_if(col("login_result") == "FAILURE").alias("failures"),
        )
        .join(listed_ips, "ip_address", "left"),
        "address_uses",
    )
    other_user_counts = (
        ip_usage.filter(col("suspicious").isNull())
        .groupBy("ip_address")
        .agg((count("*") - 1).alias("company"))
    )
    return (
        skew_join(ip_usage, other_user_counts, "ip_address")
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("events"),
            F.sum("failures").alias("failures"),
            count("ip_address").alias("addresses"),
            F.max("company").alias("most_company"),
            F.sum(when(col("suspicious"), col("events"))).alias("suspicious_events"),
            F.sum(when(col("company") > 0, col("events"))).alias("shared_events"),
        )
    )


@model("contributors", summarise_behaviour, summarise_ratings)
def build_examples(
    contributors: DataFrame, behaviour: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Build one labelled feature array per contributor, filling missing values with 0."""
    return (
        contributors.join(behaviour, "user_id", "left")
        .join(ratings, "user_id", "left")
        .select(
            "user_id",
            is_malicious().alias("is_malicious"),
            (col("user_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
            array(
                *(or_zero(expr(feature)).cast("double") for feature in FEATURES)
            ).alias("features"),
        )
    )


def _to_training_format(examples: DataFrame) -> DataFrame:
    label = col("is_malicious").cast("double")
    return examples.withColumns(
        {"features": array_to_vector("features"), "label": label}
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the training split and save it to ``model_path``."""
    training_set = _to_training_format(examples.filter("NOT held_out"))
    LogisticRegression(regParam=REGULARISATION, maxIter=MAX_ITERATIONS).fit(
        training_set
    ).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict each account's probability of being malicious using a saved model."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        _to_training_format(examples)
    )
    probability = F.round(vector_to_array("probability")[1], SCORE_DIGITS)
    return predictions.select(
        "user_id", "is_malicious", "held_out", probability.alias("score")
    )


def evaluate_holdout(scores: DataFrame) -> DataFrame:
    """Return the class counts and ROC AUC of the holdout set. The AUC is null unless both classes are present."""
    holdout_set = scores.filter("held_out").withColumn(
        "label", col("is_malicious").cast("double")
    )
    malicious_count, other_count = holdout_set.agg(
        count_if("is_malicious"), count_if(~col("is_malicious"))
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(holdout_set)
        if malicious_count and other_count
        else None
    )
    log.info(
        "Held-out area under the ROC curve: %s (%s malicious accounts, %s others)",
        auc,
        malicious_count,
        other_count,
    )
    return scores.sparkSession.range(1).select(
        lit(malicious_count).cast("bigint").alias("malicious_accounts"),
        lit(other_count).cast("bigint").alias("other_accounts"),
        lit(auc).cast("double").alias("area_under_roc"),
    )


def malicious_account_score(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then write and return every contributor's score.

    The companion ``quality_report`` table records each saved model's path and holdout metrics. If the training split
    lacks either class, no model is trained and every account is scored with the smoothed malicious base rate.
    """
    run = Run(spark, source_dir, output_dir)
    table = run.table("malicious_account_score")
    examples = materialize(run.compute(build_examples), "examples")
    malicious_count, training_count = (
        examples.filter("NOT held_out")
        .agg(count_if("is_malicious"), count("*"))
        .first()
    )
    model_path = (
        posixpath.join(table.path, "models", uuid.uuid4().hex)
        if 0 < malicious_count < training_count
        else None
    )
    if model_path:
        train(examples, model_path)
        table.replace(score(examples, model_path))
    else:
        table.replace(
            examples.drop("features").withColumn(
                "score", lit((malicious_count + 1) / (training_count + 2))
            )
        )
    metrics = evaluate_holdout(table.read()).withColumn(
        "model_path", lit(model_path).cast("string")
    )
    table.companion(QUALITY_REPORT).append(metrics)
    return table.read()
