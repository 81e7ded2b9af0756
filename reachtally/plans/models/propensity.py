"""Propensity model for the probability that a newly emailed lead replies within two weeks.

The model only uses information available at the first send. A logistic regression covers features
shared by many leads: send time, address pattern and campaign name tokens. The cardinality of
mailbox, domain and campaign grows with the data, so each is target encoded in a stored lookup
table that compares every value's smoothed reply rate with its predicted rate.
"""

import json
import logging
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.functions.dates import (
    WEEK,
    to_calendar_date,
    is_in_date_range,
    timestamp_ntz_literal,
)
from reachtally.functions.outreach import normalised_address, all_not_null
from reachtally.operators.first_sends import first_campaign_name
from reachtally.operators.follow_ups import get_first_replies
from reachtally.operators.joins import lookup_join
from reachtally.operators.tally import build_key_spine, union_by_name
from reachtally.sources.files import RevisionStore
from reachtally.sources.tables import ACTIVITIES
from reachtally.sources.workspace import cached, materialise, resolve_output_dir

log = logging.getLogger(__name__)

REPLY_WINDOW = 2 * WEEK
TARGET_ENCODED_COLUMNS = ("mailbox", "domain", "campaignname")

# Number of feature hashing buckets. Every feature maps to a bucket, so none is dropped.
NUM_HASH_FEATURES = 512

# L2 regularisation, expressed as the precision of a Gaussian prior. It matters less as data grows.
PRIOR_PRECISION = 10.0

# Smoothing pseudo-count: the number of extra leads assumed to reply at the predicted rate.
PRIOR_LEADS = 50


@dataclass(frozen=True)
class ReplyModel:
    """A fitted regression and a lookup table of log-odds effects per target-encoded column."""

    regression: GeneralizedLinearRegressionModel
    rates: dict[str, DataFrame]


def build_lead_outcomes(activities: DataFrame) -> DataFrame:
    """Return one row per emailed address with its first send time, campaign and `replied` label."""
    leads = get_first_replies(activities, campaignname=first_campaign_name())
    replied_in_window = F.col("replied_at") <= F.col("first_email_sent") + F.lit(
        REPLY_WINDOW
    )
    return leads.filter(all_not_null("first_email_sent")).select(
        "email",
        "first_email_sent",
        "campaignname",
        F.when(replied_in_window, 1.0).otherwise(0.0).alias("replied"),
    )


def fit_reply_model(leads: DataFrame) -> ReplyModel:
    """Fit the model on `build_lead_outcomes` rows whose two-week reply window has closed."""
    features = _hash_features(_extract_features(leads)).select(
        "replied", "features", *TARGET_ENCODED_COLUMNS
    )
    with cached(
        union_by_name(features, _build_pseudo_examples(leads.sparkSession))
    ) as training_data:
        regression = GeneralizedLinearRegression(
            family="binomial",
            labelCol="replied",
            linkPredictionCol="log_odds",
            regParam=PRIOR_PRECISION / training_data.count(),
        ).fit(training_data)
        predictions = materialise(
            regression.transform(training_data).select(
                "replied", "log_odds", *TARGET_ENCODED_COLUMNS
            )
        )
    rates = {}
    for key in TARGET_ENCODED_COLUMNS:
        rates[key] = materialise(_compute_smoothed_rates(predictions, key))
        predictions = _add_log_odds_effect(predictions, key, rates[key])
    return ReplyModel(regression, rates)


def score_leads(model: ReplyModel, leads: DataFrame) -> DataFrame:
    """Add a `score` from 0 to 1 to rows with `email`, `first_email_sent` and `campaignname`."""
    predictions = model.regression.transform(_hash_features(_extract_features(leads)))
    for key in TARGET_ENCODED_COLUMNS:
        predictions = _add_log_odds_effect(predictions, key, model.rates[key])
    return predictions.select(*leads.columns, _reply_probability().alias("score"))


def evaluate_scores(scored: DataFrame) -> dict:
    """Return the lead count, observed reply rate, mean score and ROC AUC."""
    metrics = scored.agg(
        F.count("*").alias("leads"),
        F.avg("replied").alias("reply_share"),
        F.avg("score").alias("mean_score"),
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="replied"
    )
    has_both_classes = metrics.leads and 0 < metrics.reply_share < 1
    return metrics.asDict() | {
        "roc_auc": evaluator.evaluate(scored) if has_both_classes else None
    }


def save_reply_model(
    spark: SparkSession, output_dir: str, model: ReplyModel, metrics: dict
) -> None:
    """Save a model and its metrics, making it the current version only after all writes succeed."""
    model_name = f"model-{uuid4().hex}"
    model.regression.save(f"{output_dir}/reply_model/{model_name}/regression")
    for key, rates in model.rates.items():
        rates.write.parquet(f"{output_dir}/reply_model/{model_name}/{key}")
    versions = RevisionStore(spark, f"{output_dir}/reply_model", "json")
    versions.add(
        versions.latest()[0] + 1, json.dumps({"model": model_name, "quality": metrics})
    )


def load_reply_model(spark: SparkSession, output_dir: str) -> tuple[ReplyModel, dict]:
    """Load the current model and its metrics, for scoring new leads with `score_leads`."""
    _, metadata_json = RevisionStore(
        spark, f"{output_dir}/reply_model", "json"
    ).latest()
    if metadata_json is None:
        raise FileNotFoundError(f"no reply model has been stored in {output_dir}")
    metadata = json.loads(metadata_json)
    model_dir = f"{output_dir}/reply_model/{metadata['model']}"
    regression = GeneralizedLinearRegressionModel.load(f"{model_dir}/regression")
    rates = {
        key: spark.read.parquet(f"{model_dir}/{key}") for key in TARGET_ENCODED_COLUMNS
    }
    return ReplyModel(regression, rates), metadata["quality"]


def reply_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = date(2024, 7, 15),
    last_date: date = date(2024, 8, 4),
    output_dir: str | None = None,
) -> DataFrame:
    """Predict reply probability for leads first emailed from `first_date` through `last_date`.

    The model is trained only on leads whose reply window closed before `first_date`. It is saved
    with its evaluation metrics on the scored leads, and those metrics are also logged.
    """
    leads = materialise(build_lead_outcomes(ACTIVITIES.read(spark, data_dir)))
    is_window_closed = F.col("first_email_sent") < timestamp_ntz_literal(
        first_date - REPLY_WINDOW
    )
    model = fit_reply_model(leads.filter(is_window_closed))
    scored = materialise(
        score_leads(
            model,
            leads.filter(is_in_date_range("first_email_sent", first_date, last_date)),
        )
    )
    metrics = evaluate_scores(scored)
    log.info("reply model on the leads of %s to %s: %s", first_date, last_date, metrics)
    save_reply_model(spark, resolve_output_dir(spark, output_dir), model, metrics)
    return scored.select("email", "first_email_sent", "score")


def _build_pseudo_examples(spark: SparkSession) -> DataFrame:
    """Build one example per class with near-zero features, so the fit is defined on any input.

    The two differ by an epsilon in every feature. Spark does not regularise zero-variance features,
    so an unused hash bucket would make the system singular and prevent convergence.
    """
    epsilon_features = F.array_repeat(F.col("replied") * 1e-6, NUM_HASH_FEATURES)
    return build_key_spine(spark, replied=[0.0, 1.0]).withColumn(
        "features", array_to_vector(epsilon_features)
    )


def _compute_smoothed_rates(predictions: DataFrame, key: str) -> DataFrame:
    """Compute the lead count, smoothed `reply_rate` and log-odds `effect` per value of `key`."""
    expected_rate = F.avg(_reply_probability())
    lead_count = F.count("*")
    rate = (F.sum("replied") + PRIOR_LEADS * expected_rate) / (lead_count + PRIOR_LEADS)
    effect = F.log(F.try_divide(rate * (1 - expected_rate), expected_rate * (1 - rate)))
    return (
        predictions.filter(all_not_null(key))
        .groupBy(key)
        .agg(
            lead_count.alias("leads"), rate.alias("reply_rate"), effect.alias("effect")
        )
    )


def _add_log_odds_effect(
    predictions: DataFrame, key: str, rates: DataFrame
) -> DataFrame:
    """Add the effect of each row's `key` value to its `log_odds`. Unseen values add zero."""
    joined = lookup_join(predictions, rates.select(key, "effect"), [key], "left")
    return joined.withColumn(
        "log_odds", F.col("log_odds") + F.zeroifnull("effect")
    ).drop("effect")


def _reply_probability() -> Column:
    return 1 / (1 + F.exp(-F.col("log_odds")))


def _hash_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(numFeatures=NUM_HASH_FEATURES, binary=True)
    return hashing_tf.setParams(inputCol="traits", outputCol="features").transform(df)


def _extract_features(leads: DataFrame) -> DataFrame:
    """Add the `mailbox` and `domain` columns and the `traits` array of feature tokens."""
    address = normalised_address()
    mailbox = F.substring_index(address, "@", 1)
    features = {
        "shape": F.regexp_replace(
            F.regexp_replace(mailbox, r"\p{L}+", "a"), r"\d+", "9"
        ),
        "hour": F.hour("first_email_sent"),
        "weekday": F.dayofweek(to_calendar_date("first_email_sent")),
    }
    feature_tokens = (
        F.concat(F.lit(f"{name}="), value.cast("string"))
        for name, value in features.items()
    )
    campaign_tokens = F.regexp_extract_all(
        F.lower("campaignname"), F.lit(r"\p{L}[\p{L}\d]*"), 0
    )
    return leads.withColumns(
        {
            "mailbox": mailbox,
            "domain": F.substring_index(address, "@", -1),
            "traits": F.concat(
                F.array_compact(F.array(*feature_tokens)),
                F.coalesce(campaign_tokens, F.array()),
            ),
        }
    )
