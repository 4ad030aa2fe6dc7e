"""Predict the probability that a staged payment will be reported missing, based on past runs."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.clock import day, epoch_micros, timestamp_ntz_lit
from tallyline.functions.columns import is_true
from tallyline.functions.payment import channel
from tallyline.functions.text import normalize_for_comparison
from tallyline.operators.matching import flag_known_accounts
from tallyline.plans.lookups import union_by_name
from tallyline.plans.scratch import materialize

_HASHED_FEATURES = 1 << 12
# Regularization strength, in rows: feature values rarer than this keep a near-zero coefficient.
_PRIOR_ROWS = 5.0
_MIN_RISK = 1e-4


def _feature_columns() -> dict[str, Column]:
    """Return the low-cardinality categorical features available when a payment is staged."""
    load_delay_hours = (
        epoch_micros("ingested_at") - epoch_micros("created_at")
    ) / 3.6e9
    return {
        "account": F.col("has_account"),
        "sales_channel": F.col("channel"),
        "account_by_channel": F.concat_ws(" ", "has_account", "channel"),
        "part_of_day": F.floor(F.hour("created_at") / 5),
        "weekend": F.weekday(day("created_at")) >= 5,
        "magnitude": F.floor(F.log10(F.greatest("amount", F.lit(1)))),
        "load_delay": F.floor(F.log(4.0, F.greatest(load_delay_hours, F.lit(1)))),
        "wording": F.regexp_replace(
            normalize_for_comparison("description"), "[0-9]+", ""
        ),
    }


def build_examples(
    staged: DataFrame, accounts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build features and `label`, marking processed rows created before `cutoff` as `training`."""
    is_training = F.col("processed") & is_true(
        F.col("created_at") < timestamp_ntz_lit(cutoff)
    )
    return flag_known_accounts(staged.select("*", channel()), accounts).select(
        "row_id",
        "processed",
        "channel",
        is_training.alias("training"),
        is_true("reported").cast("double").alias("label"),
        *(
            feature.cast("string").alias(name)
            for name, feature in _feature_columns().items()
        ),
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression after aggregating identical examples into weighted rows."""
    features = list(_feature_columns())
    weighted = materialize(
        training.groupBy("label", *features).agg(F.count("*").alias("weight"))
    )
    # Laplace smoothing: add one featureless row per label so that any history yields a model.
    prior = training.sparkSession.sql("VALUES (0d, 1L), (1d, 1L)").toDF(
        "label", "weight"
    )
    examples = union_by_name(weighted, prior)
    n_rows = examples.agg(F.sum("weight")).first()[0]
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_ROWS / n_rows,
        standardization=False,
        maxIter=30,
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `risk`, the predicted probability clipped to lie strictly between 0 and 1."""
    probability = vector_to_array("probability")[1]
    risk = F.least(F.greatest(probability, F.lit(_MIN_RISK)), F.lit(1 - _MIN_RISK))
    return model.transform(df).select(*df.columns, risk.alias("risk"))


def log_losses(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row comparing mean log loss on processed rows: model vs. channel base rates."""

    def log_loss(prob: Column) -> Column:
        return F.avg(-F.log(F.when(F.col("label") == 1, prob).otherwise(1 - prob)))

    base_rate = (F.sum("label") + 1) / (F.count("*") + 2)
    channel_rates = training.groupBy("channel").agg(base_rate.alias("share"))
    return (
        scored.where("processed")
        .join(F.broadcast(channel_rates), "channel", "left")
        .agg(
            F.count("*").alias("n_tested"),
            log_loss(F.col("risk")).alias("model_loss"),
            log_loss(F.coalesce("share", F.lit(0.5))).alias("baseline_loss"),
        )
    )
