"""Jobs that train a model, persist its evaluation metrics and return its predictions."""

from dataclasses import asdict
from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyline.learning import (
    anomalies,
    entry_matching,
    forecast,
    missing_risk,
    segments,
)
from tallyline.operators.loose_entries import find_entries_without_payment_id
from tallyline.operators.matching import find_open_items
from tallyline.operators.report import LISTED_COLUMNS
from tallyline.plans.scratch import materialize
from tallyline.sources.store import Store, Table
from tallyline.sources.tables import Tables

RISKS = Table(
    "risks",
    "row_id bigint, risk double, channel string, processed boolean, label double",
)
RISK_LOSSES = Table(
    "risk_losses", "n_tested bigint, model_loss double, baseline_loss double"
)
FORECASTS = Table(
    "forecasts", "forecast_date date, channel string, expected_rows double"
)
FORECAST_ERRORS = Table(
    "forecast_errors", "n_rows bigint, model_error double, baseline_error double"
)
SEGMENTS = Table(
    "segments",
    "segment int, n_payers bigint, frequency double, size double, trouble double",
)
MATCHING_RESULTS = Table(
    "matching_results",
    """
    n_tested bigint, precision double, recall double, baseline_precision double,
    baseline_recall double
    """,
)


def predict_missing_payments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Train a missing-payment model on payments checked before the cutoff and score the rest."""
    tables = Tables(spark, data_dir)
    store = Store(spark, store_dir)
    with store.run() as run:
        examples_df = run.keep(
            missing_risk.build_examples(tables.staged, tables.accounts, cutoff)
        )
        train_df = examples_df.where("training")
        model_path = run.notes["risk_model"] = (
            f"{store.root}/models/missing_risk/{run.name}"
        )
        missing_risk.fit(train_df).save(model_path)
        scored_df = missing_risk.score(
            PipelineModel.load(model_path), examples_df.where("NOT training")
        )
        risks_df = run.append(RISKS, scored_df)
        run.append(RISK_LOSSES, missing_risk.log_losses(risks_df, train_df))
    return risks_df.select("row_id", "risk")


def forecast_daily_payments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_day: date = date(2024, 5, 1),
) -> DataFrame:
    """Forecast a month of daily payment counts per channel to help detect silent feed gaps."""
    with Store(spark, store_dir).run() as run:
        counts_df = run.keep(forecast.daily_counts(Tables(spark, data_dir).staged))
        forecast_df = run.append(
            FORECASTS, forecast.forecast_month(counts_df, first_day)
        )
        run.append(
            FORECAST_ERRORS, forecast.forecast_errors(forecast_df, counts_df, first_day)
        )
    return forecast_df.drop("batch_id")


def segment_payers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cluster payers by payment frequency, amount and missing-payment rate."""
    segmented_df = segments.segment_payers(Tables(spark, data_dir).staged)
    Store(spark, store_dir).publish(SEGMENTS, segments.describe_segments(segmented_df))
    return segmented_df.drop(*segments.FEATURE_COLUMNS)


def learn_entry_matching(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train a matcher on entries with a payment id, then link manual entries to open items."""
    tables = Tables(spark, data_dir)
    staged_df = tables.staged.select(*LISTED_COLUMNS)
    open_items_df = materialize(find_open_items(staged_df, *tables.ledgers))
    with Store(spark, store_dir).run() as run:
        matcher, metrics_df = entry_matching.train_matcher(
            tables.ledger, staged_df, open_items_df.count()
        )
        run.append(MATCHING_RESULTS, metrics_df)
        run.notes["matcher"] = asdict(matcher)
    return entry_matching.link_entries(
        matcher, find_entries_without_payment_id(tables.ledger), open_items_df
    )


def score_payment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pending payments for review by how far they deviate from the payer's history."""
    tables = Tables(spark, data_dir)
    return anomalies.score_anomalies(tables.staged, tables.accounts)
