"""Anomaly scoring of pending payments against each payer's history.

Each feature gets a surprisal in nats, where 0 represents the payer's typical behaviour. The anomaly
score is their sum. Estimates are smoothed to limit the influence of short histories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import first_matching_name
from tallyline.functions.payment import CHANNELS, channel, holder_tax_id
from tallyline.functions.text import is_not_blank, key
from tallyline.operators.matching import flag_known_accounts
from tallyline.operators.report import LISTED_COLUMNS, filter_pending
from tallyline.plans.lookups import lookup, same
from tallyline.plans.ordering import number_rows
from tallyline.plans.scratch import materialize

_HOURS_PER_BUCKET = 6
_CATEGORICAL_FEATURES = {"hour": range(24 // _HOURS_PER_BUCKET), "channel": CHANNELS}

# Weight of the global amount prior, as a pseudo-count of payments per payer.
_PRIOR_ROWS = 3
# Degrees of freedom and variance floor for the Student's t model of log amounts.
_TAIL_WEIGHT, _LEAST_VARIANCE = 8, 0.01
# Score assigned to null, zero or negative amounts.
_INVALID_AMOUNT_SCORE = 10.0


def score_anomalies(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return pending rows with per-feature scores, `score`, `main_reason` and `review_rank`."""
    features = staged.select(
        *LISTED_COLUMNS,
        "processed",
        F.when(is_not_blank("tax_id"), key("tax_id")).alias("payer"),
        F.when(F.col("amount") > 0, F.log("amount")).alias("size"),
        F.floor(F.hour("created_at") / _HOURS_PER_BUCKET).alias("hour"),
        channel(),
        holder_tax_id().alias("holder"),
    )
    holder_counts, payer_stats = _aggregate_payer_history(
        features.where(F.col("processed") & F.isnotnull("payer"))
    )
    pending = lookup(filter_pending(features), holder_counts, **same("payer", "holder"))
    with_history = lookup(
        flag_known_accounts(pending, accounts), payer_stats, payer="payer"
    ).fillna(0, ["n_for_holder", *payer_stats.columns[1:]])
    score_exprs = {
        "amount": _amount_anomaly_score(payer_stats),
        **{
            feature: _categorical_anomaly_score(feature)
            for feature in _CATEGORICAL_FEATURES
        },
        "holder": _rarity_score(
            "holder", F.col("n_for_holder"), F.col("n_for_usual_holder")
        ),
    }
    # Round to four decimals so the ranking does not depend on floating-point summation order.
    feature_scores = with_history.select(
        *LISTED_COLUMNS,
        "has_account",
        "n_history",
        *(
            F.round(expr, 4).alias(f"{feature}_surprise")
            for feature, expr in score_exprs.items()
        ),
    )
    score_cols = {feature: F.col(f"{feature}_surprise") for feature in score_exprs}
    max_score = F.nullif(F.greatest(*score_cols.values()), F.lit(0.0))
    reason = first_matching_name(
        {feature: col == max_score for feature, col in score_cols.items()}
    )
    score = F.round(sum(score_cols.values()), 4)
    scored = feature_scores.withColumns({"score": score, "main_reason": reason})
    return number_rows(scored, [F.desc("score"), "row_id"], "review_rank")


def _aggregate_payer_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return payment counts per (payer, holder) pair and summary statistics per payer."""
    aggs = {
        "n_history": F.count("*"),
        "n_sized": F.count("size"),
        "sizes": F.sum("size"),
        "squares": F.sum(F.pow("size", 2)),
        **{
            f"n_{feature}_{value}": F.count_if(F.col(feature) == value)
            for feature, values in _CATEGORICAL_FEATURES.items()
            for value in values
        },
    }
    pair_stats = materialize(
        history.groupBy("payer", "holder").agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
    )
    payer_stats = pair_stats.groupBy("payer").agg(
        *(F.sum(name).alias(name) for name in aggs),
        F.max(F.when(F.isnotnull("holder"), F.col("n_history"))).alias(
            "n_for_usual_holder"
        ),
    )
    return (
        pair_stats.select("payer", "holder", F.col("n_history").alias("n_for_holder")),
        payer_stats,
    )


def _amount_anomaly_score(payer_stats: DataFrame) -> Column:
    n = F.col("n_sized")
    sum_logs = F.col("sizes")
    sum_squares = F.col("squares")
    global_mean, global_mean_square = payer_stats.agg(
        F.coalesce(F.try_divide(F.sum(sum_logs), F.sum(n)), F.lit(0.0)),
        F.coalesce(F.try_divide(F.sum(sum_squares), F.sum(n)), F.lit(1.0)),
    ).first()

    def smoothed_mean(payer_sum: Column, prior_mean: float) -> Column:
        return (payer_sum + _PRIOR_ROWS * prior_mean) / (n + _PRIOR_ROWS)

    mean = smoothed_mean(sum_logs, global_mean)
    variance = smoothed_mean(sum_squares, global_mean_square) - mean**2
    z_squared = (F.col("size") - mean) ** 2 / F.greatest(
        variance, F.lit(_LEAST_VARIANCE)
    )
    score = (_TAIL_WEIGHT + 1) / 2 * F.log1p(z_squared / _TAIL_WEIGHT)
    return F.coalesce(score, F.lit(_INVALID_AMOUNT_SCORE))


def _categorical_anomaly_score(feature: str) -> Column:
    counts = {
        value: F.col(f"n_{feature}_{value}") for value in _CATEGORICAL_FEATURES[feature]
    }
    value_count = F.coalesce(
        *(F.when(F.col(feature) == value, n) for value, n in counts.items())
    )
    return _rarity_score(feature, value_count, F.greatest(*counts.values()))


def _rarity_score(feature: str, value_count: Column, mode_count: Column) -> Column:
    """Return the smoothed log frequency ratio of the payer's most common value to the row's."""
    return F.when(
        F.isnotnull(feature), F.log((mode_count + 1) / (value_count + 1))
    ).otherwise(0.0)
