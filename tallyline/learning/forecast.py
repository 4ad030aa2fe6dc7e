"""Forecast the number of payments per day and channel.

Fees fall due early in the month and few are paid at weekends. The forecast is therefore each
channel's recent level times day-of-week and day-of-month seasonal factors. The factors are
estimated across all channels, with each month normalized by its own mean so that the trend does
not bias them. Everything after `daily_counts` works on one row per day and channel.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.clock import day
from tallyline.functions.columns import total
from tallyline.functions.payment import channel

BASELINE_DAYS = 28

_MAX_NORMAL_GAP_DAYS = 21
_USUAL_PAUSE_DAYS = 7
# Pseudo-count added to observed and expected totals to shrink each seasonal factor toward 1.
_PRIOR_ROWS = 20


def daily_counts(staged: DataFrame) -> DataFrame:
    """Return `(created_on, channel, n_rows)` for each day and channel that has rows."""
    dated = staged.where(F.isnotnull("created_at"))
    return dated.groupBy(day("created_at").alias("created_on"), channel()).agg(
        F.count("*").alias("n_rows")
    )


def forecast_month(counts: DataFrame, first_day: date) -> DataFrame:
    """Forecast the month's `expected_rows` per channel and day from counts before `first_day`."""
    start, n_rows = F.lit(first_day), F.col("n_rows")
    is_past = F.col("created_on") < start
    day_weight = F.col("telling")
    by_month = Window.partitionBy("channel", F.trunc("created_on", "month"))

    def seasonal_factor(period: Column, expected: Column) -> Column:
        by_period = Window.partitionBy(period)
        actual, fitted = (
            F.sum(F.when(is_past, day_weight * n).otherwise(0))
            for n in (n_rows, expected)
        )
        return (actual.over(by_period) + _PRIOR_ROWS) / (
            fitted.over(by_period) + _PRIOR_ROWS
        )

    def monthly_mean(value: Column) -> Column:
        return F.sum(day_weight * value).over(by_month) / F.sum(day_weight).over(
            by_month
        )

    mean = F.col("month_mean")
    weekly = F.col("weekly")
    decay = F.when(
        is_past, F.pow(0.5, F.datediff(start, "created_on") / _MAX_NORMAL_GAP_DAYS)
    )
    by_channel = Window.partitionBy("channel")
    season = F.col("season")
    level = F.try_divide(
        F.sum(decay * n_rows).over(by_channel), F.sum(decay * season).over(by_channel)
    )
    return (
        _build_daily_grid(counts.where(is_past), start)
        .withColumn("month_mean", monthly_mean(n_rows))
        .withColumn("weekly", seasonal_factor(F.weekday("created_on"), mean))
        # Adjust for the weekday mix so that a fifth weekend does not lower the monthly mean.
        .withColumn("month_mean", mean / monthly_mean(weekly))
        .withColumn("weekly", seasonal_factor(F.weekday("created_on"), mean))
        .withColumn(
            "season",
            weekly * seasonal_factor(F.dayofmonth("created_on"), mean * weekly),
        )
        .withColumn("expected_rows", F.coalesce(level, F.lit(0.0)) * season)
        .where(~is_past)
        .select(F.col("created_on").alias("forecast_date"), "channel", "expected_rows")
    )


def forecast_errors(
    forecast: DataFrame, counts: DataFrame, first_day: date
) -> DataFrame:
    """Return one row with the total absolute error of the forecast and a trailing-mean baseline."""
    recent = F.datediff(F.lit(first_day), "created_on").between(1, BASELINE_DAYS)
    means = counts.groupBy("channel").agg(
        (total("n_rows", recent) / BASELINE_DAYS).alias("mean")
    )
    actual = F.coalesce("n_rows", F.lit(0))
    return (
        forecast.withColumnRenamed("forecast_date", "created_on")
        .join(counts, ["created_on", "channel"], "left")
        .join(means, "channel")
        .agg(
            total(actual).alias("n_rows"),
            total(F.abs(F.col("expected_rows") - actual)).alias("model_error"),
            total(F.abs(F.col("mean") - actual)).alias("baseline_error"),
        )
    )


def _build_daily_grid(history: DataFrame, start: Column) -> DataFrame:
    """Build a zero-filled day-by-channel grid from the first payment to the forecast month's end.

    The `telling` column down-weights days in long gaps when estimating the seasonal factors, since
    an outage carries no information about weekdays or due dates. It does not apply to the level.
    """
    channels = history.agg(F.collect_set("channel")).scalar()
    this_day = F.col("created_on")
    next_day = F.coalesce(
        F.lead(this_day).over(Window.orderBy(this_day)), F.last_day(start) + 1
    )
    is_gap = (F.col("step") > 0) & (this_day < start)
    day_weight = F.least(
        F.when(is_gap, _USUAL_PAUSE_DAYS / F.col("n_days")), F.lit(1.0)
    )
    return (
        history.select(F.explode(F.array(this_day, start)).alias("created_on"))
        .distinct()
        .withColumns({"n_days": F.datediff(next_day, this_day), "channels": channels})
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("n_days") - 1)))
        .withColumn("channel", F.explode("channels"))
        .withColumn("telling", day_weight)
        .select(F.date_add(this_day, "step").alias("created_on"), "channel", "telling")
        .join(history, ["created_on", "channel"], "left")
        .fillna(0, ["n_rows"])
    )
