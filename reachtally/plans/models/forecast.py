"""Forecast a week's daily activity counts as a baseline for the daily report.

Each day's forecast is its weekday's typical share of weekly volume times the previous week's
volume. Shares are medians over `history_weeks`. Outliers in the previous week, such as an outage or
a one-off bulk send, are imputed from that week's other days so they do not carry into the forecast.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachtally.functions.dates import WEEK, week_end, sunday_of, week_ending
from reachtally.operators.campaign_numbers import daily_counts
from reachtally.operators.tally import explode_literals
from reachtally.plans.defaults import DAILY_RUN_DATE
from reachtally.rules import DEFAULT_RULES, Rules
from reachtally.sources.tables import ACTIVITIES

HISTORY_WEEKS = 12

# A day is an outlier if it deviates by both this factor and this many Poisson standard deviations.
OUTLIER_FACTOR = 2
OUTLIER_DEVIATIONS = 4


def forecast_weeks(
    activities: DataFrame,
    run_dates: Sequence[date],
    rules: Rules = DEFAULT_RULES,
    history_weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Return daily `actual`, `forecast` and `week_before` counts for each reported activity type.

    Covers the weeks containing `run_dates`, each forecast from earlier weeks only. Daily counts
    are aggregated in a single scan; all later steps operate on one row per day and type.
    """
    start_date = sunday_of(min(run_dates)) - history_weeks * WEEK
    end_date = week_end(max(run_dates))
    counts = daily_counts(activities, start_date, end_date, rules)
    baselines = _with_weekday_baselines(counts, run_dates, history_weeks)

    share = F.col("share")
    previous_count = F.col("week_before")
    expected = F.col("expected")
    week_window = Window.partitionBy("type", "week_ending")
    normalised_share = F.coalesce(
        F.try_divide(share, F.sum(share).over(week_window)), F.lit(1 / 7)
    )
    implied_volume = F.median(F.try_divide(previous_count, share)).over(week_window)
    is_outlier = ~previous_count.between(
        expected / OUTLIER_FACTOR, expected * OUTLIER_FACTOR
    ) & (F.abs(previous_count - expected) > OUTLIER_DEVIATIONS * F.sqrt(expected + 1))
    adjusted_volume = F.sum(
        F.when(is_outlier, expected).otherwise(previous_count)
    ).over(week_window)
    return (
        baselines.withColumn("share", normalised_share)
        .withColumn("expected", share * implied_volume)
        .select(
            "activity_date",
            "type",
            "actual",
            (share * adjusted_volume).alias("forecast"),
            previous_count,
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Sum the absolute errors of the forecast and a seasonal naive baseline per week and type."""
    actual = F.col("actual")
    return forecasts.groupBy(
        week_ending("activity_date").alias("week_ending"), "type"
    ).agg(
        F.sum(actual).alias("actual"),
        F.sum(F.abs(F.col("forecast") - actual)).alias("forecast_error"),
        F.sum(F.abs(F.col("week_before") - actual)).alias("repeat_error"),
    )


def weekly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    history_weeks: int = HISTORY_WEEKS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast daily counts for the run date's week from the preceding weeks."""
    activities = ACTIVITIES.read(spark, data_dir)
    return forecast_weeks(activities, [run_date], rules, history_weeks).drop(
        "week_before"
    )


def volume_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DAILY_RUN_DATE,
    weeks: int = 12,
    history_weeks: int = HISTORY_WEEKS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backtest the forecast on the weeks before the run date's week to measure its accuracy."""
    backtest_dates = [run_date - offset * WEEK for offset in range(1, weeks + 1)]
    activities = ACTIVITIES.read(spark, data_dir)
    return compute_forecast_errors(
        forecast_weeks(activities, backtest_dates, rules, history_weeks)
    )


def _with_weekday_baselines(
    counts: DataFrame, run_dates: Sequence[date], history_weeks: int
) -> DataFrame:
    """Return each forecast day with its weekday's previous count and median historical `share`."""
    count = F.col("activities")
    lag = F.col("weeks_before")
    week = week_ending("activity_date")
    week_total = F.sum(count).over(Window.partitionBy("type", week))
    # Explode each day onto the same weekday of every later week whose lookback includes it.
    return (
        counts.withColumn("share", F.try_divide(count, week_total))
        .withColumn("weeks_before", explode_literals(range(history_weeks + 1)))
        .withColumn("activity_date", F.date_add("activity_date", 7 * lag))
        .filter(week.isin([week_end(day) for day in run_dates]))
        .groupBy("activity_date", "type", week.alias("week_ending"))
        .agg(
            F.max(F.when(lag == 0, count)).alias("actual"),
            F.max(F.when(lag == 1, count)).alias("week_before"),
            F.median(F.when(lag > 0, F.col("share"))).alias("share"),
        )
    )
