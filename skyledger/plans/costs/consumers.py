"""Compute costs per consumer (a warehouse or background service)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import day_of, month_of
from skyledger.operators.order_statistics import with_rank
from skyledger.operators.sequences import running_total
from skyledger.plans.costs.spend import MONEY, BillingPlan
from skyledger.session import materialize


def monthly_costs(usage: DataFrame, plan: BillingPlan) -> DataFrame:
    """Return the exact ``cost`` per month and consumer."""
    return (
        usage.filter(F.col("credits_used").isNotNull())
        .groupBy(month_of(F.col("start_time")).alias("month"), "consumer")
        .agg(plan.compute_cost(F.sum("credits_used")).alias("cost"))
    )


def compare_consumers(costs: DataFrame) -> DataFrame:
    """Add monthly share, monthly rank and month-over-month change to ``monthly_costs`` output.

    There are few months but an unbounded number of consumers, so no window is partitioned by
    month alone.
    """
    costs = materialize(costs)
    # Reserve a digit for the carry; otherwise Spark would reduce the scale of the difference.
    cost = F.col("cost").cast("decimal(37,9)")
    monthly_totals = costs.groupBy("month").agg(F.sum(cost).alias("month_cost"))
    window = Window.partitionBy("consumer").orderBy("month")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    ranked = with_rank(costs, "month", "cost", "cost_rank")
    # Safe to broadcast: the totals have one row per calendar month.
    return ranked.join(F.broadcast(monthly_totals), "month").select(
        *costs.columns,
        F.try_divide(cost.cast("double"), "month_cost").alias("cost_share"),
        "cost_rank",
        F.when(is_consecutive, cost - F.lag(cost).over(window))
        .cast(MONEY)
        .alias("cost_change"),
    )


def forecast(
    costs: DataFrame, plan: BillingPlan, history_months: int, months_ahead: int
) -> DataFrame:
    """Forecast cost per consumer from a least-squares fit to the plan's first ``history_months``.

    Idle months cost 0 and add nothing to the regression sums, so they need no zero-filled rows.
    """
    if history_months < 2 or months_ahead < 1:
        raise ValueError(
            "a forecast needs at least two months of history and one month ahead"
        )
    mean_index = (history_months - 1) / 2
    sum_of_squares = sum((index - mean_index) ** 2 for index in range(history_months))
    first_month = F.lit(plan.start.replace(day=1))
    month_index = F.col("number")
    cost = F.col("cost").cast("double")
    trends = (
        costs.withColumn("number", F.months_between("month", first_month))
        .filter(month_index < history_months)
        .groupBy("consumer")
        .agg(
            (F.sum((month_index - mean_index) * cost) / sum_of_squares).alias(
                "monthly_trend"
            ),
            (F.sum(cost) / history_months).alias("mean_cost"),
        )
    )
    future_indices = F.lit(list(range(history_months, history_months + months_ahead)))
    predicted_cost = F.col("mean_cost") + F.col("monthly_trend") * (
        month_index - mean_index
    )
    return trends.withColumn("number", F.explode(future_indices)).select(
        "consumer",
        F.add_months(first_month, month_index).alias("month"),
        "monthly_trend",
        F.greatest(predicted_cost, F.lit(0.0)).alias("forecast_cost"),
    )


def credits_per_instant(usage: DataFrame) -> DataFrame:
    """Sum credits per consumer and start time."""
    return (
        usage.filter(F.col("credits_used").isNotNull())
        .groupBy("consumer", "start_time")
        .agg(F.sum("credits_used").cast("decimal(30,9)").alias("credits_used"))
    )


def budget_crossings(
    usage: DataFrame, plan: BillingPlan, percents: Sequence[int]
) -> DataFrame:
    """Find when cumulative spend first reached each percentage of a per-consumer budget."""
    credit_totals = credits_per_instant(usage).withColumn(
        "day", day_of(F.col("start_time"))
    )
    cumulative = running_total(
        credit_totals, ["consumer"], "day", "start_time", "credits_used"
    )
    threshold = F.lit(plan.budget / 100) * F.col("budget_percent")
    return (
        cumulative.withColumn("spend", plan.compute_cost(F.col("running_total")))
        .withColumn(
            "budget_percent", F.explode(F.lit(list(percents)).cast("array<long>"))
        )
        .filter(F.col("spend") >= threshold)
        .groupBy("consumer", "budget_percent")
        .agg(
            F.min("start_time").alias("reached_at"),
            F.min_by("spend", "start_time").alias("spend"),
        )
    )
