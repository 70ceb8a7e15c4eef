"""Cost calculations from usage. Compute is billed in credits and storage in terabyte-months."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_literal, month_of

MONEY = "decimal(38,9)"
BYTES_PER_TERABYTE = 1024**4

# Maps each storage class to its byte count column.
STORAGE_CLASSES = {
    "db": "storage_bytes",
    "failsafe": "failsafe_bytes",
    "stage": "stage_bytes",
}


@dataclass(frozen=True)
class BillingPlan:
    """Unit prices and the budget for cumulative spend since ``start``."""

    credit_price: Decimal = Decimal(3)
    terabyte_price: Decimal = Decimal(23)
    budget: Decimal = Decimal(400)
    start: date = date(2023, 1, 1)

    def compute_cost(self, credits: Column) -> Column:
        # An operand with precision 38 would make Spark reduce the scale of the product.
        return (credits.cast("decimal(30,9)") * F.lit(self.credit_price)).cast(MONEY)


def credit_ledger(metering: DataFrame, services: DataFrame) -> DataFrame:
    """Union warehouse metering rows with credits summed per service and time interval.

    Service rows use the service name as ``warehouse_name``.
    """
    intervals = services.groupBy(
        F.col("service").alias("warehouse_name"), "start_time", "end_time"
    )
    ledger = metering.unionByName(
        intervals.agg(F.sum("credits_used").alias("credits_used")),
        allowMissingColumns=True,
    )
    credit_columns = (name for name in ledger.columns if name.startswith("credits_"))
    return ledger.withColumns(
        {name: F.col(name).cast(MONEY) for name in credit_columns}
    )


def credit_usage(
    metering: DataFrame, services: DataFrame, plan: BillingPlan
) -> DataFrame:
    """Return ``consumer``, ``start_time`` and ``credits_used`` since the plan's start date.

    Supports both batch and streaming inputs.
    """

    def select_usage(df: DataFrame, consumer_column: str) -> DataFrame:
        consumer = F.coalesce(consumer_column, F.lit("UNKNOWN"))
        return df.select(consumer.alias("consumer"), "start_time", "credits_used")

    usage = select_usage(metering, "warehouse_name").unionByName(
        select_usage(services, "service")
    )
    return usage.filter(F.col("start_time") >= timestamp_literal(plan.start))


def compute_by_month(usage: DataFrame, plan: BillingPlan) -> DataFrame:
    """Return credits and cost per month, attributing usage entirely to the month it starts in."""
    total_credits = F.sum("credits_used")
    return usage.groupBy(month_of(F.col("start_time")).alias("month")).agg(
        total_credits.cast(MONEY).alias("total_credits"),
        plan.compute_cost(total_credits).alias("compute_costs"),
    )


def storage_by_day(storage: DataFrame, plan: BillingPlan) -> DataFrame:
    """Return daily terabytes and spend, per storage class and in total.

    As on an invoice, each class's size is rounded before summing.
    """
    terabytes = {
        name: (F.col(column).cast("decimal(19,0)") / BYTES_PER_TERABYTE).cast(
            "decimal(18,3)"
        )
        for name, column in STORAGE_CLASSES.items()
    }
    total_terabytes = sum(terabytes.values()).cast("decimal(18,3)")

    def to_spend(size: Column) -> Column:
        return (size * F.lit(plan.terabyte_price)).cast("decimal(18,2)")

    return storage.select(
        "usage_date",
        *(size.alias(f"{name}_storage_tb") for name, size in terabytes.items()),
        total_terabytes.alias("total_storage_tb"),
        *(
            to_spend(size).alias(f"{name}_storage_spend")
            for name, size in terabytes.items()
        ),
        to_spend(total_terabytes).alias("storage_spend"),
    )


def storage_by_month(storage: DataFrame, plan: BillingPlan) -> DataFrame:
    """Return stored terabytes averaged over each month's reported days, and their cost."""
    daily_storage = storage_by_day(
        storage.filter(F.col("usage_date") >= plan.start), plan
    )
    avg_tb = F.try_divide(
        F.sum("total_storage_tb").cast("double"), F.count("total_storage_tb")
    )
    return daily_storage.groupBy(month_of(F.col("usage_date")).alias("month")).agg(
        avg_tb.alias("avg_storage"),
        (avg_tb * float(plan.terabyte_price)).alias("avg_storage_cost"),
    )


def billed_months(compute_costs: DataFrame, storage_costs: DataFrame) -> DataFrame:
    """Inner join compute and storage costs on month, keeping only months that have both."""
    return compute_costs.join(storage_costs, "month").select(
        "month", "compute_costs", F.col("avg_storage_cost").alias("avg_storage_costs")
    )


def all_months(compute_costs: DataFrame, storage_costs: DataFrame) -> DataFrame:
    """Full outer join compute and storage costs on month, filling null costs with 0.

    ``coverage`` indicates which usage types each month has.
    """
    joined = compute_costs.withColumn("has_compute", F.lit(True)).join(
        storage_costs.withColumn("has_storage", F.lit(True)), "month", "full"
    )
    coverage = (
        F.when(F.col("has_storage").isNull(), "compute_only")
        .when(F.col("has_compute").isNull(), "storage_only")
        .otherwise("both")
    )
    return joined.select(
        "month",
        coverage.alias("coverage"),
        F.coalesce("compute_costs", F.lit(0).cast(MONEY)).alias("compute_costs"),
        F.coalesce("avg_storage_cost", F.lit(0.0)).alias("avg_storage_costs"),
    )


def burndown(costs: DataFrame, plan: BillingPlan) -> DataFrame:
    """Add the monthly total, running total and remaining budget, ordered by month."""
    # There is only one row per month, so an unpartitioned window is safe.
    window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        costs.withColumn(
            "total_monthly_cost", F.col("compute_costs") + F.col("avg_storage_costs")
        )
        .withColumn("running_total", F.sum("total_monthly_cost").over(window))
        .withColumn("amount_remaining", float(plan.budget) - F.col("running_total"))
        .orderBy("month")
    )
