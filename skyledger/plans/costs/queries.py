"""Cost reports over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.costs import consumers, spend
from skyledger.plans.costs.spend import BillingPlan
from skyledger.sources.inputs import read_input

DEFAULT_PLAN = BillingPlan()


def read_usage(spark: SparkSession, data_dir: str, plan: BillingPlan) -> DataFrame:
    metering = read_input(spark, data_dir, "warehouse_metering")
    return spend.credit_usage(
        metering, read_input(spark, data_dir, "service_usage"), plan
    )


def usage_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine warehouse metering and background service usage into one credit ledger."""
    metering = read_input(spark, data_dir, "warehouse_metering")
    return spend.credit_ledger(metering, read_input(spark, data_dir, "service_usage"))


def monthly_compute_cost(
    spark: SparkSession, data_dir: str, plan: BillingPlan = DEFAULT_PLAN
) -> DataFrame:
    """Return monthly credits and cost across all warehouses and services."""
    return spend.compute_by_month(read_usage(spark, data_dir, plan), plan)


def daily_storage_spend(
    spark: SparkSession, data_dir: str, plan: BillingPlan = DEFAULT_PLAN
) -> DataFrame:
    """Convert each day's stored bytes to terabytes and spend, by storage class and in total."""
    return spend.storage_by_day(read_input(spark, data_dir, "storage_usage"), plan)


def monthly_storage_cost(
    spark: SparkSession, data_dir: str, plan: BillingPlan = DEFAULT_PLAN
) -> DataFrame:
    """Return the average stored terabytes and their cost per month."""
    return spend.storage_by_month(read_input(spark, data_dir, "storage_usage"), plan)


def budget_burndown(
    spark: SparkSession, data_dir: str, plan: BillingPlan = DEFAULT_PLAN
) -> DataFrame:
    """Track spend against the budget over the months that have both compute and storage usage."""
    compute_costs = monthly_compute_cost(spark, data_dir, plan)
    storage_costs = monthly_storage_cost(spark, data_dir, plan)
    return spend.burndown(spend.billed_months(compute_costs, storage_costs), plan)


def budget_burndown_all_months(
    spark: SparkSession, data_dir: str, plan: BillingPlan = DEFAULT_PLAN
) -> DataFrame:
    """Track spend against the budget, including compute-only and storage-only months."""
    compute_costs = monthly_compute_cost(spark, data_dir, plan)
    storage_costs = monthly_storage_cost(spark, data_dir, plan)
    return spend.burndown(spend.all_months(compute_costs, storage_costs), plan)


def cost_by_consumer(
    spark: SparkSession, data_dir: str, plan: BillingPlan = DEFAULT_PLAN
) -> DataFrame:
    """Break down monthly compute cost by warehouse and service, with share, rank and change."""
    costs = consumers.monthly_costs(read_usage(spark, data_dir, plan), plan)
    return consumers.compare_consumers(costs)


def compute_cost_forecast(
    spark: SparkSession,
    data_dir: str,
    plan: BillingPlan = DEFAULT_PLAN,
    history_months: int = 14,
    months_ahead: int = 3,
) -> DataFrame:
    """Forecast each warehouse's and service's monthly compute cost from its linear trend."""
    costs = consumers.monthly_costs(read_usage(spark, data_dir, plan), plan)
    return consumers.forecast(costs, plan, history_months, months_ahead)
