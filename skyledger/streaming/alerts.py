"""Alerts on streams of readings and usage records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.merge import (
    insert_new,
    read_matching,
    read_since,
    replace_groups,
    upsert,
)
from skyledger.plans.alerts.checks import Alert, breaches_by_check, fired_checks
from skyledger.plans.alerts.messages import Destination, outgoing_messages
from skyledger.plans.costs.consumers import budget_crossings, credits_per_instant
from skyledger.plans.costs.spend import BillingPlan, credit_usage
from skyledger.session import materialize
from skyledger.sources.changes import ChangeFeed
from skyledger.sources.table import Progress, Table
from skyledger.streaming.job import StreamJob


def threshold_checks(readings_df: DataFrame, alert: Alert, path: str) -> StreamJob:
    """Upsert one row per fired check. A late-arriving breach counts toward its original check."""
    table = Table(readings_df.sparkSession, path, cluster_by="scheduled_time")

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        upsert(table, batch_df, ["scheduled_time"], fired_checks, progress)

    return StreamJob(
        breaches_by_check(readings_df, alert), process_batch, table.read, path
    )


def outbox(
    readings_df: DataFrame, alert: Alert, destinations: Sequence[Destination], path: str
) -> StreamJob:
    """Append exactly one message per fired check and destination.

    The table is append-only, so a relay can consume it with a ``ChangeFeed`` and send the messages.
    """
    table = Table(readings_df.sparkSession, path, cluster_by="scheduled_time")

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        insert_new(table, outgoing_messages(batch_df, alert, destinations), progress)

    return StreamJob(
        breaches_by_check(readings_df, alert), process_batch, table.read, path
    )


def budget_alerts(
    metering_df: DataFrame,
    services_df: DataFrame,
    plan: BillingPlan,
    percents: Sequence[int],
    path: str,
) -> StreamJob:
    """Record when each consumer reached each budget threshold. Late usage can revise that time.

    Each consumer's total is stored with its thresholds. A batch therefore reprocesses only the usage
    since its own earliest record: earlier usage is the total minus the reprocessed amount.
    """
    usage_table = Table(
        metering_df.sparkSession, f"{path}/instants", cluster_by="start_time"
    )
    thresholds_table = Table(
        metering_df.sparkSession, f"{path}/levels", cluster_by="consumer"
    )
    join_keys = ["consumer", "budget_percent"]
    credits_sum = F.sum("credits_used").cast("decimal(30,9)")

    def recompute_crossings(new_usage_df: DataFrame, progress: Progress) -> None:
        since = F.min("start_time").alias("since")
        increments_df = materialize(
            new_usage_df.groupBy("consumer").agg(since, credits_sum.alias("new"))
        )
        totals_df = increments_df.withColumn("total", F.col("new"))
        unaffected_df = None
        if thresholds_table.version:
            existing_df = materialize(
                read_matching(thresholds_table, increments_df.select("consumer"))
            )
            prior_totals_df = existing_df.groupBy("consumer").agg(
                F.max("total").alias("before")
            )
            total = (F.col("new") + F.coalesce("before", F.lit(0))).cast(
                "decimal(30,9)"
            )
            totals_df = materialize(
                increments_df.join(prior_totals_df, "consumer", "left").withColumn(
                    "total", total
                )
            )
            unaffected_df = existing_df.join(increments_df, "consumer").filter(
                "reached_at < since"
            )

        recent_df = read_since(usage_table, increments_df.select("since")).join(
            totals_df, "consumer"
        )
        recent_df = materialize(recent_df.filter("start_time >= since"))
        opening_balance_df = recent_df.groupBy("consumer", "since").agg(
            F.max("total") - credits_sum
        )
        usage_df = recent_df.select("consumer", "start_time", "credits_used").union(
            opening_balance_df
        )
        crossings_df = budget_crossings(usage_df, plan, percents)
        if unaffected_df is not None:
            unaffected_df = unaffected_df.select(*crossings_df.columns)
            crossings_df = crossings_df.join(
                unaffected_df, join_keys, "left_anti"
            ).union(unaffected_df)

        budget_percent = F.explode(F.lit(list(percents)).cast("array<long>")).alias(
            "budget_percent"
        )
        updated_df = totals_df.select("consumer", budget_percent, "total").join(
            crossings_df, join_keys, "left"
        )
        if thresholds_table.version:
            replace_groups(
                thresholds_table, increments_df.select("consumer"), updated_df, progress
            )
        else:
            thresholds_table.append(updated_df, progress)

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        usage_table.append(credits_per_instant(batch_df), progress)
        ChangeFeed("instants", usage_table, thresholds_table).consume(
            recompute_crossings
        )

    def read_crossings() -> DataFrame:
        return thresholds_table.read().filter("reached_at IS NOT NULL").drop("total")

    return StreamJob(
        credit_usage(metering_df, services_df, plan),
        process_batch,
        read_crossings,
        path,
    )
