"""Streaming jobs over a directory of growing input tables. Each stores its result at ``path``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.alerts.checks import Alert
from skyledger.plans.alerts.messages import Destination, standard_destinations
from skyledger.plans.alerts.queries import DEFAULT_ALERT
from skyledger.plans.costs.queries import DEFAULT_PLAN
from skyledger.plans.costs.spend import BillingPlan
from skyledger.plans.feeds.conform import union_feeds, observations, sightings
from skyledger.plans.feeds.layout import FEEDS, FLAT, Feed
from skyledger.plans.registry.queries import read_master
from skyledger.sources.inputs import SINGLE_BATCH_BYTES, stream_input
from skyledger.streaming import alerts, traffic
from skyledger.streaming.job import StreamJob
from skyledger.streaming.monitor import AlertMonitor


def read_feed_streams(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed], step=observations
) -> DataFrame:
    lines_by_feed = {
        feed: stream_input(spark, data_dir, f"{feed.name}_feed_lines") for feed in feeds
    }
    return union_feeds(step, lines_by_feed)


def stream_distinct_positions(
    spark: SparkSession, data_dir: str, path: str
) -> StreamJob:
    """Store deduplicated observations from the flat feed, even if a file is redelivered."""
    return traffic.distinct_positions(read_feed_streams(spark, data_dir, [FLAT]), path)


def stream_aircraft_state(spark: SparkSession, data_dir: str, path: str) -> StreamJob:
    """Maintain each aircraft's last known position from both feeds."""
    return traffic.aircraft_state(read_feed_streams(spark, data_dir, FEEDS), path)


def stream_hourly_traffic(spark: SparkSession, data_dir: str, path: str) -> StreamJob:
    """Maintain an hourly traffic summary per receiver, updating past hours when files arrive late."""
    return traffic.hourly_traffic(read_feed_streams(spark, data_dir, FEEDS), path)


def stream_owner_activity(
    spark: SparkSession, data_dir: str, path: str, registry_dir: str | None = None
) -> StreamJob:
    """Join the flat feed to the registry and maintain each owner's daily activity."""
    sightings_df = read_feed_streams(spark, data_dir, [FLAT], sightings)
    return traffic.owner_activity(
        sightings_df, read_master(spark, registry_dir or data_dir), path
    )


def stream_emergency_episodes(
    spark: SparkSession,
    data_dir: str,
    path: str,
    ending_gap: timedelta = timedelta(minutes=10),
) -> StreamJob:
    """Monitor both feeds for emergency squawk codes and maintain one record per episode."""
    return traffic.emergency_episodes(
        read_feed_streams(spark, data_dir, FEEDS), path, ending_gap
    )


def threshold_alert(
    spark: SparkSession, data_dir: str, path: str, alert: Alert = DEFAULT_ALERT
) -> StreamJob:
    """Record each scheduled check in which a monitored value exceeds the threshold."""
    return alerts.threshold_checks(
        stream_input(spark, data_dir, "monitored_values"), alert, path
    )


def notification_outbox(
    spark: SparkSession,
    data_dir: str,
    path: str,
    alert: Alert = DEFAULT_ALERT,
    destinations: Sequence[Destination] = (),
) -> StreamJob:
    """Write one message per fired check and destination to an outbox table."""
    readings_df = stream_input(spark, data_dir, "monitored_values")
    return alerts.outbox(
        readings_df, alert, destinations or standard_destinations(alert), path
    )


def alert_monitor_run(
    spark: SparkSession,
    data_dir: str,
    path: str,
    alert: Alert = DEFAULT_ALERT,
    armed_at: datetime | None = None,
    until: datetime | None = None,
    delivered_within: timedelta = timedelta(minutes=1),
) -> StreamJob:
    """Run a check every minute, record it whether or not it fired, and write to the outbox."""
    monitor = AlertMonitor(
        spark, path, alert, standard_destinations(alert), armed_at, until
    )
    # Read any backlog in one batch, or the heartbeat would finalize checks before their data is read.
    readings_df = stream_input(
        spark, data_dir, "monitored_values", bytes_per_batch=SINGLE_BATCH_BYTES
    )
    return monitor.job(readings_df, delivered_within)


def stream_budget_alerts(
    spark: SparkSession,
    data_dir: str,
    path: str,
    plan: BillingPlan = DEFAULT_PLAN,
    percents: Sequence[int] = (10, 50, 100),
) -> StreamJob:
    """Record when each warehouse or service reached the given percentages of its budget."""
    metering_df = stream_input(spark, data_dir, "warehouse_metering")
    services_df = stream_input(spark, data_dir, "service_usage")
    return alerts.budget_alerts(metering_df, services_df, plan, percents, path)
