"""Notification messages for fired checks. Delivery is handled by a separate relay."""

from __future__ import annotations

import html
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.alerts.checks import Alert


@dataclass(frozen=True)
class Destination:
    """A notification destination with its content type and message body."""

    name: str
    content_type: str
    body: str

    def message(self) -> str:
        """Serialize the body in a JSON envelope keyed by content type."""
        return _compact_json({self.content_type: self.body})


def standard_destinations(alert: Alert) -> list[Destination]:
    """Return the default destinations: text for operators, HTML for email, JSON for a webhook."""
    text = f"Monitored values over {alert.threshold}"
    return [
        Destination("ops_topic", "text/plain", text),
        Destination("mail_topic", "text/html", f"<p>{html.escape(text)}</p>"),
        Destination(
            "hook_topic", "application/json", _compact_json([{"alertname": alert.name}])
        ),
    ]


def outgoing_messages(
    breaches: DataFrame, alert: Alert, destinations: Sequence[Destination]
) -> DataFrame:
    """Build one message per fired check and destination, regardless of the breach count."""
    message_structs = (
        F.struct(
            F.lit(destination.name).alias("destination"),
            F.lit(destination.content_type).alias("content_type"),
            F.lit(destination.message()).alias("message"),
        )
        for destination in destinations
    )
    checks = breaches.select(
        F.lit(alert.name).alias("alert_name"), "scheduled_time"
    ).distinct()
    return checks.select("*", F.inline(F.array(*message_structs)))


def _compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
