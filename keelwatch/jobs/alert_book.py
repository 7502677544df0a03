"""Incrementally maintain alert state from incoming events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.jobs.loads import UpsertTable
from keelwatch.operators.alert_lifecycle import alert_states, find_orphan_events
from keelwatch.operators.staging import semi_join, stage
from keelwatch.session import run_concurrently
from keelwatch.sources.store import Store

_ALERT_KEY = ["alert_id"]


class AlertStore:
    """Storage for all received ``events`` and their derived state. Each batch writes only the affected alerts."""

    def __init__(self, store: Store):
        self.events = store.table("received_alert_events")
        self._states = UpsertTable(
            store.table("alert_states"), _ALERT_KEY, ["events_seen"]
        )
        self._strays = store.table("stray_alert_events")

    def apply(self, events: DataFrame) -> None:
        """Ingest a batch of events and recompute the affected alerts. Events may be duplicated or out of order."""
        self.events.insert_new(events.distinct(), ["event_id"])
        affected_events = stage(semi_join(self.events.read(), events, _ALERT_KEY))
        event_counts = affected_events.groupBy(*_ALERT_KEY).agg(
            F.count("*").alias("events_seen")
        )
        run_concurrently(
            events.sparkSession,
            [
                lambda: self._states.add(
                    alert_states(affected_events).join(event_counts, _ALERT_KEY)
                ),
                lambda: self._strays.insert_new(
                    find_orphan_events(affected_events), ["event_id"]
                ),
            ],
        )

    def states(self) -> DataFrame:
        """Return the current state of every raised alert."""
        return self._states.read().drop("events_seen")

    def strays(self) -> DataFrame:
        """Return orphan events: actions on alerts that have not been raised yet."""
        return self._strays.read().join(
            self._states.table.read(), _ALERT_KEY, "left_anti"
        )
