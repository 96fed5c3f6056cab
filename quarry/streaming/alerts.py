"""Alerts for what does not happen: runs that never start or never end, datasets that are no longer written.

Spark keeps a few times for each run or dataset, and a timer for the next moment at which an alert can fall due. So an
alert comes even if nothing more is ever heard. A late event can move or take back an alert; every change is a row.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from quarry.functions.keys import json_key
from quarry.session import ship_package
from quarry.streaming.jobs import _write_batch

#: From the latest times of a key (seconds, None if unknown) to its alerts: when each falls due, and when it ended.
Rules = Callable[[dict[str, float | None]], dict[str, tuple[float, float | None]]]

START_WITHIN, END_WITHIN = 180, 3600


def run_alerts(at: dict[str, float | None]) -> dict[str, tuple[float, float | None]]:
    """START: launched, but neither started nor ended in time. RUNTIME: started, but not ended in time."""
    out, launch, start, end = {}, at["launch"], at["start"], at["end"]
    if launch is not None:
        heard = min((t for t in (start, end) if t is not None), default=None)
        if heard is None or heard > launch + START_WITHIN:
            out["START"] = launch + START_WITHIN, heard
    if start is not None and (end is None or end > start + END_WITHIN):
        out["RUNTIME"] = start + END_WITHIN, end
    return out


def late_alerts(at: dict[str, float | None]) -> dict[str, tuple[float, float | None]]:
    """LATE: the latest write is older than the lag allows. The next write takes the alert back."""
    return {} if at["written"] is None or at["lag"] is None else {"LATE": (at["written"] + at["lag"], None)}


def moments(seconds: Sequence[float | None]) -> np.ndarray:
    return np.array([None if s is None else round(s * 1e6) for s in seconds], dtype="datetime64[us]")


def alert_changes(rows: DataFrame, key: str, times: Sequence[str], rules: Rules, until: datetime | None = None) -> DataFrame:
    """Changes of alerts: ``key``, ``alert``, ``alerted_at``, ``resolved_at``, and ``withdrawn`` if it no longer holds.

    ``rows`` is a stream with ``key`` and the columns ``times`` (seconds, or any number of which the greatest counts).
    Alerts that fall due after ``until`` are not given. The order and batches in which rows arrive do not matter for
    what holds in the end.
    """
    last = float("inf") if until is None else until.replace(tzinfo=timezone.utc).timestamp()
    ship_package(rows.sparkSession)

    def update(group, frames, state):
        at, told = (list(state.get[:-1]), json.loads(state.get[-1])) if state.exists else ([None] * len(times), {})
        if not state.hasTimedOut:
            for frame in frames:
                newest = [np.fmax.reduce(frame[t].to_numpy(dtype=float)) for t in times]
                at = [old if np.isnan(new) else float(new) if old is None else max(old, float(new)) for old, new in zip(at, newest)]
        now = state.getCurrentProcessingTimeMs() / 1000
        due = {name: when for name, when in rules(dict(zip(times, at))).items() if when[0] <= last}
        holds = {name: list(when) for name, when in due.items() if when[0] <= now}
        changes = [(name, *when, False) for name, when in holds.items() if told.get(name) != when]
        changes += [(name, *when, True) for name, when in told.items() if name not in holds]
        state.update((*at, json.dumps(holds)))
        waits = [when[0] - now for name, when in due.items() if name not in holds]
        if waits:
            state.setTimeoutDuration(max(int(min(waits) * 1000) + 1, 1))
        if not changes:
            return
        names, alerted, resolved, withdrawn = zip(*changes)
        yield pd.DataFrame({key: [group[0]] * len(names), "alert": names, "alerted_at": moments(alerted), "resolved_at": moments(resolved),
                            "withdrawn": withdrawn})

    out = f"{key} string, alert string, alerted_at timestamp_ntz, resolved_at timestamp_ntz, withdrawn boolean"
    state = ", ".join(f"`{t}` double" for t in times) + ", told string"
    return rows.where(F.col(key).isNotNull()).select(key, *times).groupBy(key).applyInPandasWithState(
        update, out, state, "append", GroupStateTimeout.ProcessingTimeTimeout)


def seconds(timestamp: str) -> F.Column:
    return F.unix_micros(F.col(timestamp).cast("timestamp")) / 1e6


def run_times(events: DataFrame) -> DataFrame:
    """Launch, start and end of runs from the few events that tell them."""
    kinds = {"launch": ["RUN_STARTING"], "start": ["RUN_START"], "end": ["RUN_SUCCESS", "RUN_FAILURE", "RUN_CANCELED"]}
    return events.where(F.col("event_type").isin([k for ks in kinds.values() for k in ks])).select(
        "run_id", *[F.when(F.col("event_type").isin(ks), seconds("timestamp")).alias(name) for name, ks in kinds.items()])


def write_times(events: DataFrame, policies: DataFrame) -> DataFrame:
    """Writes of the datasets that have a freshness policy, with its lag in seconds."""
    lags = policies.where("freshness_lag_minutes is not null").select("asset_key", (F.col("freshness_lag_minutes") * 60).alias("lag"))
    return events.where("event_type = 'ASSET_MATERIALIZATION'").select(
        json_key("asset_key").alias("asset_key"), seconds("timestamp").alias("written")).join(lags, "asset_key")


def started(changes: DataFrame, table: str, checkpoint: str, every: str) -> StreamingQuery:
    """Add changes to ``table`` until the returned query is stopped. Timers are looked at ``every`` so often, also while
    nothing arrives. After a stop it goes on from ``checkpoint``."""
    def sink(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()  # looking for a first row would run the rules of all keys once more
        if not batch.isEmpty():
            _write_batch(batch, epoch, table)
        batch.unpersist()

    return changes.writeStream.option("checkpointLocation", checkpoint).trigger(processingTime=every).foreachBatch(sink).start()


def catch_up(query: StreamingQuery) -> None:
    """Wait until a batch finds nothing new, then stop the query. Timers keep such queries busy for ever, so Spark itself
    never calls them done. The first batch may be one that the last stop cut short; it does not look for new rows."""
    try:
        while not query.exception() and not any(p.numInputRows == 0 for p in query.recentProgress[1:]):
            time.sleep(0.2)
    finally:
        query.stop()
    if query.exception():
        raise query.exception()


def stream_stuck_runs(events: DataFrame, table: str, checkpoint: str, until: datetime | None = None, every: str = "10 seconds") -> StreamingQuery:
    """Watch for runs that do not start or end in time."""
    return started(alert_changes(run_times(events), "run_id", ["launch", "start", "end"], run_alerts, until), table, checkpoint, every)


def stream_late_datasets(events: DataFrame, policies: DataFrame, table: str, checkpoint: str, until: datetime | None = None,
                         every: str = "10 seconds") -> StreamingQuery:
    """Watch for datasets that are no longer written as often as their policy asks."""
    return started(alert_changes(write_times(events, policies), "asset_key", ["written", "lag"], late_alerts, until), table, checkpoint, every)


def current_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts that hold, from the last change of each."""
    spark.catalog.refreshTable(table)
    rows = spark.table(table)
    key = rows.columns[0]
    last = rows.groupBy(key, "alert").agg(F.max_by(F.struct("alerted_at", "resolved_at", "withdrawn"), "batch_id").alias("last"))
    return last.where("not last.withdrawn").select(key, "alert", "last.alerted_at", "last.resolved_at")
