"""Alerting without floods: one alert per site and rule, then silence until its cool-down is over.

An alert goes out as soon as its reading is read.  Readings that break the same
rule during the cool-down are only counted; when it is over, a summary says how
many there were.  Running cool-downs are kept in the query's state, so they
survive a restart.
"""

from __future__ import annotations

import sys
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from ..operators.rules import Thresholds, limits_of, rule_columns
from .outputs import DRAIN, Trigger, _file_sink, rocksdb_state

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COOLDOWN_SECONDS = 600
#: Groups of sites and rules; a micro-batch costs a few calls for each group, however many sites there are.
COOLDOWN_GROUPS = 1024
_MESSAGE = "site_id string, rule string, alerted_at long, held_back long, last_breach_at long, summary boolean"


class Cooldowns(StatefulProcessor):
    """The running cool-downs of a group of sites and rules; times are microseconds.

    A group keeps all of them in one state and sets one timer, for the first to
    end, so that the calls to Spark grow with the groups and not with the alerts.
    """

    def __init__(self, seconds: int):
        self.length = seconds * 1_000_000

    def init(self, handle) -> None:
        self.handle = handle
        self.running = handle.getListState("running", "site_id string, rule string, alerted_at long, held_back long, last_breach_at long")

    def _timer(self, alerted_at: int) -> int:
        return -(-(alerted_at + self.length) // 1000)

    def _first_timer(self, running: dict) -> int | None:
        return self._timer(min(alerted_at for alerted_at, _, _ in running.values())) if running else None

    def _load(self) -> dict:
        return {(site_id, rule): tuple(cooldown) for site_id, rule, *cooldown in self.running.get()} if self.running.exists() else {}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        breaches = defaultdict(lambda: array("q"))
        for frame in rows:
            for site_id, rule, at in zip(frame["site_id"], frame["rule"], frame["at"]):
                breaches[site_id, rule].append(at)
        running, messages = self._load(), []
        timer = self._first_timer(running)
        for place, times in breaches.items():
            running[place] = self._follow(place, memoryview(np.sort(times)), running.get(place), messages)
        self.running.put([(*place, *cooldown) for place, cooldown in running.items()])
        if timer != self._first_timer(running):
            if timer is not None:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(self._first_timer(running))
        yield self._frame(messages)

    def _follow(self, place: tuple, times: memoryview, running: tuple | None, messages: list[tuple]) -> tuple:
        """Moves from alert to alert, over all that each one holds back; returns the last cool-down."""
        at = 0
        while at < len(times):
            end = bisect_left(times, running[0] + self.length, at) if running else at
            if end > at:
                running = (running[0], running[1] + end - at, max(running[2], times[end - 1]))
                at = end
                continue
            if running and running[1]:
                messages.append((*place, *running, True))
            running = (times[at], 0, times[at])
            messages.append((*place, *running, False))
            at += 1
        return running

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        """Ends every cool-down of the group that the clock has passed."""
        now = timerValues.getCurrentWatermarkInMs()
        running, messages = {}, []
        for place, cooldown in self._load().items():
            if self._timer(cooldown[0]) > now:
                running[place] = cooldown
            elif cooldown[1]:
                messages.append((*place, *cooldown, True))
        if running:
            self.running.put([(*place, *cooldown) for place, cooldown in running.items()])
            self.handle.registerTimer(self._first_timer(running))
        else:
            self.running.clear()
        yield self._frame(messages)

    def _frame(self, messages: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(messages, columns=["site_id", "rule", "alerted_at", "held_back", "last_breach_at", "summary"])

    def close(self) -> None:
        pass


def broken_rules(readings: DataFrame, thresholds: Thresholds | None = None) -> DataFrame:
    """(site_id, rule, arrival_time) for each rule, R1 to R4, that a reading breaks."""
    names = [F.when(broken, F.lit(f"R{i}")) for i, broken in enumerate(rule_columns(*limits_of(thresholds)), 1)]
    return readings.select("site_id", "arrival_time", F.explode(F.array_compact(F.array(*names))).alias("rule"))


def cooldown_messages(readings: DataFrame, seconds: int = COOLDOWN_SECONDS, delay: str = "1 minute", thresholds: Thresholds | None = None) -> DataFrame:
    """Alerts (``summary`` false) and summaries of a stream of readings.

    Readings may arrive up to ``delay`` out of order; a summary follows that
    much after its cool-down.  A null site_id is a site of its own.
    """
    broken = broken_rules(readings.withWatermark("arrival_time", delay), thresholds).withColumn("at", F.unix_micros("arrival_time"))
    group = F.pmod(F.xxhash64("site_id", "rule"), F.lit(COOLDOWN_GROUPS))
    sent = broken.withColumn("cooldown_group", group).groupBy("cooldown_group").transformWithStateInPandas(Cooldowns(seconds), _MESSAGE, "append", "eventTime")
    times = {name: F.timestamp_micros(name) for name in ("alerted_at", "last_breach_at")}
    return sent.withColumns(times)


def start_cooldown(readings: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN, seconds: int = COOLDOWN_SECONDS, thresholds: Thresholds | None = None) -> StreamingQuery:
    """Append every alert and summary to the table at ``path``, exactly once."""
    with rocksdb_state(readings.sparkSession):
        return _file_sink(cooldown_messages(readings, seconds, thresholds=thresholds), "alert_cooldown", path, checkpoint, trigger)


def alerts_with_held_back(messages: DataFrame) -> DataFrame:
    """One row per alert, with what it has held back by its latest summary."""
    return messages.groupBy("site_id", "rule", "alerted_at").agg(F.max("held_back").alias("held_back"), F.max("last_breach_at").alias("last_breach_at"))
