"""The durable alerts table and optional delivery to a sender.

Alerts are appended to a Parquet table partitioned by a batch key (the arrival
date in batch runs, the micro-batch id in streams).  Each write replaces only
its own partitions, so a rerun or a replayed micro-batch never stores an alert
twice.  Delivery is at least once: ``sender`` is called on the executors with
alert rows and must use ``record_id`` as its idempotency key.  Each attempt and
its outcome are logged.
"""

from __future__ import annotations

import datetime as dt
import logging
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Takes alert rows (record_id, site_id, subject, message) and gives an outcome
#: for each, in their order; a sender that gives nothing has delivered them all.
Sender = Callable[[Iterable], Iterable[str] | None]

DELIVERED = "delivered"
ATTEMPTS = "attempt_id long, attempted_at timestamp, record_id string, outcome string"


def write_alerts(alerts: DataFrame, path: str, partition_col: str) -> None:
    (
        alerts.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def send(alerts: list, sender: Sender, tries: int) -> Iterator[tuple]:
    """Attempts (attempt_id, attempted_at, record_id, outcome) until all alerts are delivered or tried ``tries`` times."""
    for _ in range(tries):
        if not alerts:
            return
        at = dt.datetime.now(dt.timezone.utc)
        given = sender(iter(alerts))
        outcomes = [DELIVERED] * len(alerts) if given is None else list(given)
        yield from ((uuid.uuid4().int >> 65, at, alert.record_id, outcome) for alert, outcome in zip(alerts, outcomes, strict=True))
        alerts = [alert for alert, outcome in zip(alerts, outcomes, strict=True) if outcome != DELIVERED]


def deliver(alerts: DataFrame | None, sender: Sender | None, log_path: str | None = None, tries: int = 3) -> None:
    """Hand every alert to ``sender`` on the executors and append each attempt to the table at ``log_path``.

    Alerts that weren't delivered are tried again.  Without a sender, alerts are
    skipped and nothing is logged but a note.  A task that fails sends its alerts
    again when it is repeated; the log then holds the attempts of the repeat.
    """
    if sender is None:
        log.info("no alert sender configured; alerts are stored but not delivered")
        return

    def attempts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = send(list(frame.itertuples(index=False, name="Alert")), sender, tries)
            yield pd.DataFrame(made, columns=["attempt_id", "attempted_at", "record_id", "outcome"])

    made = alerts.select("record_id", "site_id", "subject", "message").mapInPandas(attempts, ATTEMPTS)
    if log_path is None:
        made.write.format("noop").mode("overwrite").save()
    else:
        made.write.mode("append").parquet(log_path)


def read_alerts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table; no rows where nothing was ever alerted."""
    return spark.read.schema(schema).parquet(path)
