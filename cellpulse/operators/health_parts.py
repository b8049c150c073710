"""Site health in parts: sums, counts and maxima that add up, however the readings were split.

Streams store these for each micro-batch, so readings that come late or out of
order change the values they belong to, and nothing has to be read again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .rules import nan_to_null

SUMS = ("readings", "latency_sum", "latencies", "throughput_sum", "throughputs", "drop_count")
PART_FIELDS = "readings long, latency_sum double, latencies long, throughput_sum double, throughputs long, drop_count long, max_packet_loss double"


def parts_of_readings() -> list[Column]:
    latency, throughput = nan_to_null("latency_ms"), nan_to_null("throughput_mbps")
    return [
        F.count(F.lit(1)).alias("readings"),
        F.sum(latency).alias("latency_sum"),
        F.count(latency).alias("latencies"),
        F.sum(throughput).alias("throughput_sum"),
        F.count(throughput).alias("throughputs"),
        F.count_if(F.coalesce("network_drop", F.lit(False))).alias("drop_count"),
        F.max(nan_to_null("packet_loss_pct")).alias("max_packet_loss"),
    ]


def merged_parts() -> list[Column]:
    return [*(F.sum(name).alias(name) for name in SUMS), F.max("max_packet_loss").alias("max_packet_loss")]


def means() -> dict[str, Column]:
    """``avg_latency_ms`` and ``avg_throughput`` of merged parts; null where no reading has a value."""
    return {"avg_latency_ms": F.try_divide("latency_sum", "latencies"), "avg_throughput": F.try_divide("throughput_sum", "throughputs")}
