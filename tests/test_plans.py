"""Physical plans: pruned scans, partial aggregation, no Python in the hot paths."""

from cellpulse.jobs import batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_site_health_reads_only_its_columns_and_shuffles_once(spark, small):
    plan = _plan(batch.site_health(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "record_id" not in scan and "speed_mbps" not in scan and "timestamp" not in scan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan
    assert "Python" not in plan


def test_rules_alerts_and_parsing_stay_in_the_jvm(spark, small):
    for job in (batch.anomalies, batch.alert_messages, batch.breaches, batch.parse_readings, batch.read_archive, batch.unwrap_envelopes):
        assert "Python" not in _plan(job(spark, small)), job.__name__


def test_top_k_is_limited_before_the_shuffle(spark, small):
    plan = _plan(batch.worst_sites_daily_top10(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_registry_joins_broadcast_the_small_side(spark, small):
    plan = _plan(batch.enrich_sites(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_city_cleaner_runs_after_partial_aggregation(spark, small):
    plan = _plan(batch.city_health_normalized(spark, small))
    python_at = plan.index("ArrowEvalPython")
    assert "HashAggregate" in plan[python_at:]


def test_counts_and_quarantine_parse_each_payload_once_without_typed_values(spark, small):
    for job in (batch.ingest_counts, batch.rejected_payloads):
        plan = _plan(job(spark, small))
        assert "jsontostructs" not in plan.lower() and "from_json" not in plan, job.__name__
        assert plan.count("parseJson") == 1, job.__name__
