"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from flowlane.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_columns_and_shuffle_once(spark, sf001):
    plan = plan_of(jobs.protocol_totals(spark, sf001))
    assert plan.count("Exchange") == 1
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["bytes", "flows", "ip_proto", "packets"]


def test_exporter_volume_splits_the_hot_key(spark, sf001):
    plan = plan_of(jobs.exporter_volume(spark, sf001))
    assert "hashpartitioning(peer_ip_src#" in plan and re.search(r"hashpartitioning\(peer_ip_src#\d+, ip_dst#", plan)
    assert "SortAggregate" not in plan


def test_decode_runs_once_after_a_hash_dedupe(spark, sf001):
    for df in (jobs.decode_flow_messages(spark, sf001), jobs.arrival_lag_report(spark, sf001),
               jobs.malformed_message_report(spark, sf001)):
        plan = plan_of(df)
        assert plan.count("ArrowEvalPython") == 1
        assert "SortAggregate" not in plan


def test_topic_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.topic_scan(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,netflow.raw)]" in plan


def test_range_lookup_is_a_broadcast_equi_join(spark, sf001):
    plan = plan_of(jobs.flow_scope_tagging(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
