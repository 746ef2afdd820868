"""Plan checks: batch jobs stay on the JVM (no Python UDF or pandas stage in their physical plans)
and their filters reach the Parquet scans."""

import re

import pytest

from eventide.plans import alerts, apps, chat, fx, keyed, members, risk, shop, tags, warehouse

JOBS = [
    shop.hot_items, shop.hourly_uv, shop.hourly_uv_exact, shop.hourly_uv_approx, shop.running_uv,
    shop.filter_group, shop.user_bitmap_offsets, chat.hot_talkers, chat.daily_chat_pv, chat.room_message_summary,
    chat.salted_count, chat.message_dedup, chat.chat_routing, chat.room_active_users, chat.room_leaderboard,
    chat.daily_room_uv_approx, chat.running_daily_counts, chat.count_deltas, chat.idle_expiring_counts,
    chat.message_bursts, chat.pattern_timeouts, chat.image_pairs, chat.late_events, chat.lateness_window_counts,
    apps.channel_counts, apps.ad_click_totals, apps.earliest_per_window,
    alerts.keyword_alerts, alerts.keyword_hits, alerts.flagged_message_store, alerts.keyword_validity,
    fx.rates_as_of, fx.pair_average, fx.sorted_values, fx.top_values, tags.token_count_windows,
    risk.city_risk_level, members.room_member_activity, members.room_daily_report, warehouse.json_ingest,
    warehouse.chat_warehouse, warehouse.raw_landing, keyed.keyed_cells_upsert, keyed.keyed_lookup,
    keyed.bucketed_row_keys, keyed.chat_normalize, shop.visitor_retention, shop.bought_together, apps.ad_click_blacklist,
    warehouse.summary_backfill,
]

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_stays_on_jvm(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not PYTHON_NODES.search(plan), job.__name__
    assert "FileScan parquet" in plan


@pytest.mark.parametrize("job,column", [(shop.hot_items, "behavior"), (chat.daily_chat_pv, "chatCreateTime"),
                                        (chat.hot_talkers, "chatCreateTime"), (alerts.keyword_alerts, "chatCreateTime")])
def test_filters_pushed_to_scan(spark, sf001, job, column):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any(column in p for p in pushed), pushed


@pytest.mark.parametrize("job", [alerts.keyword_alerts, alerts.keyword_hits, alerts.flagged_message_store], ids=lambda j: j.__name__)
def test_keywords_are_looked_up(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
