"""Physical plans: filters and columns reach the scan, no Python in the hot path."""

from __future__ import annotations

import datetime as dt

from tablecraft.operators.store import merge_frames
from tablecraft.plans import actions, people, posts, ratings, retail
from tablecraft.plans.devices import staged_changes
from tablecraft.tables import load


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_lookup_pushes_filter_and_prunes(spark, sf001):
    plan = plan_of(retail.lookup_customer_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(CustomerID), EqualTo(CustomerID,20993)]" in plan


def test_device_staging_pushes_both_predicates(spark, sf001):
    df = staged_changes(load(spark, sf001, "device_actions"), dt.date(2018, 6, 1), 485)
    plan = plan_of(df)
    assert "EqualTo(deviceId,485)" in plan and "EqualTo(date," in plan


def test_hashtags_read_only_the_value_column(spark, sf001):
    plan = plan_of(posts.hashtag_counts(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in plan


def test_builtin_expressions_stay_in_generated_code(spark, sf001):
    for df in (people.people_udf_columns(spark, sf001), ratings.ratings_vote_stats(spark, sf001),
               actions.hourly_action_report(spark, sf001), people.credits_per_person(spark, sf001)):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_k_runs_without_a_full_sort(spark, sf001):
    plan = plan_of(people.most_common_first_name(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_credits_are_counted_before_the_join(spark, sf001):
    plan = plan_of(people.credits_per_person(spark, sf001))
    join_at = plan.find("Join")
    assert join_at >= 0 and "HashAggregate" in plan[join_at:]


def test_small_change_set_is_broadcast_not_shuffled(spark, sf001):
    target = load(spark, sf001, "device_actions")
    changes = staged_changes(target, dt.date(2018, 6, 1), 485)
    plan = plan_of(merge_frames(target, changes, "deviceId", ["action"]))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
