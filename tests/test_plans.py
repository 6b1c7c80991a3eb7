"""Physical plan checks: built-in jobs stay in the JVM, scans are pruned."""

import re

import pytest

from rivulet.plans import files, records, scores


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranged_plan_has_one_big_shuffle(spark, tiny):
    df = scores.rolling_sum(spark, tiny, rows_per_range=37)
    plan = _plan(df)
    assert re.search(r"Exchange hashpartitioning\(__range#\d+, __key#\d+", plan)
    # The scanned rows are shuffled once, on (range, key); the join reuses it.
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_scans_are_pruned_and_filtered(spark, tiny):
    plan = _plan(records.topic_word_count(spark, tiny))
    assert "EqualTo(topic,lines)" in plan
    assert re.search(r"ReadSchema: struct<topic:string,value:binary>", plan)
    plan = _plan(scores.grouped_sum(spark, tiny))
    assert "ReadSchema: struct<name:string,score:int>" in plan


def test_audit_shuffles_digests_and_keywords_are_cut_before_the_shuffle(spark, tiny):
    plan = _plan(files.file_delivery_audit(spark, tiny))
    assert not re.search(r"Exchange .*\bvalue#", plan) and plan.count("Exchange") == 3
    assert _plan(files.file_keywords(spark, tiny)).count("WindowGroupLimit") == 2


def test_running_lists_are_cut_after_the_last_shuffle(spark, tiny):
    for job in (scores.rolling_concat, scores.rolling_concat_by_length):
        plan = _plan(job(spark, tiny))
        assert not re.search(r"collect_list\(.*windowspecdefinition", plan), job.__name__
