"""Tests for the physical plan properties that scalability depends on."""

from tallyweave.plans import citations, corpus, stars
from tests.helpers import get_executed_plan


def test_word_count_shuffles_partial_counts_once_without_python_udfs(spark, small_data):
    plan = get_executed_plan(corpus.clean_word_count(spark, small_data))
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan and "Python" not in plan


def test_citation_counts_use_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_executed_plan(citations.citation_counts(spark, small_data))
    assert "PushedFilters: [IsNotNull(cited)], ReadSchema: struct<cited:string>" in plan


def test_closest_stars_avoid_global_sort(spark, small_data):
    plan = get_executed_plan(stars.closest_stars(spark, small_data))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_top_k_per_group_applies_limit_before_shuffle(spark, small_data):
    pre_shuffle_plan = get_executed_plan(
        stars.closest_stars_per_file(spark, small_data)
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_citation_anomalies_avoid_self_join(spark, small_data):
    plan = get_executed_plan(citations.citation_anomalies(spark, small_data))
    assert plan.count("Exchange") == 1 and "Join" not in plan
