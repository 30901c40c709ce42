"""Physical plans: filters and columns reach the scan, and no Python runs inside queries."""

from __future__ import annotations

import inspect
import re

import pytest

from postlake.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_language_filter_is_pushed_to_the_scan(spark, small_lake, capsys):
    plan = _plan(reports.filter_language(spark, small_lake), capsys)
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,pt)]" in plan


def test_search_pushes_language_and_window_text_bounds(spark, small_lake, capsys):
    plan = _plan(reports.search_posts(spark, small_lake), capsys)
    assert "EqualTo(lang,pt)" in plan
    assert "GreaterThanOrEqual(date,2024-12-01)" in plan
    assert "LessThan(date,2025-01-01)" in plan


def test_projection_prunes_the_scan(spark, small_lake, capsys):
    plan = _plan(reports.posts_per_tag(spark, small_lake), capsys)
    assert "ReadSchema: struct<search_tag:string>" in plan


def test_leaderboard_is_a_top_k_not_a_sort(spark, small_lake, capsys):
    plan = _plan(reports.tag_leaderboard(spark, small_lake), capsys)
    assert "TakeOrderedAndProject" in plan


REPORTS = [n for n, f in inspect.getmembers(reports, inspect.isfunction) if f.__module__ == reports.__name__ and not n.startswith("_")]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, small_lake, capsys, name):
    if name in {"hashtag_components", "reply_thread_depth"}:
        pytest.skip("iterative: its plan is built round by round")
    plan = _plan(getattr(reports, name)(spark, small_lake), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", REPORTS)
def test_no_cross_or_nested_loop_joins(spark, small_lake, capsys, name):
    if name in {"hashtag_components", "reply_thread_depth"}:
        pytest.skip("iterative: its plan is built round by round")
    plan = _plan(getattr(reports, name)(spark, small_lake), capsys)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_batch_search_joins_on_tag_and_day(spark, small_lake, capsys):
    from postlake.operators.search import accepted_runs, archive_keys, match_runs
    from postlake.sources.lake import fetch_runs, post_archive

    runs = accepted_runs(fetch_runs(spark, small_lake))
    matched = match_runs(runs, archive_keys(runs, post_archive(spark, small_lake)))
    plan = _plan(matched, capsys)
    assert "NestedLoopJoin" not in plan
    assert re.search(r"Left keys \[2\]: \[_tag#\d+, _day#\d+\]", plan)


def test_top_n_ranks_inside_salted_sub_groups(spark, small_lake, capsys):
    plan = _plan(reports.top_users_by_tag(spark, small_lake), capsys)
    assert re.search(r"hashpartitioning\(search_tag#\d+, _salt#\d+", plan)


def test_near_duplicates_send_no_posts_to_every_executor(spark, small_lake, capsys):
    plan = _plan(reports.near_duplicate_posts(spark, small_lake), capsys)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_word_cloud_shuffles_texts_and_not_every_word_of_every_post(spark, small_lake, capsys):
    plan = _plan(reports.tag_word_cloud(spark, small_lake), capsys)
    assert re.search(r"hashpartitioning\(search_tag#\d+, post_id#\d+L?, ", plan)
    assert not re.search(r"hashpartitioning\([^)]*post_id#\d+L?, word#", plan)
