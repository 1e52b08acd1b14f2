"""Physical plans: filters reach the scan, scans read only needed columns, per-group top-k
is limited before its shuffle, and no search compares pairs through a nested-loop join."""

from __future__ import annotations

import contextlib
import io

import pytest

from medaltriage.plans import errors, orders, questions, retrieval


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def root(tables_dir):
    return f"{tables_dir}/sf0.01"


def test_silver_rules_reach_the_parquet_scan(spark, root):
    text = plan_text(orders.daily_revenue(spark, root))
    assert "GreaterThan(amount,0.0)" in text and "IsNotNull(customer_id)" in text
    assert "Not(EqualTo(status,cancelled))" in text


def test_scans_read_only_the_columns_they_use(spark, root):
    text = plan_text(orders.customer_revenue(spark, root))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("order_date" not in s and "status" not in s for s in schemas)


def test_top_k_per_group_is_limited_before_the_shuffle(spark, root):
    assert "WindowGroupLimit" in plan_text(retrieval.similarity_search(spark, root))


@pytest.mark.parametrize("job", [retrieval.similarity_search, questions.match_errors, errors.search_errors])
def test_searches_use_no_nested_loop_or_cartesian_join(spark, root, job):
    text = plan_text(job(spark, root))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_exact_search_copies_no_vectors_between_tasks(spark, root):
    assert "CoGroups" not in plan_text(retrieval.similarity_search(spark, root))
