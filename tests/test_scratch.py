"""Tests for cleanup of materialized intermediate results."""

import pytest

from tagtable.scratch import materialize, materialize_result, passing_steps


def test_materialize_result_cleans_up_only_its_own_intermediates(spark, steps):
    existing_df = materialize(spark.range(10))
    result_df = materialize_result(
        spark, lambda: materialize(existing_df.where("id < 6")).where("id > 2")
    )
    assert len(steps()) == 2
    assert (existing_df.count(), result_df.count()) == (10, 3)


def test_result_is_cleaned_up_when_enclosing_scope_exits(spark, steps):
    with passing_steps(spark):
        materialize_result(spark, lambda: materialize(spark.range(3)))
        assert len(steps()) == 1
    assert not steps()


def test_failed_job_cleans_up_intermediates(spark, steps):
    def failing_job():
        materialize(spark.range(3))
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        materialize_result(spark, failing_job)
    assert not steps()
