"""Test concurrent execution of Spark actions."""

import threading

import pytest

from rollcall.session import map_in_parallel


def test_actions_run_concurrently_and_inherit_job_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def action(item: int) -> tuple:
        barrier.wait()
        return item * 2, sc.getLocalProperty("spark.job.description")

    sc.setJobDescription("nightly")
    try:
        assert map_in_parallel(spark, action, [1, 2]) == {
            1: (2, "nightly"),
            2: (4, "nightly"),
        }
    finally:
        sc.setJobDescription(None)


def test_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        map_in_parallel(spark, lambda item: 1 / item, [1, 0])
