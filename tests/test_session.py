"""Tests for running independent job steps concurrently."""

import time
from threading import Barrier

import pytest

from lowtide.session import run_concurrently


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    barrier = Barrier(2, timeout=30)
    sc = spark.sparkContext

    def run_step(name):
        barrier.wait()
        return name, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "evening run")
    results = run_concurrently(
        spark, lambda: run_step("first"), lambda: run_step("second")
    )
    sc.setLocalProperty("owner", None)
    assert results == [("first", "evening run"), ("second", "evening run")]


def test_error_is_raised_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
