"""Concurrent steps inherit the caller's local properties but are isolated from each other."""

from functools import partial
from threading import Barrier

from audiencemill.session import run_concurrently


def test_local_properties_are_isolated_between_concurrent_steps(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_step(name):
        sc.setLocalProperty("step", name)
        barrier.wait()
        return sc.getLocalProperty("caller"), sc.getLocalProperty("step")

    sc.setLocalProperty("caller", "mine")
    try:
        results = run_concurrently(
            spark, partial(run_step, "a"), partial(run_step, "b")
        )
    finally:
        sc.setLocalProperty("caller", None)
    assert results == [("mine", "a"), ("mine", "b")]
    assert sc.getLocalProperty("step") is None
