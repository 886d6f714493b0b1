"""Tests for the operators' executor requirements and tolerance of executor loss."""

import threading
from contextlib import contextmanager

import pytest
from cartmill.llm import jobs
from tests.compare import rows


@contextmanager
def losing_shuffle_output(spark, times=3):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(times):
            if not stop_event.wait(0.4):
                tracker.removeOutputsOnHost(spark.conf.get("spark.driver.host"))

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "job",
    [jobs.source_mixing, jobs.personal_data, jobs.quality_rules, jobs.license_scan],
)
def test_native_operators_do_not_start_python_workers(
    spark, data_dir, monkeypatch, job
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert job(spark, str(data_dir / "sf0.001")).collect()
