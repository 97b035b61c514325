"""Jobs return the same rows when shuffle files are lost mid-run, as happens on executor loss."""

import threading
from contextlib import contextmanager

import pytest

from audiencemill.catalog import JOBS
from audiencemill.jobs.extract.from_csv import run_extract
from audiencemill.sources.deliveries import restored_folder
from tests.support import as_multiset


@contextmanager
def losing_shuffle_files(spark):
    """Simulate executor loss by unregistering all shuffle output once per multi-stage Spark job."""
    sc = spark.sparkContext
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()
    executor_id = sc.getConf().get("spark.executor.id")
    affected_jobs = set()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        while not stop_event.wait(0.005):
            for job_id in set(status_tracker.getActiveJobsIds()) - affected_jobs:
                job_info = status_tracker.getJobInfo(job_id)
                if job_info and len(job_info.stageIds) > 1:
                    affected_jobs.add(job_id)
                    map_output_tracker.removeOutputsOnExecutor(executor_id)

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield affected_jobs
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "client_extract",
        "client_erasure",
        "mail_batches",
        "country_at_funding",
        "linked_clients",
        "payment_summary_edition",
        "csv_scan_mixed_layouts",
        "stream_daily_funding",
    ],
)
def test_shuffle_file_loss_does_not_change_rows(spark, awkward_dir, as_if_large, name):
    expected = as_multiset(JOBS[name](spark, awkward_dir))
    with losing_shuffle_files(spark) as affected_jobs:
        actual = as_multiset(JOBS[name](spark, awkward_dir))
    assert affected_jobs
    assert actual == expected


def test_shuffle_file_loss_does_not_change_counts(
    spark, awkward_dir, as_if_large, tmp_path
):
    tables = ("client_csv_lines", "financial_csv_lines")
    folders = [restored_folder(spark, awkward_dir, table) for table in tables]
    expected = run_extract(spark, *folders, ["Netherlands"], str(tmp_path)).counts
    with losing_shuffle_files(spark):
        run = run_extract(spark, *folders, ["Netherlands"], str(tmp_path), staged=True)
    assert run.counts == expected
    assert run.counts["joined"] == run.rows.count() > 0
