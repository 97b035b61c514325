"""Check that physical plans and action counts will scale on a large cluster."""

import pytest

from audiencemill.catalog import JOBS
from audiencemill.jobs.extract.from_csv import run_extract
from audiencemill.jobs.extract.from_tables import extract_from_tables
from audiencemill.plans.extract import build_extract
from audiencemill.plans.spec import standard_spec
from audiencemill.sources.csv_files import read_csv
from audiencemill.sources.deliveries import restored_folder
from tests import awkward_data
from tests.support import (
    counting_actions,
    list_part_files,
    physical_plan,
    settings,
    write_tables,
)


@pytest.fixture
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, either_size, whole_plans
):
    plan = physical_plan(extract_from_tables(spark, sample_dir, standard_spec()))
    assert "In(country, [Netherlands,United Kingdom])" in plan
    assert plan.count("IsNotNull(id)") == 2
    assert "ReadSchema: struct<id:bigint,email:string,country:string>" in plan
    assert "ReadSchema: struct<id:bigint,btc_a:string,cc_t:string>" in plan


def test_planning_with_declared_headers_triggers_no_spark_job(
    spark, tmp_path, whole_plans
):
    headers = {
        "c": ["id", "name", "email", "country"],
        "f": ["id", "btc_a", "cc_t", "cc_n"],
    }
    for name, header in headers.items():
        (tmp_path / f"{name}.csv").write_text(",".join(header) + "\n")
    spec = standard_spec()
    tracker = spark.sparkContext.statusTracker()
    jobs_before = tracker.getJobIdsForGroup()

    inputs = [
        read_csv(
            spark, str(tmp_path / f"{name}.csv"), types=spec.csv_types(), header=header
        )
        for name, header in headers.items()
    ]
    plan = physical_plan(build_extract(*inputs, spec))
    assert set(tracker.getJobIdsForGroup()) <= set(jobs_before)
    assert "In(country, [Netherlands,United Kingdom])" in plan
    assert "cc_n" not in plan


def test_preview_avoids_global_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in physical_plan(
        JOBS["preview_rows"](spark, sample_dir)
    )


@pytest.mark.parametrize("name", JOBS)
def test_plans_have_no_cross_join_or_row_wise_python_udf(
    spark, awkward_dir, as_if_large, name
):
    with counting_actions(spark) as plans:
        result = JOBS[name](spark, awkward_dir)
    for plan in [*plans, physical_plan(result)]:
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in plan


@pytest.mark.parametrize("countries", [["Netherlands"], ["Atlantis"], []])
def test_extract_runs_as_single_action_with_correct_counts(
    spark, awkward_dir, as_if_large, tmp_path, countries
):
    tables = ("client_csv_lines", "financial_csv_lines")
    folders = [restored_folder(spark, awkward_dir, table) for table in tables]
    with counting_actions(spark) as plans:
        run = run_extract(
            spark, *folders, countries, str(tmp_path / "direct"), preview_rows=0
        )
    if run.counts["joined"]:
        assert sum("Scan csv" in plan for plan in plans) == 1
    staged_run = run_extract(
        spark, *folders, countries, str(tmp_path / "staged"), staged=True
    )
    assert run.counts == staged_run.counts


def test_hot_key_detection_runs_once_per_table(spark, tmp_path, as_if_large):
    data_dir = write_tables(tmp_path, awkward_data.generate_tables(seed=5))
    with counting_actions(spark) as plans:
        for _ in range(3):
            extract_from_tables(spark, data_dir, standard_spec())
    assert len(plans) == 2


def test_audit_fingerprints_lines_once(spark, sample_dir, as_if_large):
    with counting_actions(spark) as plans:
        JOBS["csv_delivery_audit"](spark, sample_dir).collect()
    assert sum("line_text" in plan for plan in plans) == 1


def test_requests_share_actions_and_write_one_file_each(spark, sample_dir, tmp_path):
    with counting_actions(spark) as plans:
        request_count = JOBS["client_extract_requests"](
            spark, sample_dir, str(tmp_path)
        ).count()
    assert len(plans) < request_count / 3
    assert len(list_part_files(tmp_path / "extracts")) == request_count
