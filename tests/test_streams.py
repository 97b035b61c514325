"""Test streaming jobs across multiple input batches, with interruptions and batch replays."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from audiencemill.catalog import JOBS
from audiencemill.jobs.intake.csv_tables import load_financial_files
from audiencemill.plans.spec import standard_spec
from audiencemill.sources import workspace
from audiencemill.sources.deliveries import CLIENT_HEADER
from audiencemill.sources.files import ProgressCheckpoint
from audiencemill.sources.keyed_table import KeyedTable
from audiencemill.streaming import runner
from audiencemill.streaming.client_changes import (
    stream_audience_moves,
    stream_client_state,
)
from audiencemill.streaming.csv_extract import run_csv_stream
from audiencemill.streaming.runner import STATE_STORE_CONFIG, TriggerConfig
from tests import awkward_data
from tests.support import (
    assert_matches_sql,
    as_multiset,
    counting_actions,
    append_file,
    list_part_files,
    settings,
    stopping_at,
)

STREAMED_TABLES = {
    "stream_client_state": ["client_updates"],
    "stream_audience_moves": ["client_updates"],
    "stream_daily_funding": ["financial_records"],
    "stream_new_wallets": ["financial_records"],
    "stream_signup_funding": ["client_records", "financial_records"],
    "stream_csv_extract": ["financial_csv_lines"],
    "csv_load_table": ["financial_csv_lines"],
}
FINANCIAL_HEADER = "id,btc_a,cc_t,cc_n,amount,added_on\n"


def split_into_three_batches(table_name, rows):
    if table_name == "financial_csv_lines":
        rows_by_file = defaultdict(list)
        for row in rows:
            rows_by_file[row[0]].append(row)
        return [sum(list(rows_by_file.values())[n::3], []) for n in range(3)]
    if table_name == "client_updates":
        rows = sorted(rows, key=lambda row: (row[-1], row[0]))
        # The last batch redelivers the oldest changes.
        return [rows[:40], rows[40:80], rows[80:] + rows[:10]]
    return [rows[n::3] for n in range(3)]


def delete_last_commit(output):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = Path(output) / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_audience_moves_recover_from_failure_before_state_upsert(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    output = str(tmp_path / "out")
    tables = awkward_data.generate_tables(seed=3)
    append_file(data_dir, "client_records", tables["client_records"])
    for rows in split_into_three_batches("client_updates", tables["client_updates"]):
        append_file(data_dir, "client_updates", rows)

    single_file_trigger = TriggerConfig(max_files_per_batch=1)
    with stopping_at(KeyedTable, "merge", 2):
        stream_audience_moves(spark, data_dir, output, single_file_trigger)
    moves_df = stream_audience_moves(spark, data_dir, output, single_file_trigger)
    assert_matches_sql(moves_df, stream_audience_moves, data_dir)
    assert len(list(Path(output, "table").glob("batch=*"))) == 3


def make_client_changes(ids, day, kind="update"):
    timestamp = datetime(2024, 1, day)
    return [
        (1000 * day + n, n, kind, f"e{day}", None, None, timestamp, timestamp)
        for n in ids
    ]


def test_client_changes_batch_writes_one_file_per_partition(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    output = str(tmp_path / "out")
    append_file(data_dir, "client_updates", make_client_changes(range(500), day=1))
    assert_matches_sql(
        stream_client_state(spark, data_dir, output), stream_client_state, data_dir
    )
    partition_dirs = [path.parent for path in list_part_files(Path(output, "table"))]
    assert len(partition_dirs) == len(set(partition_dirs)) == 8


@pytest.mark.parametrize("names_its_layout", [True, False])
def test_client_state_handles_edge_case_changes_in_both_layouts(
    spark, tmp_path, names_its_layout
):
    data_dir = str(tmp_path / "data")
    output = str(tmp_path / "out")
    day = datetime(2024, 1, 1)
    append_file(data_dir, "client_updates", [])
    assert stream_client_state(spark, data_dir, output).count() == 0
    if not names_its_layout:
        checkpoint = ProgressCheckpoint(spark, f"{output}/table")
        checkpoint.save(
            {k: v for k, v in checkpoint.load().items() if k != "like_shuffle"}
        )

    null_id_change = (1, None, "update", None, None, None, day, day)
    first_batch = [null_id_change, *make_client_changes(range(40), day=2) * 2]
    late_batch = make_client_changes(range(40), day=1) + make_client_changes(
        range(10), day=3, kind="delete"
    )
    for rows in (first_batch, late_batch):
        append_file(data_dir, "client_updates", rows)
        state_df = stream_client_state(spark, data_dir, output)
        assert_matches_sql(state_df, stream_client_state, data_dir)
    table = KeyedTable(spark, f"{output}/table", ["id"])
    assert as_multiset(table.rows_for(spark.range(8, 12)).select("id")) == as_multiset(
        [(10,), (11,)]
    )


def test_stream_leaves_session_config_unchanged(spark, awkward_dir):
    JOBS["stream_new_wallets"](spark, awkward_dir)
    assert [spark.conf.get(key, None) for key in STATE_STORE_CONFIG] == [None] * len(
        STATE_STORE_CONFIG
    )


def test_csv_files_are_loaded_once_with_original_file_names(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "out")
    input_dir.mkdir()
    # The card number is synthetic test data.
    (input_dir / "a b+c%20.csv").write_text(
        FINANCIAL_HEADER + "007,w,t,9999000011112222,1.005,x\n"
    )
    load_financial_files(spark, str(input_dir), output)
    (input_dir / "later.csv").write_text(FINANCIAL_HEADER + "\n,,,,,2024-01-02\n")
    assert as_multiset(
        load_financial_files(spark, str(input_dir), output)
    ) == as_multiset(
        [
            (7, "w", "t", Decimal("1.01"), None, "a b+c%20.csv"),
            (None, None, None, None, date(2024, 1, 2), "later.csv"),
        ]
    )


def test_csv_stream_picks_up_new_files(spark, tmp_path):
    (tmp_path / "clients.csv").write_text(
        "country,id,email\nFrance,1,a@x.example\nSpain,2,b\n"
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_stream():
        spec = standard_spec(["France"])
        output = str(tmp_path / "out")
        return run_csv_stream(
            spark, str(tmp_path / "clients.csv"), str(input_dir), spec, output
        )

    assert run_stream().count() == 0
    for name in ("first.csv", "again.csv"):
        (input_dir / name).write_text(FINANCIAL_HEADER + "1,w,t,,,\n2,v,t,,,\n")
        extract_df = run_stream()
    assert as_multiset(extract_df) == as_multiset(
        [
            (1, "a@x.example", "France", "w", "t", name)
            for name in ("first.csv", "again.csv")
        ]
    )


def test_missing_work_folder_raises(spark, tmp_path):
    folder = workspace.get_persistent_work_folder(spark, "inbox", str(tmp_path))
    Path(folder).rmdir()
    with pytest.raises(FileNotFoundError, match="new output"):
        workspace.get_persistent_work_folder(spark, "inbox", str(tmp_path))


@pytest.mark.parametrize("name", ["csv_load_table", "stream_csv_extract"])
def test_card_numbers_are_not_persisted(spark, tmp_path, monkeypatch, name):
    # The card number is synthetic test data.
    card_number = "9999000011112222"
    data_dir = str(tmp_path / "data")
    monkeypatch.setattr(
        workspace, "shared_folder", lambda _: str(tmp_path / "kept" / "shared")
    )
    lines_by_table = {
        "client_csv_lines": [",".join(CLIENT_HEADER), "1,,,e,Netherlands"],
        "financial_csv_lines": [
            FINANCIAL_HEADER.strip(),
            f"1,w,t,{card_number},5,",
            f'1,"w,",t,"{card_number}"',
        ],
    }
    for table, lines in lines_by_table.items():
        append_file(
            data_dir,
            table,
            [("a.csv", n, line, None) for n, line in enumerate(lines, 1)],
        )
    for _ in range(2):
        loaded_df = JOBS[name](spark, data_dir, str(tmp_path / "kept" / "out"))
        assert loaded_df.count() == 2 and card_number not in str(loaded_df.collect())
    persisted_files = [
        path for path in (tmp_path / "kept").rglob("*") if path.is_file()
    ]
    assert any(path.suffix == ".txt" for path in persisted_files)
    assert not any(
        card_number.encode() in path.read_bytes() for path in persisted_files
    )


def count_non_empty_part_files(output):
    return sum(
        pq.read_metadata(path).num_rows > 0
        for path in list_part_files(Path(output, "table"))
    )


def test_sign_up_stream_distributes_key_that_becomes_hot(spark, tmp_path, as_if_large):
    data_dir = str(tmp_path / "data")
    output = str(tmp_path / "out")
    day = datetime(2024, 1, 1)
    append_file(
        data_dir, "client_records", [(1, None, None, "e", "Netherlands", day, None)]
    )
    append_file(data_dir, "financial_records", [])
    JOBS["stream_signup_funding"](spark, data_dir, output)
    append_file(
        data_dir,
        "financial_records",
        [(1, f"w{n}", "t", None, None, day) for n in range(500)],
    )
    assert JOBS["stream_signup_funding"](spark, data_dir, output).count() == 500
    assert count_non_empty_part_files(output) >= 4


def make_sign_up(client_id, timestamp):
    return (client_id, None, None, "e", "Netherlands", timestamp, None)


def make_payments(client_id, timestamp, count=1):
    return [(client_id, f"w{n}", "t", None, None, timestamp) for n in range(count)]


def read_sign_up_state(spark, output):
    return (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(f"{output}/checkpoint")
    )


@pytest.mark.parametrize("hot", ["in the past", "from now on"])
def test_sign_up_stream_distributes_hot_keys_with_backlog(
    spark, tmp_path, as_if_large, hot
):
    data_dir = str(tmp_path / "data")
    output = str(tmp_path / "out")
    job = JOBS["stream_signup_funding"]
    past_day = datetime(2023, 1, 1)
    latest_day = datetime(2024, 1, 1)
    day = past_day if hot == "in the past" else latest_day
    append_file(data_dir, "client_records", [make_sign_up(1, day)])
    append_file(
        data_dir,
        "financial_records",
        make_payments(2, latest_day) + make_payments(3, datetime(9999, 1, 1)),
    )
    if hot == "from now on":
        job(spark, data_dir, output)
    append_file(data_dir, "financial_records", make_payments(1, day, 500))
    assert job(spark, data_dir, output).count() == 500
    assert count_non_empty_part_files(output) >= 4


def test_csv_stream_distributes_key_that_becomes_hot(spark, tmp_path, as_if_large):
    clients_path = tmp_path / "clients.csv"
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "out")
    clients_path.write_text("id,email,country\n1,e,France\n")
    input_dir.mkdir()
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, small_partition_conf):
        run_csv_stream(
            spark, str(clients_path), str(input_dir), standard_spec(["France"]), output
        )
        for file_index in range(8):
            lines = [f"1,wallet-{file_index}-{n},t,,,\n" for n in range(500)]
            (input_dir / f"{file_index}.csv").write_text(
                FINANCIAL_HEADER + "".join(lines)
            )
        extract_df = run_csv_stream(
            spark, str(clients_path), str(input_dir), standard_spec(["France"]), output
        )
    assert extract_df.count() == 4000 and count_non_empty_part_files(output) >= 4


@pytest.mark.parametrize("name", ["stream_daily_funding", "stream_new_wallets"])
def test_long_running_stream_salts_keys_that_become_hot_after_startup(
    spark, tmp_path, as_if_large, monkeypatch, name
):
    data_dir = str(tmp_path / "data")
    output = str(tmp_path / "out")
    day = datetime(2024, 1, 1)
    append_file(
        data_dir, "client_records", [(1, None, None, "e", "Netherlands", day, None)]
    )
    append_file(data_dir, "financial_records", [(1, "w0", "t", None, None, day)])
    JOBS[name](spark, data_dir, output)
    original_run = runner._run
    hot_key_rows = [(1, f"w{n % 50}", "t", None, Decimal(n), day) for n in range(500)]

    def append_hot_key_rows_and_run(session, writer, folder, _):
        append_file(data_dir, "financial_records", hot_key_rows)
        original_run(session, writer, folder, runner.AVAILABLE_NOW)

    monkeypatch.setattr(runner, "_run", append_hot_key_rows_and_run)
    with counting_actions(spark) as plans:
        result_df = JOBS[name](spark, data_dir, output, TriggerConfig("1 minute"))
    assert any("_left_salt" in plan for plan in plans)
    assert_matches_sql(result_df, JOBS[name], data_dir)
