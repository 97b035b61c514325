"""Command-line interface: ``python -m audiencemill <command>``."""

from __future__ import annotations

import argparse
import logging
import sys
import time
from collections.abc import Sequence
from datetime import datetime
from logging.handlers import RotatingFileHandler
from pathlib import Path

from audiencemill.catalog import JOBS, get_job_description, writes_output, has_parameter
from audiencemill.jobs.extract.from_csv import run_extract
from audiencemill.jobs.intake.mixed_layouts import combine_files
from audiencemill.jobs.intake.normalise import normalise_csv
from audiencemill.plans.spec import ExtractSpec, standard_spec
from audiencemill.session import get_or_create_session
from audiencemill.sources.csv_editions import get_current_edition
from audiencemill.sources.files import check_no_path_overlap, iter_entries, is_folder
from audiencemill.sources.tables import publish_table
from audiencemill.streaming.csv_extract import run_csv_stream
from audiencemill.streaming.runner import AVAILABLE_NOW, TriggerConfig

log = logging.getLogger("audiencemill")

_LOG_MAX_BYTES = 5_000_000
_LOG_BACKUP_COUNT = 5
# Maps job-specific parameters to the CLI flags that set them.
_JOB_OPTIONS = {
    "countries": "--countries",
    "cut_offs": "--cut_offs",
    "label": "--label",
    "predicate": "--predicate",
    "pace": "--every",
    "secret": "--secret_file",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 for path or configuration errors."""
    options = _build_parser().parse_args(argv)
    handlers = _build_log_handlers(options.log_file)
    log.setLevel(logging.INFO)
    for handler in handlers:
        log.addHandler(handler)
    try:
        options.command(options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    finally:
        for handler in handlers:
            log.removeHandler(handler)
            handler.close()
    return 0


def _handle_extract(options: argparse.Namespace) -> None:
    run_extract(
        get_or_create_session(options.master),
        options.clients_file,
        options.financials_file,
        options.countries,
        options.output,
        _load_spec(options),
        options.single_file,
        staged=options.staged,
        as_edition=options.as_edition,
    )


def _handle_normalise(options: argparse.Namespace) -> None:
    normalise_csv(
        get_or_create_session(options.master),
        options.source,
        options.output,
        single_file=options.single_file,
        sep=options.separator,
        multiLine=options.multi_line,
    )


def _handle_combine(options: argparse.Namespace) -> None:
    spark = get_or_create_session(options.master)
    combine_files(
        spark, options.source, options.output, dict(options.alias), options.label
    )


def _handle_verify(options: argparse.Namespace) -> None:
    edition = get_current_edition(
        get_or_create_session(options.master), options.editions
    )
    edition.verify()
    log.info("%s is intact", edition.folder)


def _handle_watch(options: argparse.Namespace) -> None:
    run_csv_stream(
        get_or_create_session(options.master),
        options.clients_file,
        options.financials_folder,
        _load_spec(options).selecting(options.countries),
        options.output,
        options.pace or AVAILABLE_NOW,
    )


def _load_spec(options: argparse.Namespace) -> ExtractSpec:
    return ExtractSpec.from_yaml(*options.config) if options.config else standard_spec()


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    option_values = {name: getattr(options, name) for name in _JOB_OPTIONS}
    job_kwargs = {
        name: value for name, value in option_values.items() if value is not None
    }
    unsupported_flags = [
        _JOB_OPTIONS[name] for name in job_kwargs if not has_parameter(job, name)
    ]
    if unsupported_flags:
        raise ValueError(f"{options.job} does not take {', '.join(unsupported_flags)}")

    spark = get_or_create_session(options.master)
    if not is_folder(spark, options.data):
        raise FileNotFoundError(f"No folder of tables at {options.data}")
    if options.output:
        tables = [
            name
            for name in iter_entries(spark, options.data)
            if name.endswith(".parquet")
        ]
        check_no_path_overlap(
            spark, options.output, [f"{options.data}/{name}" for name in tables]
        )

    if writes_output(job):
        result_df = job(spark, options.data, output=options.output, **job_kwargs)
    else:
        result_df = job(spark, options.data, **job_kwargs)
        if options.output:
            result_df = publish_table(result_df, options.output)
    result_df.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:28}{get_job_description(job)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="audiencemill", description=__doc__)
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common_args.add_argument(
        "--log_file", help="also log to this local file, which is rotated"
    )
    input_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    input_args.add_argument(
        "--clients_file", required=True, help="CSV file, folder or glob"
    )
    input_args.add_argument(
        "--countries", required=True, nargs="*", help="matched exactly"
    )
    input_args.add_argument(
        "--config", nargs="+", help="YAML files with the columns and renames"
    )
    trigger_args = argparse.ArgumentParser(add_help=False)
    trigger_args.add_argument(
        "--every",
        dest="pace",
        type=TriggerConfig,
        metavar="INTERVAL",
        help="keep a stream running, with a batch every INTERVAL such as '1 minute'",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", required=True, help="folder; earlier output is replaced"
    )
    output_args.add_argument(
        "--single_file", action="store_true", help="write one part file"
    )
    label_args = argparse.ArgumentParser(add_help=False)
    label_args.add_argument(
        "--label", help="name of an edition, which a rerun does not write again"
    )
    subparsers = parser.add_subparsers(required=True)

    extract = subparsers.add_parser(
        "extract", parents=[input_args, output_args], help="build the extract"
    )
    extract.add_argument(
        "--financials_file", required=True, help="CSV file, folder or glob"
    )
    extract.add_argument(
        "--staged",
        action="store_true",
        help="store the parsed inputs first, so that ids with many rows on both sides are split",
    )
    extract.add_argument(
        "--as_edition",
        action="store_true",
        help="keep earlier output, and release the extract as the next checked edition",
    )
    extract.set_defaults(command=_handle_extract)

    normalise = subparsers.add_parser(
        "normalise",
        parents=[common_args, output_args],
        help="rewrite CSV files with inferred types, in UTC",
    )
    normalise.add_argument("--source", required=True, help="CSV file, folder or glob")
    normalise.add_argument(
        "--separator", default=",", help="between the source's fields"
    )
    normalise.add_argument(
        "--multi_line", action="store_true", help="fields may hold line breaks"
    )
    normalise.set_defaults(command=_handle_normalise)

    combine = subparsers.add_parser(
        "combine",
        parents=[common_args, label_args],
        help="join CSV files of differing layouts by name",
    )
    combine.add_argument("--source", required=True, help="CSV file, folder or glob")
    combine.add_argument(
        "--output", required=True, help="folder for the rows and rejected lines"
    )
    combine.add_argument(
        "--alias",
        nargs=2,
        action="append",
        default=[],
        metavar=("OTHER", "NAME"),
        help="read the column OTHER as NAME; may be given several times",
    )
    combine.set_defaults(command=_handle_combine)

    verify = subparsers.add_parser(
        "verify", parents=[common_args], help="check the current CSV edition"
    )
    verify.add_argument("editions", help="folder that holds the editions")
    verify.set_defaults(command=_handle_verify)

    watch = subparsers.add_parser(
        "watch", parents=[input_args, trigger_args], help="extract new CSV files"
    )
    watch.add_argument(
        "--financials_folder", required=True, help="where the CSV files arrive"
    )
    watch.add_argument(
        "--output", required=True, help="folder for the table and its progress"
    )
    watch.set_defaults(command=_handle_watch)

    run = subparsers.add_parser(
        "run",
        parents=[common_args, trigger_args, label_args],
        help="run a job on stored tables",
    )
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that 'jobs' lists"
    )
    run.add_argument("--data", required=True, help="folder that holds <table>.parquet")
    run.add_argument(
        "--output", help="folder for the result and the job's own progress"
    )
    run.add_argument(
        "--countries", nargs="*", help="in place of the campaign's countries"
    )
    run.add_argument("--predicate", help="SQL condition for filter_expression")
    run.add_argument(
        "--cut_offs",
        nargs="+",
        type=_parse_cut_off,
        metavar="TIME",
        help="ISO times for client_extract_incremental to catch up to; 'rest' takes all rows left",
    )
    run.add_argument(
        "--secret_file",
        dest="secret",
        type=_read_secret,
        metavar="FILE",
        help="local file that holds the secret for pseudonymised_extract",
    )
    run.set_defaults(command=_run)

    jobs = subparsers.add_parser("jobs", parents=[common_args], help="list the jobs")
    jobs.set_defaults(command=_list_jobs)
    return parser


def _parse_cut_off(text: str) -> datetime | None:
    if text == "rest":
        return None
    cut_off = datetime.fromisoformat(text)
    if cut_off.tzinfo:
        raise argparse.ArgumentTypeError(
            "the datasets' times have no zone, so give none"
        )
    return cut_off


def _read_secret(path: str) -> str:
    """Read the secret from a file, since command-line arguments are visible to all local users."""
    try:
        return Path(path).read_text(encoding="utf-8").strip()
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_log_handlers(log_file: str | None) -> list[logging.Handler]:
    handlers: list[logging.Handler] = [logging.StreamHandler(sys.stderr)]
    if log_file:
        Path(log_file).parent.mkdir(parents=True, exist_ok=True)
        handlers.append(
            RotatingFileHandler(
                log_file, maxBytes=_LOG_MAX_BYTES, backupCount=_LOG_BACKUP_COUNT
            )
        )
    formatter = logging.Formatter(
        "%(asctime)sZ %(levelname)s %(message)s", "%Y-%m-%dT%H:%M:%S"
    )
    formatter.converter = time.gmtime
    for handler in handlers:
        handler.setFormatter(formatter)
    return handlers
