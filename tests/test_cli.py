"""Tests for the command-line interface."""

import inspect
from datetime import UTC, datetime
from pathlib import Path

import pytest

from reachtally.cli import build_parser, main
from reachtally.jobs import discover_jobs
from tests.rows import make_activity, day
from tests.support import collect_sorted


def test_each_job_has_subcommand_with_defaults_and_required_dates(capsys):
    parser = build_parser()
    for name, job in discover_jobs().items():
        params = list(inspect.signature(job).parameters.values())[2:]
        date_params = [
            param for param in params if "datetime.date" in repr(param.default)
        ]
        date_args = [
            f"--{param.name.replace('_', '-')}=2030-01-01" for param in date_params
        ]
        options = vars(parser.parse_args([name, "tables", *date_args]))
        assert options["job"] is job and name in parser.format_help()
        for param in params:
            assert (options.get(param.name, param.default) != param.default) == (
                param in date_params
            )
        if date_params:
            with pytest.raises(SystemExit):
                parser.parse_args([name, "tables", *date_args[1:]])
            assert (
                f"required: {date_args[0].partition('=')[0]}" in capsys.readouterr().err
            )


def test_today_resolves_to_current_utc_date():
    start_date = datetime.now(UTC).date()
    options = build_parser().parse_args(
        ["daily_report", "tables", "--run-date", "today"]
    )
    assert start_date <= options.run_date <= datetime.now(UTC).date()


def test_runs_job_with_given_dates_rules_and_paths(spark, tables, output_dir):
    data_dir = tables(activities=[make_activity("2024-09-03 09:00", campaign="Retail")])
    job_args = ["--run-dates", "2024-09-04", "--campaign-words", "Retail", "Travel"]
    output_args = ["--output-dir", output_dir, "--save", f"{output_dir}/result"]
    main(["scheduled_monitoring", data_dir, *job_args, *output_args])
    saved_df = spark.read.parquet(f"{output_dir}/result")
    assert collect_sorted(saved_df) == [
        (day("2024-09-04"), "daily", 1, 0, 1, 0, 0, 0, 0)
    ]
    assert Path(output_dir, "reports/daily/2024-09-04/000000001.txt").exists()


def test_rejects_invalid_date_before_running_job(capsys):
    with pytest.raises(SystemExit):
        main(["daily_report", "tables", "--run-date", "2024-02-30"])
    assert "--run-date" in capsys.readouterr().err
