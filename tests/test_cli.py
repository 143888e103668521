"""Test the command-line interface."""

from datetime import date

import pytest

from driftwork import cli
from driftwork.operators.matrix import Run
from driftwork.plans.migration import matrix_table
from driftwork.streaming.runner import TriggerConfig
from tests.support import collect_sorted_rows


def parse_command(command):
    return cli.build_parser().parse_args(command.split())


def test_options_are_parsed_to_declared_types():
    assert parse_command("matrix_horizon t --horizons 1 2").horizons == [1, 2]
    assert (
        parse_command("merge_late_flows t --store s --no-take-rest").take_rest is False
    )
    assert parse_command("stream_coverage t --store s --pace 5").pace == TriggerConfig(
        files_per_batch=5
    )
    run = parse_command("rating_matrix t --run 4,2022-01-31,2022-06-30").run
    assert run == Run(4, date(2022, 1, 31), date(2022, 6, 30))


def test_job_that_writes_tables_requires_store_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        parse_command("migration_matrix t")
    assert "required: --store" in capsys.readouterr().err


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in parser.format_help()
        assert "--output" in capsys.readouterr().out


def test_cli_refreshes_migration_matrix(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    options = "--start 2022-05-31 --end 2022-07-31 --max-mob 3 --run-id 42".split()
    path_options = [f"--store={tmp_path}/s", f"--output={tmp_path}/o"]
    cli.main(["migration_matrix", sample, *options, *path_options])
    stored_df = matrix_table(spark, f"{tmp_path}/s").read()
    assert max(collect_sorted_rows(stored_df, "run_id", "mob")) == (42, 3)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/o")
    ) == collect_sorted_rows(stored_df)
