"""Test that the CLI exposes every job and its parameters."""

import datetime as dt

import pytest

from stockflow import cli
from tests.support import JOBS


def run_cli(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args(map(str, args)))


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for job in JOBS:
        with pytest.raises(SystemExit) as exit_info:
            parser.parse_args([job, "--help"])
        assert exit_info.value.code == 0
        assert "--source" in capsys.readouterr().out


def test_prints_result_to_stdout(spark, small, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    cli.main(["low_stock_alerts", "--source", small])
    assert "STOCKOUT" in capsys.readouterr().out


def test_streaming_job_accepts_source_target_and_checkpoint_paths(
    spark, small, tmp_path
):
    path_args = [
        "--source",
        small,
        "--target",
        tmp_path / "t",
        "--progress",
        tmp_path / "p",
    ]
    run_cli(spark, "current_movements", *path_args, "--max-files", 1)
    assert (tmp_path / "t" / "ledger").exists()
    assert (tmp_path / "p" / "ledger" / "commits" / "0").exists()
