"""Tests for the command-line interface."""

import pytest

from mapseam.cli import main


def test_help_lists_the_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "stream_road_upserts" in capsys.readouterr().out


def test_exit_code_reflects_job_success_or_failure(
    spark, scene, output, tmp_path, capsys
):
    report_path = str(tmp_path / "report")
    assert main(["backup_layers", scene, output, "--save-as", report_path]) == 0
    assert spark.read.parquet(report_path).select("backup_name").distinct().count() == 6
    assert main(["backup_layers", scene, output]) == 1
    assert "backups exist" in capsys.readouterr().err
