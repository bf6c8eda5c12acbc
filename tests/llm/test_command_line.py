"""Tests for running jobs from the command line."""

from meterline.llm import jobs
from meterline.llm.__main__ import main
from tests.llm.corpus import to_sorted_tuples


def test_writes_output_and_refuses_to_overwrite(spark, small, tmp_path, capsys):
    args = ["url_verdicts", small, f"{tmp_path}/verdicts"]
    assert main(args) == 0
    assert main(args) == 1
    assert "exists already" in capsys.readouterr().err
    assert to_sorted_tuples(spark.read.parquet(args[-1])) == to_sorted_tuples(
        jobs.url_verdicts(spark, small)
    )


def test_reports_missing_input_path(spark, tmp_path, capsys):
    assert main(["token_counts", str(tmp_path), f"{tmp_path}/counts"]) == 1
    assert "documents.parquet does not exist" in capsys.readouterr().err
