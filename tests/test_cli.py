"""Tests for the command-line interface."""

import logging

import pyarrow.parquet as pq
import pytest

from meterline.catalog import jobs
from meterline.cli import main
from meterline.plans import demand
from meterline.sources.stored_table import read_stored
from tests.support import assert_matches_sql, column

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def published_file(small, tmp_path):
    """Write a single file in a city's published format: mixed-case column names and no trip IDs."""
    renames = {
        "vendorid": "VendorID",
        "ratecodeid": "RatecodeID",
        "pulocationid": "PULocationID",
        "dolocationid": "DOLocationID",
    }
    trips = pq.read_table(f"{small}/raw_trips.parquet").drop_columns("trip_id")
    pq.write_table(trips.rename_columns(renames), tmp_path / "january.parquet")
    return f"{tmp_path}/january.parquet"


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs())


def test_report_logs_equation_verdict_and_examples(published_file, caplog):
    with caplog.at_level(logging.INFO, "meterline"):
        assert main(["fare_model_report", published_file]) == 0
    assert "* miles" in caplog.text
    assert "Verdict: good" in caplog.text
    assert caplog.text.count("Example:") == 5


def test_full_analysis_runs_on_single_file(published_file, tmp_path, capsys):
    assert (
        main(["full_analysis_run", published_file, "--output", f"{tmp_path}/out"]) == 0
    )
    assert "train_fare_model" in capsys.readouterr().out
    assert (tmp_path / "out/predictions_csv/_SUCCESS").exists()


def test_output_option_writes_result(spark, small, tmp_path):
    assert main(["hourly_demand", small, "--output", str(tmp_path)]) == 0
    stored_df = read_stored(spark, f"{tmp_path}/hourly_demand")
    assert_matches_sql(stored_df, demand.hourly_demand, small)


def test_stored_histogram_preserves_bin_order(spark, small, tmp_path):
    assert main(["fare_histogram", small, "--output", str(tmp_path)]) == 0
    assert column(read_stored(spark, f"{tmp_path}/fare_histogram"), "bin") == list(
        range(50)
    )


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    assert main(["fare_model_report", f"{tmp_path}/nothing.parquet"]) == 1
    assert (
        f"error: Input {tmp_path}/nothing.parquet does not exist"
        in capsys.readouterr().err
    )
