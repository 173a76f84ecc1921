"""Test the command-line interface."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from foresift import cli
from foresift.sources.delimited import write_csv
from foresift.sources.inputs import load_table


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)
    return lambda command: cli.main(command.split())


def test_options_are_derived_from_job_parameters():
    def parse(command):
        return cli.build_parser().parse_args(command.split())

    slice_args = parse("price_date_slice --days 2017-06-01 --symbols A B")
    assert (slice_args.days, slice_args.symbols) == ([date(2017, 6, 1)], ["A", "B"])
    search_args = parse(
        'campaign_grid_search_job --grid {"rate":[0.1]} --n-folds 3 --output out'
    )
    assert (search_args.grid, search_args.n_folds, search_args.rounds) == (
        {"rate": [0.1]},
        3,
        None,
    )
    assert parse("campaign_features --no-hindsight").hindsight is False
    assert parse("credit_csv_ingest --output out --no-multi-line").multi_line is False
    assert "stream_price_macd" in cli.build_parser().format_help()


def test_writes_predictions_from_csv_inputs_and_refuses_to_overwrite(
    spark, run, sample_dir, tmp_path
):
    campaigns_df = load_table(spark, sample_dir, "campaigns")
    test_df = campaigns_df.filter("split = 'test'").drop("split", "final_status")
    write_csv(campaigns_df.filter("split = 'train'").drop("split"), f"{tmp_path}/train")
    write_csv(test_df, f"{tmp_path}/test")
    options = ("train", "test", "output", "result")
    path_args = " ".join(f"--{name} {tmp_path}/{name}" for name in options)
    run(f"campaign_naive_bayes_job {path_args}")
    predictions_df = spark.read.csv(f"{tmp_path}/output/predictions.csv", header=True)
    assert predictions_df.columns == ["project_id", "final_status"]
    assert (
        predictions_df.count()
        == spark.read.parquet(f"{tmp_path}/result").count()
        == test_df.count()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run(f"campaign_naive_bayes_job {path_args}")


def test_upsert_can_be_rerun_and_prints_result(run, sample_dir, tmp_path, capsys):
    for _ in range(2):
        run(f"catalog_export_upsert --tables {sample_dir} --output {tmp_path}")
    assert capsys.readouterr().out.count("supplier_id") == 2
