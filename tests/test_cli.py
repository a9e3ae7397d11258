"""End-to-end tests for the CLI jobs and their output files."""

import pandas as pd
import pytest
from pyspark.sql.functions import concat, lit

from tests.support import load_clean_history
from tillcast.cli import main
from tillcast.sources.result_tables import read_result

INPUTS = {
    "history": "store_history",
    "horizon": "horizon_days",
    "stores": "store_profiles",
    "forecasts": "issued_forecasts",
    "uploads": "upload_lines",
}


@pytest.fixture
def run(spark, odd_dir):
    def run_job(job: str, inputs: str, *extra_args) -> None:
        input_args = [
            f"--{name}={odd_dir}/{INPUTS[name]}.parquet" for name in inputs.split()
        ]
        main([job, *input_args, *map(str, extra_args)])

    return run_job


@pytest.mark.parametrize(
    ("job", "inputs", "results"),
    [
        (
            "inspect",
            "history horizon stores",
            "columns.csv store_history_preview.csv store_profiles_preview.csv",
        ),
        ("training-rows", "history stores", "training_rows row_counts.csv"),
        ("export", "forecasts", "daily_forecast.csv weekly_summary.csv"),
        ("advise", "history forecasts", "advice.csv"),
        ("ingest", "uploads", "accepted quarantine"),
        (
            "follow-reports",
            "history stores forecasts",
            "latest_reports area_totals next_day_features mape_alerts",
        ),
        ("follow-requests", "history horizon", "predictions checkpoint"),
    ],
)
def test_job_creates_output_directory_and_results(run, tmp_path, job, inputs, results):
    run(job, inputs, "--output", tmp_path / "new")
    assert set(results.split()) <= {path.name for path in (tmp_path / "new").iterdir()}


def test_exploration_writes_sorted_series_and_prints_reports(
    run, odd_dir, tmp_path, capsys
):
    run("explore", "history", "--output", tmp_path)
    daily = pd.read_csv(tmp_path / "daily_sales.csv")
    training = pd.read_csv(tmp_path / "training_series.csv")
    assert (
        daily.trade_date.is_monotonic_increasing
        and daily.total_sales.sum() == load_clean_history(odd_dir).sales.sum()
    )
    assert (
        training.values.tolist()
        == daily.loc[
            daily.split == "train", ["trade_date", "total_sales"]
        ].values.tolist()
    )
    assert "missing_sales" in capsys.readouterr().out


def test_rerun_overwrites_feature_table_partitioned_by_split(
    run, spark, odd_dir, tmp_path
):
    for _ in range(2):
        run("features", "history stores", "--output", tmp_path)
    table = read_result(spark, str(tmp_path / "features"))
    assert table.count() == len(load_clean_history(odd_dir))
    assert {path.split("/")[-2] for path in table.inputFiles()} == {
        "split=train",
        "split=valid",
    }


def test_train_score_select_model_and_retrain_jobs(run, tmp_path, capsys):
    run("train", "history stores", "--model", tmp_path / "model")
    run(
        "score",
        "horizon stores",
        "--model",
        tmp_path / "model",
        "--output",
        tmp_path / "scored",
    )
    run(
        "select-model",
        "history horizon stores",
        "--output",
        tmp_path / "chosen",
        "--models",
        "seasonal",
        "linear",
    )
    run("retrain", "history", "--output", tmp_path / "weekly", "--origin", "2020-12-13")
    assert (tmp_path / "scored" / "horizon_predictions").exists()
    assert set(
        pd.read_csv(tmp_path / "chosen" / "model_comparison.csv").model_name
    ) == {"seasonal", "linear"}
    assert "run_mape" in capsys.readouterr().out


def test_retraining_uses_merged_history(run, spark, tmp_path):
    run("merge", "history uploads", "--output", tmp_path / "merged")
    run(
        "retrain",
        "",
        "--history",
        tmp_path / "merged",
        "--output",
        tmp_path / "weekly",
        "--origin",
        "2020-12-13",
    )
    predictions = read_result(spark, str(tmp_path / "weekly" / "predictions"))
    assert (
        predictions.where("store_id = 1 AND trade_date = DATE '2020-12-19'")
        .first()
        .sales
        == 8
    )


def test_string_store_ids_are_accepted_only_if_consistent_across_inputs(
    run, spark, odd_dir, tmp_path, capsys
):
    string_id_args = []
    for name in ("history", "horizon", "stores"):
        df = spark.read.parquet(f"{odd_dir}/{INPUTS[name]}.parquet")
        df.withColumn("store_id", concat(lit("B"), "store_id")).write.parquet(
            str(tmp_path / name)
        )
        string_id_args.append(f"--{name}={tmp_path / name}")
    run(
        "select-model",
        "",
        *string_id_args,
        "--output",
        tmp_path,
        "--models",
        "seasonal",
        "linear",
    )
    run(
        "retrain", "", string_id_args[0], "--output", tmp_path, "--origin", "2020-12-13"
    )
    for table in ("horizon_predictions", "predictions"):
        assert (
            read_result(spark, str(tmp_path / table))
            .where("store_id = 'B1' AND predicted >= 0")
            .count()
            > 0
        )

    with pytest.raises(SystemExit):
        run("features", "stores", string_id_args[0], "--output", tmp_path)
    assert "numbers in one input but text in another" in capsys.readouterr().err


def test_query_job_writes_result_and_requires_qualified_name(
    run, spark, odd_dir, tmp_path
):
    run(
        "query",
        "",
        "--name",
        "patterns.weekday_profile",
        "--data",
        odd_dir,
        "--output",
        tmp_path,
    )
    assert read_result(spark, str(tmp_path / "weekday_profile")).count() == 7
    with pytest.raises(SystemExit):
        run(
            "query",
            "",
            "--name",
            "weekday_profile",
            "--data",
            odd_dir,
            "--output",
            tmp_path,
        )


def test_invalid_input_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        (tmp_path / "history.csv").write_text("Store,Date\n1,2020-01-01\n")
        run("explore", "", "--history", tmp_path / "history.csv", "--output", tmp_path)
    assert (
        exc_info.value.code == 1
        and "lacks the columns ['sales']" in capsys.readouterr().err
    )
