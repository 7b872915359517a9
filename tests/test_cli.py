"""Tests for the command-line interface."""

import shutil

import pandas as pd
import pytest

from riskloom.cli import main
from riskloom.queries.dataset import TABLES, get_table_path
from riskloom.sources.exports import CAMEL_CASE_HEADERS
from riskloom.sources.tables import read_table


@pytest.fixture
def run(spark, small_data, tmp_path, output):
    """Return a CLI runner that expands placeholders such as ``raw_transactions`` to paths."""
    paths = {name: get_table_path(small_data, name) for name in TABLES}
    paths |= {"out": output, "data": small_data}
    csv_sources = {
        "exports.csv": "raw_transactions",
        "meanings.csv": "variable_definitions",
    }
    for name, table in csv_sources.items():
        paths[name] = str(tmp_path / name)
        pd.read_parquet(paths[table]).convert_dtypes().rename(
            columns=CAMEL_CASE_HEADERS
        ).to_csv(paths[name], index=False)
    (tmp_path / "landing").mkdir()
    shutil.copy(paths["exports.csv"], tmp_path / "landing")
    paths["landing"] = str(tmp_path / "landing")

    def resolve_arg(arg: str) -> str:
        prefix, slash, rest = arg.partition("/")
        return paths.get(prefix, prefix) + slash + rest

    return lambda line: main([resolve_arg(arg) for arg in line.split()], spark)


@pytest.mark.parametrize(
    "line, table",
    [
        ("ingest exports.csv out --camel-case", "transactions"),
        ("audit exports.csv out --camel-case", "quarantine"),
        (
            "feature-file exports.csv out --camel-case --snapshot 2019-01-01",
            "customers",
        ),
        ("validate raw_transactions out", "failing_rows"),
        ("profile raw_transactions out", "histograms"),
        ("score raw_transactions model_versions out --version 9", "scores"),
        ("score-features labelled_customers model_versions out", "scores"),
        (
            "score-best labelled_customers labelled_customers model_versions out",
            "scores",
        ),
        ("explain labelled_customers model_versions out", "explanations"),
        ("drift scoring_requests labelled_customers model_versions out", "drift"),
        ("evidence labelled_customers out", "bins"),
        ("scorecard labelled_customers out", "points"),
        ("profile-csv meanings.csv out", "top_categories"),
        ("features raw_transactions out --key account_id --iso-times", "features"),
        (
            "answer scoring_requests model_versions out --model customer_risk_trial",
            "responses",
        ),
        ("refresh raw_transactions transaction_feed monday out", "customers"),
        ("watch-exports landing out --camel-case", "transactions"),
        ("serve scoring_requests model_versions out", "responses"),
        ("monitor scoring_requests model_versions out", "hours"),
        ("track-customers raw_transactions out", "customers"),
        ("profile-feed transaction_feed out", "profile"),
        ("alert raw_transactions transaction_feed out", "alerts"),
    ],
)
def test_command_writes_output_table(spark, run, output, line, table):
    assert run(line) == 0
    assert not read_table(spark, f"{output}/{table}").isEmpty()


def test_rerun_supersedes_previous_output(run, capsys):
    for _ in range(2):
        run("ingest exports.csv out")
    assert run("superseded out/transactions") == 0
    assert capsys.readouterr().out.endswith("transactions/v00000001.full\n")


def test_pipeline_stages_run_individually(spark, run, output):
    assert run("ingest exports.csv out/loaded --camel-case") == 0
    assert run("features out/loaded/transactions out/built") == 0
    assert run("to-csv out/built/features out/as_csv") == 0
    assert run("label out/as_csv out/loaded/transactions out/labels") == 0
    assert "is_high_risk" in read_table(spark, f"{output}/labels/labelled").columns
    assert run("label-file out/as_csv out/built/customers out/ready out/labels") == 0
    assert spark.read.csv(f"{output}/ready", header=True).columns[-1] == "is_high_risk"


@pytest.mark.parametrize(
    "line, shown",
    [
        ("queries", "customer_rfm: How recently"),
        ("query label_prevalence data", "high_risk_percent"),
        ("describe meanings.csv raw_transactions", "present_rows"),
    ],
)
def test_command_prints_result(run, capsys, line, shown):
    assert run(line) == 0
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, message",
    [
        ("run out/nothing out", "no input"),
        ("train out/nothing out --leave-out recency", "no input"),
        ("query nothing data", "no query"),
        (
            "track-risk raw_transactions transaction_feed model_versions out",
            "preprocessor",
        ),
    ],
)
def test_failed_command_prints_error_and_exits_nonzero(run, capsys, line, message):
    assert run(line) == 1
    assert message in capsys.readouterr().err
