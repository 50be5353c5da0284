"""The fraud model on labelled payments, and checks that have to stop a job."""

import os

import pytest

from facetflow.operators.quality import CheckFailed, enforce, not_empty, run_checks
from facetflow.plans import facts, fraud
from facetflow.plans.payments import payments_once
from facetflow.sinks.tables import read_current

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_fraud_model(spark, tmp_path):
    payments = payments_once(spark, TABLES)
    _, auc, features = fraud.train_fraud_model(spark, payments, str(tmp_path / "model"))
    assert auc >= 0.75
    scored = fraud.fraud_model_score(spark, TABLES, str(tmp_path / "model"))
    rows = scored.selectExpr("count(*) n", "count(distinct txn_id) ids", "min(probability) low", "max(probability) high").first()
    assert rows.n == rows.ids == features.count() and 0 <= rows.low <= rows.high <= 1


def test_refresh_reports_its_input(spark, tmp_path, capsys):
    result = facts.state_color_refresh(spark, TABLES, target=str(tmp_path / "totals"))
    printed = capsys.readouterr().out
    assert "count_raw string" in printed and "lines:" in printed and "state 1. " in printed
    assert result.where("facet = 'state'").count() == read_current(spark, str(tmp_path / "totals/state_totals")).count()


def test_an_empty_table_stops_the_job(spark):
    report = run_checks(spark.createDataFrame([], "state string"), [not_empty()])
    with pytest.raises(CheckFailed):
        enforce(report, rules=("not_empty",))
