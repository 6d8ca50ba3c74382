"""Physical plan checks: no Python in the hot path, pushdown, bounded window groups."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.ml.base import Estimator

from tenure.operators import purchases as P
from tenure.operators import sequences as S
from tenure.plans import cells, landing, modeling, purchases, stores


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [purchases.state_transition_counts, purchases.purchase_latest_versions,
                                 cells.cell_store_replay, cells.lookup_cells,
                                 landing.hashed_token_features, landing.read_libsvm_lines,
                                 landing.purchase_feed_rejects, stores.unit_norm_columns])
def test_no_python_udf(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_landing_folder_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(landing.read_survival_lines(spark, small_dir))
    assert "StringStartsWith(file_name,aft/)" in plan
    assert "ReadSchema: struct<line_id:bigint,file_name:string,line:string>" in plan


def test_sequence_windows_never_group_by_customer(spark, small_dir):
    plan = plan_of(purchases.state_transition_counts(spark, small_dir))
    assert "Window" in plan
    assert "partitionby customer" not in plan.lower()
    assert "hashpartitioning(_blk" in plan


def test_lookups_replay_requested_rows_only_and_once(spark, small_dir, monkeypatch):
    replayed, replay = [], cells.C.replay_cells
    monkeypatch.setattr(cells.C, "replay_cells", lambda writes, *rest: replayed.append(writes) or replay(writes, *rest))
    scans = lambda plan: len(re.findall(r"^\(\d+\) Scan parquet[^\n]*\nOutput \[\d+\]: \[[^\]]*\bseq#", plan, flags=re.MULTILINE))
    answered = plan_of(cells.lookup_cells(spark, small_dir))
    asked = plan_of(replayed[0])
    assert "LeftSemi" in asked and scans(asked) == 1
    assert scans(answered) == 0  # what follows works on the reduced log



@pytest.mark.parametrize("rows", [modeling._libsvm, modeling.hourly_rows])
def test_valid_lines_are_split_once(spark, small_dir, rows):
    assert plan_of(rows(modeling._lines(spark, small_dir))).count("split(line") == 1


@pytest.mark.parametrize("job", [
    modeling.libsvm_tree_rules,
    modeling.glm_libsvm_terms,
    modeling.hourly_split_summary,
    modeling.glm_poisson_hourly,
    modeling.glm_libsvm_residuals,
    modeling.hourly_demand_tree_job,
])
def test_fits_do_not_parse_lines_in_every_pass(spark, small_dir, monkeypatch, job):
    fitted, fit = [], Estimator.fit
    monkeypatch.setattr(Estimator, "fit", lambda self, rows, *rest: fitted.append(plan_of(rows)) or fit(self, rows, *rest))
    job(spark, small_dir)
    assert fitted and all("InMemoryTableScan" in plan for plan in fitted)


def test_last_purchases_need_no_group_per_customer(spark, small_dir):
    sequence = purchases._sequence(spark, small_dir)
    assert "hashpartitioning(customer_id" not in plan_of(S.purchase_plan(sequence))


def test_neighbours_use_more_tasks_for_more_rows(spark):
    rows = spark.range(1000).selectExpr("id % 7 AS k", "id")
    plan = plan_of(S.ordered_neighbours(rows, "k", ["id"], ["id"], block_rows=4))
    assert re.search(r"hashpartitioning\(_blk#\d+L?, 32\)", plan)


def test_forecasts_need_no_group_per_customer(spark, small_dir):
    sequence = purchases._sequence(spark, small_dir)
    forecast = S.next_state_forecast(sequence, S.transition_counts(sequence))
    assert "hashpartitioning(customer_id" not in plan_of(forecast)


def test_current_purchases_use_more_tasks_for_more_rows(spark, small_dir, monkeypatch):
    monkeypatch.setattr(P, "ROWS_PER_TASK", 100)
    log = purchases.read_table(spark, small_dir, "purchases")
    assert re.search(rf"hashpartitioning\(txn_id#\d+L?, {log.count() // 100 + 1}\)", plan_of(P.current_purchases(log)))
