"""Tests for tracked runs, backtests and the downstream jobs that consume their output."""

import json

import numpy as np
import pytest

from shelfcast.plans import (
    evaluation,
    forecasting,
    monitoring,
    releases,
    scoring,
    tracking,
)
from shelfcast.sources import filesystem
from shelfcast.sources.schemas import SERIES_KEYS, InputError
from shelfcast.sources.store import TableStore
from tests import planted
from tests.tables import (
    day,
    parse_timestamp,
    collect_sorted_rows,
    make_sales_history_rows,
    write_tables,
)

N_DAYS = 1250
SALES = planted.make_additive_series(N_DAYS)
DAYS = planted.make_dates(N_DAYS)


def test_published_runs_feed_scoring_promotion_drift_and_lineage_audit(
    spark, inputs, output
):
    input_dir = write_tables(
        inputs,
        sales_history=make_sales_history_rows(
            planted.START_DATE, {(1, "A"): SALES, (2, "flat"): [3] * 9}
        ),
        forecast_requests=[(1, DAYS[-1], 1, "A", 0)],
    )

    (run,) = tracking.run_tracked_training(spark, input_dir, output).collect()

    expected_yhat, _ = planted.reference_additive_fit(DAYS, SALES, 1000)
    assert (run.run_id, run.train_end, run.n_train, run.n_test) == (
        1,
        DAYS[999],
        1000,
        250,
    )
    assert run.test_rmse == pytest.approx(
        np.sqrt(np.mean((SALES - expected_yhat)[1000:] ** 2)), rel=0.01
    )
    assert json.loads(run.params)["seasonality_mode"] == "additive"
    source_dirs = [output, input_dir]
    assert collect_sorted_rows(
        scoring.score_forecast_requests(spark, source_dirs), "run_id", "yhat"
    ) == [(1, pytest.approx(expected_yhat[-1], abs=0.05))]
    promoted_df = releases.run_promotion(spark, input_dir, output)
    assert collect_sorted_rows(promoted_df, "run_id", "stage") == [(1, "Production")]
    assert collect_sorted_rows(
        releases.production_lineage_audit(spark, output), "problem"
    ) == [("none",)]
    write_tables(
        inputs,
        prediction_log=[
            (1, parse_timestamp("2023-09-01 20:00"), 1, 1, "A", 50.0, 200.0)
        ],
    )
    drift_df = monitoring.monitor_model_drift(spark, source_dirs)
    assert collect_sorted_rows(drift_df, "run_id", "retrain") == [(1, True)]
    monitoring.run_retraining(spark, source_dirs, output, code_version="v2")
    assert collect_sorted_rows(
        scoring.score_forecast_requests(spark, source_dirs), "run_id"
    ) == [(2,)]


@pytest.mark.parametrize(
    "job", [forecasting.run_model_fit, forecasting.run_grid_search]
)
def test_model_fitted_with_code_version_scores_requests(spark, inputs, output, job):
    input_dir = write_tables(
        inputs,
        sales_history=make_sales_history_rows(
            planted.START_DATE, {(1, "A"): SALES, (2, "flat"): [3] * 9}
        ),
        forecast_requests=[(1, DAYS[1000], 1, "A", 0)],
    )

    job(spark, input_dir, output, keys=SERIES_KEYS, code_version="v1")

    store = TableStore(spark, output)
    source_dirs = [output, input_dir]
    assert collect_sorted_rows(
        store.read("model_runs"), "run_id", "family", "code_version"
    ) == [(1, "A", "v1")]
    expected_yhat, _ = planted.reference_additive_fit(DAYS, SALES, 1000)
    predictions_df = scoring.score_forecast_requests(spark, source_dirs)
    assert collect_sorted_rows(predictions_df, "run_id", "yhat") == [
        (1, pytest.approx(expected_yhat[1000], rel=0.05))
    ]
    recorded_rmse = store.read("models").filter("family = 'A'").first().test_rmse
    metrics_df = evaluation.holdout_metrics(spark, source_dirs)
    assert collect_sorted_rows(metrics_df, "n_days", "rmse") == [
        (250, pytest.approx(recorded_rmse))
    ]


def test_store_level_models_cannot_be_recorded_as_runs(spark, inputs, output):
    with pytest.raises(InputError, match="store_nbr and family"):
        forecasting.run_grid_search(spark, str(inputs), output, code_version="v1")


def test_drift_monitor_loads_baselines_from_new_training_runs(spark, inputs, output):
    for run_id in (1, 2):
        prediction = (
            run_id,
            parse_timestamp("2023-09-01 20:00"),
            run_id,
            1,
            "A",
            50.0,
            54.0,
        )
        baseline = run_id, 2.0 * run_id, 2.0 * run_id
        input_dir = write_tables(
            inputs, prediction_log=[prediction], baselines=[baseline]
        )
        drift_df = monitoring.run_drift_monitor(spark, input_dir, output)
    assert collect_sorted_rows(drift_df, "baseline_mae", "retrain") == [
        (2.0, True),
        (4.0, False),
    ]


def test_tracked_training_is_idempotent_and_preserves_existing_runs(
    spark, inputs, output, monkeypatch
):
    def train():
        runs_df = tracking.run_tracked_training(
            spark, input_dir, output, train_share=0.5
        )
        return collect_sorted_rows(runs_df, "run_id", "horizon_days", "data_version")

    def fail_write(*_):
        raise RuntimeError("stopped")

    input_dir = write_tables(
        inputs,
        sales_history=make_sales_history_rows(
            planted.START_DATE, {(1, "A"): SALES[:40]}
        ),
        model_runs=[
            (
                7,
                "arima",
                1,
                "A",
                parse_timestamp("2020-01-01 08:00"),
                "FAILED",
                *[None] * 4,
            )
        ],
        run_predictions=[(90, DAYS[0], "test", 1.0)],
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(filesystem, "write_text", fail_write)
        train()
    (first_run,) = train()
    assert first_run[:2] == (91, 20) and train() == [first_run]

    write_tables(inputs, sales_history=[(99, DAYS[3], 1, "A", 1.0, 0)])
    (second_run,) = train()
    assert second_run[0] == 92 and second_run[2] != first_run[2]
    store = TableStore(spark, output)
    assert collect_sorted_rows(store.read("model_runs"), "run_id") == [
        (7,),
        (91,),
        (92,),
    ]
    assert store.read("run_predictions").count() == 1 + 2 * 40
