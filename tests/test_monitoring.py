import datetime

import numpy as np
import pytest

from shelfcast.plans import monitoring
from shelfcast.plans.common_sql import PCT_ERROR, LOGGED_PREDICTIONS
from shelfcast.sources.store import TableStore
from tests import planted
from tests.sql_check import assert_quantile_within_tolerance, run_sql
from tests.tables import (
    day,
    parse_timestamp,
    collect_sorted_rows,
    make_sales_history_rows,
    write_tables,
)

NOON = parse_timestamp("2024-06-03 12:00")


def run(run_id, family):
    return run_id, "additive", 1, family, NOON, "FINISHED", None, None, None, None


def test_drift_thresholds_are_exclusive_and_saved_baselines_are_reused(
    spark, inputs, output
):
    live_errors = {1: 10.0, 2: 10.5, 3: 12.0, 4: 26.0, 5: 25.0}
    input_dir = write_tables(
        inputs,
        sales_history=make_sales_history_rows("2024-05-01", {(1, "A"): [100]}),
        model_runs=[run(run_id, "A") for run_id in live_errors],
        run_predictions=[
            (run_id, day("2024-05-01"), "train", 92.0) for run_id in (1, 2, 3, 4)
        ],
        prediction_log=[
            (run_id, NOON, run_id, 1, "A", 100.0, 100 + error)
            for run_id, error in live_errors.items()
        ],
    )
    report_df = monitoring.run_drift_monitor(spark, input_dir, output)
    assert collect_sorted_rows(
        report_df, "run_id", "n_alerts", "status", "severity", "retrain"
    ) == [
        (1, 0, "Stable", "none", False),
        (2, 0, "Drift Detected", "low", False),
        (3, 0, "Drift Detected", "low", False),
        (4, 1, "Drift Detected", "high", True),
        (5, 0, "No Baseline", "none", False),
    ]
    assert collect_sorted_rows(
        TableStore(spark, output).read("alerts"), "point_id"
    ) == [(4,)]

    write_tables(inputs, sales_history=[(99, day("2024-05-01"), 1, "A", 500.0, 0)])
    strict_report_df = monitoring.run_drift_monitor(
        spark, input_dir, output, threshold=0.1
    )
    assert collect_sorted_rows(
        strict_report_df.where("run_id = 1"), "baseline_mae", "severity"
    ) == [(8.0, "high")]


def test_retraining_uses_history_and_logged_actuals_without_filling_gap(
    spark, inputs, output
):
    sales = planted.make_additive_series(560)
    logged_offsets = [499, *range(530, 560)]

    def make_log_row(offset, family, y):
        ts = datetime.datetime.combine(
            day(planted.START_DATE, offset), datetime.time(20)
        )
        return ts, {"DRIFTING": 1, "STABLE": 2, "FLAT": 3}[family], 1, family, y, 100.0

    log_rows = [
        make_log_row(i, "DRIFTING", sales[i] + 60 + delta)
        for i in logged_offsets
        for delta in (-5, 5)
    ]
    log_rows += [make_log_row(530, "STABLE", 100.0), make_log_row(0, "FLAT", 7.0)]
    series = {
        (1, "DRIFTING"): sales[:500],
        (1, "STABLE"): sales[:500],
        (1, "FLAT"): [sales[0]],
    }
    input_dir = write_tables(
        inputs,
        sales_history=make_sales_history_rows(planted.START_DATE, series),
        model_runs=[run(1, "DRIFTING"), run(2, "STABLE"), run(3, "FLAT")],
        run_predictions=[
            (run_id, day(planted.START_DATE), "train", sales[0] + 1)
            for run_id in (1, 2, 3)
        ],
        prediction_log=[(point_id, *row) for point_id, row in enumerate(log_rows)],
    )

    *refitted_rows, flat_row = collect_sorted_rows(
        monitoring.run_retraining(spark, input_dir, output)
    )

    offsets = [*range(499), *logged_offsets]
    y = sales[offsets] + 60 * np.isin(offsets, logged_offsets)
    expected_yhat, _ = planted.reference_additive_fit(
        [day(planted.START_DATE, i) for i in offsets], y, len(y)
    )
    assert [row[3] for row in refitted_rows] == pytest.approx(y[499:])
    assert [row[5] for row in refitted_rows] == pytest.approx(
        expected_yhat[499:], abs=0.05
    )
    assert flat_row == (1, "FLAT", day(planted.START_DATE), 7.0, 100.0, 7.0)
    store = TableStore(spark, output)
    assert collect_sorted_rows(store.read("models"), "family") == [
        ("DRIFTING",),
        ("FLAT",),
    ]
    assert collect_sorted_rows(store.read("retrained_baselines"), "baseline_mae") == [
        (0,),
        (pytest.approx(np.abs(y - expected_yhat).mean(), rel=1e-3),),
    ]


def test_scatter_sample_is_uniform_and_ignores_row_order_and_duplicates(
    spark, tmp_path
):
    log_rows = [
        (
            n,
            NOON + datetime.timedelta(minutes=n),
            1,
            1,
            "A" if n >= 30 else "B",
            float(n),
            1.0,
        )
        for n in range(3_030)
    ]
    clean_dir = write_tables(tmp_path / "plain", prediction_log=log_rows)
    duplicated_dir = write_tables(
        tmp_path / "mixed", prediction_log=log_rows[::-1] + log_rows[:500] * 9
    )
    samples = [
        collect_sorted_rows(monitoring.accuracy_scatter_sample(spark, path))
        for path in (clean_dir, duplicated_dir)
    ]

    assert samples[0] == samples[1]
    assert [row[:3] for row in samples[0]] == [
        *[("A", draw, 3_000) for draw in range(1, 201)],
        *[("B", draw, 30) for draw in range(1, 31)],
    ]
    sampled_indices = np.unique([row[3] - 30 for row in samples[0][:200]])
    assert np.abs(sampled_indices / 3_000 - np.arange(200) / 200).max() < 0.12


def test_weekly_error_quantiles_are_within_rank_tolerance(spark, odd_dir):
    statement = f"""
        SELECT family, date_trunc('week', ts)::DATE AS week, {PCT_ERROR} AS pct
        FROM {LOGGED_PREDICTIONS} WHERE y <> 0"""
    rows_by_key = {
        row[:2]: row
        for row in monitoring.approx_error_quantiles(spark, odd_dir).collect()
    }
    for key, values in (
        run_sql(odd_dir, statement).to_pandas().groupby(["family", "week"]).pct
    ):
        row = rows_by_key.pop(key)
        assert (row.n, row.max_pct) == pytest.approx((len(values), values.max()))
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert_quantile_within_tolerance(values, estimate, quantile, 0.005)
    assert not rows_by_key
