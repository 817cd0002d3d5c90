import numpy as np
import pytest
from shelfcast.plans import tree_forecasting
from tests import planted
from tests.tables import day, collect_sorted_rows, write_tables

PROMOTION_TABLES = planted.make_promotion_tables()
CUTOFF = day(planted.START_DATE, 80)


def test_default_grid_covers_two_learning_rates_and_two_depths(spark, inputs):
    candidates_df = tree_forecasting.tune_boosted_trees(
        spark, write_tables(inputs, **PROMOTION_TABLES)
    )
    param_grid = collect_sorted_rows(
        candidates_df, "learning_rate", "max_depth", "n_trees"
    )
    assert param_grid == [(0.1, 3, 10), (0.1, 6, 10), (0.3, 3, 10), (0.3, 6, 10)]
    (best_candidate,) = candidates_df.filter("is_best").collect()
    assert best_candidate.test_rmse < 0.1 * best_candidate.baseline_rmse


def test_tree_search_returns_no_rows_without_training_data(spark, inputs, output):
    input_dir = write_tables(inputs, **planted.make_promotion_tables(n_days=1))
    assert tree_forecasting.run_tree_search(spark, input_dir, output).isEmpty()


def test_scenarios_change_forecast_only_where_inputs_change(spark, inputs, output):
    report_df = tree_forecasting.run_scenarios(
        spark, write_tables(inputs, **PROMOTION_TABLES), output
    )
    rows_by_key = {row[:2]: row for row in report_df.collect()}

    assert {family for family, _ in rows_by_key} == {"BREAD", "MILK"} and len(
        rows_by_key
    ) == 8
    bread_rows = [
        rows_by_key["BREAD", scenario]
        for scenario in ("base", "no_promotions", "double_promotions")
    ]
    assert [(row.n_requests, row.promotions) for row in bread_rows] == [
        (2, 2),
        (2, 0),
        (2, 4),
    ]
    base, no_promotions, double_promotions = bread_rows
    assert (no_promotions.change, double_promotions.change) == pytest.approx(
        (-40, 40), abs=8
    )
    assert no_promotions.change_pct == pytest.approx(
        100 * no_promotions.change / base.forecast_sales
    )
    assert {
        row.change
        for row in rows_by_key.values()
        if row not in (no_promotions, double_promotions)
    } == {0}
