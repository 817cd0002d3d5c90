import numpy as np
import pandas as pd
import pytest
from shelfcast.plans import dashboard, exploration
from tests.sql_check import assert_quantile_within_tolerance, run_sql
from tests.tables import day, collect_sorted_rows, write_tables


def write_sales_history(inputs, *rows, **tables):
    """Write sales_history from (date, store, sales) tuples, plus any additional tables."""
    sales_rows = [
        (row_id, day(date), store, "A", sales, 0)
        for row_id, (date, store, sales) in enumerate(rows)
    ]
    return write_tables(inputs, sales_history=sales_rows, **tables)


def test_box_plot_quartiles_whiskers_and_outliers(spark, inputs):
    totals = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 100.0]
    input_dir = write_sales_history(
        inputs, *[(f"{2010 + i}-03-15", 1, sales) for i, sales in enumerate(totals)]
    )
    box_plot_df = dashboard.month_of_year_box(spark, input_dir).drop(
        "month_start", "month"
    )
    assert collect_sorted_rows(box_plot_df) == [
        (sales, 8, 2.5, 4.5, 6.5, 1.0, 7.0, sales == 100) for sales in totals
    ]


def test_top_stores_breaks_ties_by_lowest_store_number(spark, inputs):
    input_dir = write_sales_history(
        inputs, *[("2024-01-01", store, 1.0) for store in (10, 9, 8, 7, 6, 5)]
    )
    assert collect_sorted_rows(
        dashboard.top_stores_timeline(spark, input_dir), "rank", "series", "sales"
    ) == [
        (0, "Global", 6.0),
        *[(rank, f"Store {rank + 4}", 1.0) for rank in range(1, 6)],
    ]


def test_day_type_labels_truncate_totals_and_round_means_half_even(spark, inputs):
    input_dir = write_sales_history(
        inputs,
        ("2024-01-01", 1, -1234.875),
        ("2024-01-02", 1, None),
        ("2024-01-03", 1, 1234567.125),
        holiday_events=[
            (1, day("2024-01-01"), "Holiday", None, False),
            (2, day("2024-01-02"), "Transfer", None, False),
        ],
    )
    report_df = exploration.sales_by_day_type(spark, input_dir)
    assert collect_sorted_rows(report_df, "position", "total_label", "avg_label") == [
        (1, "-1,234", "-1,234.88"),
        (2, "0", None),
        (3, "0", "0.00"),
        (4, "0", "0.00"),
        (5, "1,234,567", "1,234,567.12"),
        (6, "0", "0.00"),
    ]


@pytest.fixture(scope="module", params=["odd_dir", "larger_dir"])
def located_sales(request) -> tuple[str, pd.DataFrame]:
    input_dir = request.getfixturevalue(request.param)
    query = """
        SELECT *, 'ALL' AS chain, store_nbr::VARCHAR AS store, strftime(date, '%Y-%m') AS month
        FROM sales_history LEFT JOIN stores USING (store_nbr)"""
    return input_dir, run_sql(input_dir, query).to_pandas()


def test_approximate_quartiles(spark, located_sales):
    input_dir, sales_pdf = located_sales
    rows = exploration.approx_numeric_summary(spark, input_dir).collect()
    assert len(rows) == 2 * sales_pdf.family.nunique()
    for row in rows:
        values = sales_pdf.loc[sales_pdf.family == row.family, row.column_name].dropna()
        assert row.n == len(values)
        if not row.n:
            assert set(row[3:]) == {None}
            continue
        assert (row.mean, row.min, row.max) == pytest.approx(
            values.agg(["mean", "min", "max"])
        )
        for estimate, quantile in [(row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)]:
            assert_quantile_within_tolerance(values, estimate, quantile, 0.001)


def test_approximate_medians_at_every_rollup_level(spark, located_sales):
    input_dir, sales_pdf = located_sales
    rows = {
        row[:2]: row
        for row in exploration.approx_median_rollup(spark, input_dir).collect()
    }
    for level in ("chain", "state", "city", "store"):
        for name, values in sales_pdf.dropna(subset="sales").groupby(level).sales:
            row = rows.pop((level, name))
            assert row[2:5] == pytest.approx((len(values), values.sum(), values.max()))
            assert_quantile_within_tolerance(values, row.median_sales, 0.5, 0.01)
    assert not rows


def test_approximate_distinct_counts(spark, located_sales):
    input_dir, sales_pdf = located_sales
    rows = {
        row.period: row
        for row in exploration.approx_distinct_profile(spark, input_dir).collect()
    }
    for period, period_pdf in [*sales_pdf.groupby("month"), ("ALL", sales_pdf)]:
        row = rows.pop(period)
        column_sets = (["id"], ["store_nbr"], ["family"], ["store_nbr", "family"])
        exact_counts = [
            len(period_pdf.drop_duplicates(columns)) for columns in column_sets
        ]
        assert row.n_rows == len(period_pdf)
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert not rows


def test_distinct_estimates_ignore_order_duplicates_and_file_layout(spark, tmp_path):
    rows = [(i, day("2024-01-01"), i // 2, f"F{i % 50}", 1.0, 0) for i in range(20_000)]
    baseline_dir = write_tables(tmp_path / "plain", sales_history=rows)
    for file_rows in (rows[::-1], rows[:5_000]):
        reordered_dir = write_tables(tmp_path / "mixed", sales_history=file_rows)
    baseline_df, reordered_df = (
        exploration.approx_distinct_profile(spark, path)
        for path in (baseline_dir, reordered_dir)
    )
    assert collect_sorted_rows(baseline_df.drop("n_rows")) == collect_sorted_rows(
        reordered_df.drop("n_rows")
    )
