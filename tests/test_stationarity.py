import numpy as np
import pytest

from shelfcast.models import stationarity
from shelfcast.plans import time_series
from tests import planted
from tests.tables import collect_sorted_rows, make_sales_history_rows, write_tables

NOISE = np.random.default_rng(3).normal(0, 1, 600)
TESTABLE_SERIES = {
    "noise": NOISE + 1e4,
    "walk": NOISE.cumsum(),
    "seasonal": planted.make_additive_series(500),
    "four days": np.array([1.0, 5.0, 2.0, 9.0]),
    "eleven days": NOISE[:11],
}
UNTESTABLE_SERIES = {
    "three days": [1, 2, 4],
    "constant": [0.1] * 50,
    "ramp": np.arange(50) * 0.1,
    "repeating": [1, 5, 2] * 30,
    "one spike": [0] * 60 + [9],
    "infinite": [*NOISE[:30], np.inf],
}


def test_adf_statistics_match_reference_implementation(spark, inputs):
    series = {
        (1, name): values
        for name, values in (TESTABLE_SERIES | UNTESTABLE_SERIES).items()
    }
    input_dir = write_tables(
        inputs, sales_history=make_sales_history_rows(planted.START_DATE, series)
    )
    results = {
        row.family: row
        for row in time_series.stationarity_test(spark, input_dir).collect()
    }

    for name, values in TESTABLE_SERIES.items():
        row = results[name]
        assert (row.lags, row.adf_stat) == pytest.approx(
            planted.reference_dickey_fuller(values)
        )
        assert row.n_days == len(values)
    assert results["noise"].stationary and not results["walk"].stationary
    for name in UNTESTABLE_SERIES:
        assert results[name][3:] == (None, None, None, None), name


@pytest.mark.parametrize(
    "statistic, p_value",
    [(-19, 0), (-3.43, 0.01), (-2.86, 0.05), (-2.57, 0.1), (0, 0.958), (3, 1)],
)
def test_p_values_at_textbook_critical_values(statistic, p_value):
    assert stationarity.mackinnon_p_value(statistic) == pytest.approx(
        p_value, abs=0.0015
    )


def test_series_are_differenced_until_stationary(spark, inputs):
    integrated_series = [
        NOISE,
        NOISE.cumsum(),
        NOISE.cumsum().cumsum(),
        NOISE.cumsum().cumsum().cumsum(),
    ]
    series = {
        (store, "A"): values
        for store, values in enumerate([*integrated_series, [5] * 40])
    }
    input_dir = write_tables(
        inputs, sales_history=make_sales_history_rows(planted.START_DATE, series)
    )
    assert collect_sorted_rows(
        time_series.differencing_order(spark, input_dir), "store_nbr", "d", "status"
    ) == [
        (0, 0, "stationary"),
        (1, 1, "stationary"),
        (2, 2, "stationary"),
        (3, 2, "not_stationary"),
        (4, 0, "untestable"),
    ]
