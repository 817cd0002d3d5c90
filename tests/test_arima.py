import numpy as np
import pytest
from shelfcast.plans import arima_forecasting
from shelfcast.sources.store import TableStore
from tests import planted
from tests.tables import day, make_sales_history_rows, write_tables

ARMA_SERIES = planted.make_arma_series(2_000, phi=0.6, theta=0.3)


def rms(values):
    return np.sqrt(np.mean(np.square(values)))


def test_forecasts_are_consistent_with_fitted_coefficients(spark, inputs, output):
    y = ARMA_SERIES.cumsum()
    sales_by_family = {
        "planted": y,
        "short": y[:29],
        "ramp": range(60),
        "flat": [2] * 60,
    }
    series = {(1, family): values for family, values in sales_by_family.items()}
    input_dir = write_tables(
        inputs, sales_history=make_sales_history_rows(planted.START_DATE, series)
    )
    rows = (
        arima_forecasting.run_arima_forecast(spark, input_dir, output)
        .orderBy("ds")
        .collect()
    )

    assert [(row.family, row.ds) for row in rows] == [
        ("planted", day(planted.START_DATE, len(y) + step)) for step in range(16)
    ]
    first_row = rows[0]
    assert (first_row.phi, first_row.theta) == pytest.approx((0.6, 0.3), abs=0.05)
    residuals, forecast_diffs = planted.reference_arma_recursion(
        np.diff(y), [first_row.phi], [first_row.theta], 16
    )
    assert (first_row.last_y, first_row.residual_rmse) == pytest.approx(
        (y[-1], rms(residuals))
    )
    assert [row.yhat for row in rows] == pytest.approx(y[-1] + forecast_diffs.cumsum())
    assert TableStore(spark, output).read("models").first().ar == [first_row.phi]
