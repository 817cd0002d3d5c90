import numpy as np
import pytest

from shelfcast.models import additive
from shelfcast.plans import forecasting, time_series
from shelfcast.sources.store import TableStore
from tests import planted
from tests.tables import day, collect_sorted_rows, make_sales_history_rows, write_tables

N_DAYS, N_TRAIN = 1461, 1168
SALES = planted.make_additive_series(N_DAYS)
DAYS = planted.make_dates(N_DAYS)


def write_sales_history(input_dir, series, **tables):
    return write_tables(
        input_dir,
        sales_history=make_sales_history_rows(planted.START_DATE, series),
        **tables
    )


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_total_forecast_recovers_known_components(spark, inputs, output):
    input_dir = write_sales_history(
        inputs, {(1, "A"): SALES / 4, (2, "B"): 3 * SALES / 4}
    )
    forecast_pdf = (
        forecasting.run_total_forecast(spark, input_dir, output)
        .orderBy("ds")
        .toPandas()
    )

    assert list(forecast_pdf.split) == ["train"] * N_TRAIN + ["test"] * (
        N_DAYS - N_TRAIN
    )
    for name, component in planted.make_additive_components(N_DAYS).items():
        assert rmse(forecast_pdf[name] - component) < 1.0, name
    expected_yhat, _ = planted.reference_additive_fit(DAYS, SALES, N_TRAIN)
    np.testing.assert_allclose(forecast_pdf.yhat, expected_yhat, atol=0.02)
    assert (
        0.75
        < forecast_pdf.y.between(
            forecast_pdf.yhat_lower, forecast_pdf.yhat_upper
        ).mean()
        < 0.87
    )

    store = TableStore(spark, output)
    errors = (forecast_pdf.y - forecast_pdf.yhat)[N_TRAIN:]
    metrics = store.read("metrics").first()
    assert (metrics.mae, metrics.rmse) == pytest.approx(
        (errors.abs().mean(), rmse(errors))
    )
    assert metrics.mape == pytest.approx(100 * (errors / SALES[N_TRAIN:]).abs().mean())
    assert metrics.rmse_pct == pytest.approx(
        100 * rmse(errors) / SALES[N_TRAIN:].mean()
    )
    assert collect_sorted_rows(store.read("splits"), "last_ds") == [
        (DAYS[N_TRAIN - 1],),
        (DAYS[-1],),
    ]
    assert [ds for (ds,) in collect_sorted_rows(store.read("last_days"), "ds")] == DAYS[
        -5:
    ]
    assert store.read("stationarity").first().p_value is not None
    reloaded_df = additive.forecast(store.read("models"), [], include_history=True)
    columns = ["yhat", "yhat_lower", "yhat_upper"]
    np.testing.assert_allclose(
        reloaded_df.orderBy("ds").toPandas()[columns], forecast_pdf[columns]
    )


def test_tuning_selects_candidate_with_lowest_holdout_error(spark, inputs, output):
    input_dir = write_sales_history(inputs, {(1, "A"): SALES})
    forecast_df = forecasting.run_total_forecast(spark, input_dir, output, tune=True)

    store = TableStore(spark, output)
    columns = ("candidate_id", *additive.PRIOR_COLUMNS, "test_rmse")
    candidates = collect_sorted_rows(store.read("candidates"), *columns)
    assert [row[:4] for row in candidates[:2]] == [
        (1, 0.001, 0.1, 0.1),
        (2, 0.001, 0.1, 1.0),
    ]
    assert len(candidates) == 36
    for _, *prior_scales, test_rmse in candidates[::7]:
        expected_yhat, _ = planted.reference_additive_fit(
            DAYS, SALES, N_TRAIN, *prior_scales
        )
        assert test_rmse == pytest.approx(
            rmse((SALES - expected_yhat)[N_TRAIN:]), rel=0.005
        )
    best_rmse = min(row[-1] for row in candidates)
    holdout_pdf = forecast_df.where("split = 'test'").toPandas()
    assert rmse(holdout_pdf.y - holdout_pdf.yhat) == pytest.approx(best_rmse)
    assert store.read("models").first().test_rmse == best_rmse
    assert store.read("default_metrics").first().n_points == N_DAYS - N_TRAIN


def test_degenerate_series_are_flagged_without_affecting_other_series(
    spark, inputs, output
):
    altered_holdout_sales = np.concatenate(
        [SALES[:N_TRAIN], np.full(N_DAYS - N_TRAIN, 1e6)]
    )
    series = {
        "planted": SALES,
        "other holdout": altered_holdout_sales,
        "one day": [3],
        "two days": [3, 4],
        "three days": [3, 4, 9],
        "twenty days": SALES[:20],
        "straight": np.arange(100),
        "constant": [-0.3] * 8 + [1, 2],
        "zero": [0] * 10,
        "infinite": [1, np.inf, 2, 3, 4],
    }
    input_dir = write_sales_history(
        inputs, {(1, family): values for family, values in series.items()}
    )
    forecast_pdf = (
        forecasting.run_series_forecasts(spark, input_dir, output)
        .orderBy("ds")
        .toPandas()
    )
    by_family = dict(iter(forecast_pdf.groupby("family")))

    assert {family: group.status.iloc[0] for family, group in by_family.items()} == {
        **dict.fromkeys(series, "ok"),
        **dict.fromkeys(["one day", "two days"], "too_short"),
        **dict.fromkeys(["constant", "zero"], "constant"),
        "infinite": "not_finite",
    }
    forecast_cols = ["yhat_lower", "yhat", "yhat_upper"]
    assert by_family["two days"][forecast_cols].isna().all(axis=None)
    assert (by_family["constant"][forecast_cols] == -0.3).all(axis=None)
    assert (by_family["zero"][forecast_cols] == 0).all(axis=None)
    assert (
        np.diff(forecast_pdf.loc[forecast_pdf.status == "ok", forecast_cols]) > 0
    ).all()
    np.testing.assert_allclose(
        by_family["straight"].yhat, np.arange(80, 100), rtol=0.01
    )
    np.testing.assert_array_equal(
        by_family["planted"].yhat, by_family["other holdout"].yhat
    )
    assert TableStore(spark, output).read("metrics").count() == len(series)


def test_fitted_models_match_saved_model_schema(spark, inputs):
    input_dir = write_sales_history(
        inputs, {(1, "long"): SALES, (1, "short"): SALES[:10], (1, "flat"): [2] * 9}
    )
    flat_model, long_model, short_model = (
        forecasting.fit_additive_models(spark, input_dir).orderBy("family").collect()
    )

    assert flat_model[2:] == (7, "constant", *[None] * 9)
    assert [changepoint.t for changepoint in short_model.changepoints] == pytest.approx(
        np.arange(1, 6) / 7
    )
    assert [len(long_model[name]) for name in ("changepoints", "yearly", "weekly")] == [
        25,
        20,
        6,
    ]
    assert long_model.y_scale == SALES[:N_TRAIN].max()
    assert long_model.christmas[0] * long_model.y_scale == pytest.approx(-120, abs=8)
    assert long_model.sigma * long_model.y_scale == pytest.approx(
        long_model.train_rmse, rel=1e-3
    )
    expected_yhat, _ = planted.reference_additive_fit(DAYS, SALES, N_TRAIN)
    assert long_model.train_rmse == pytest.approx(
        rmse((SALES - expected_yhat)[:N_TRAIN]), rel=1e-4
    )


def test_grid_search_skips_constant_series_and_breaks_ties_by_candidate_id(
    spark, inputs, output
):
    # The data contains no Christmas dates, so the holiday prior has no effect and candidates tie.
    input_dir = write_sales_history(
        inputs, {(1, "A"): SALES[:200], (2, "A"): [5] * 50, (3, "A"): [1, 2]}
    )
    candidates = forecasting.run_grid_search(spark, input_dir, output).collect()

    assert {row.store_nbr for row in candidates} == {1} and len(candidates) == 36
    (best_candidate,) = [row for row in candidates if row.is_best]
    assert best_candidate == min(
        candidates, key=lambda row: (row.rmse, row.candidate_id)
    )
    assert best_candidate.holidays_prior_scale == 0.1
    models_df = TableStore(spark, output).read("models")
    assert collect_sorted_rows(models_df, "candidate_id", "n_train") == [
        (best_candidate.candidate_id, 160)
    ]


def test_holiday_effects_match_reference_fit(spark, inputs):
    offsets = np.arange(N_DAYS)
    holiday = (offsets % 45 == 3).astype(float)
    event = (offsets % 45 == 20).astype(float)
    sales = SALES + 50 * holiday - 25 * event
    event_days = [(int(i), "Holiday") for i in offsets[holiday + event > 0]]
    event_days += [(int(i), "Event") for i in offsets[event > 0]] + [
        (N_DAYS - 2, "Bridge")
    ]
    calendar = [
        (n, day(planted.START_DATE, i), name, None, False)
        for n, (i, name) in enumerate(event_days)
    ]
    input_dir = write_sales_history(
        inputs, {(1, "A"): sales, (1, "young"): SALES[:400]}, holiday_events=calendar
    )

    effects = collect_sorted_rows(forecasting.fit_holiday_effects(spark, input_dir))

    expected_yhat, expected_effects = planted.reference_additive_fit(
        DAYS, sales, N_TRAIN, events=(holiday, event)
    )
    lift = (sales - sum(planted.make_additive_components(N_DAYS).values()))[:N_TRAIN]
    observed_lifts = [
        np.average(lift, weights=flags[:N_TRAIN]) for flags in (holiday, event)
    ]
    assert expected_effects == pytest.approx(observed_lifts, abs=0.5)
    assert effects == [
        ("A", "Additional", 0, 0),
        ("A", "Bridge", 0, 0),
        ("A", "Event", 26, pytest.approx(expected_effects[1], abs=0.01)),
        ("A", "Holiday", 26, pytest.approx(expected_effects[0], abs=0.01)),
        ("A", "Transfer", 0, 0),
    ]
    forecast_df = forecasting.forecast_with_holiday_calendar(spark, input_dir).where(
        "family = 'A'"
    )
    np.testing.assert_allclose(
        forecast_df.orderBy("ds").toPandas().yhat, expected_yhat[N_TRAIN:], atol=0.02
    )


def test_holiday_window_effects_are_recovered_and_saved_model_reloads(
    spark, inputs, output
):
    offsets = np.arange(N_DAYS)
    lifts = {-1: 30, 0: -80, 1: 15}
    sales = SALES - planted.make_additive_components(N_DAYS)["holidays"]
    sales += sum(lift * ((offsets - k) % 50 == 49) for k, lift in lifts.items())
    fairs = [("Fair", day(planted.START_DATE, n), -1, 1) for n in range(-1, N_DAYS, 50)]
    edge_cases = [
        ("Once", DAYS[7], None, 1),
        ("Held out", DAYS[-9], 0, 0),
        (None, DAYS[9], 0, 0),
    ]
    input_dir = write_sales_history(
        inputs, {(1, "A"): sales}, holiday_windows=fairs + fairs + edge_cases
    )

    effects_df = forecasting.run_holiday_windows(spark, input_dir, output)

    assert collect_sorted_rows(effects_df.drop("family")) == [
        ("Fair", -1, 23, pytest.approx(30, abs=3)),
        ("Fair", 0, 23, pytest.approx(-80, abs=3)),
        ("Fair", 1, 24, pytest.approx(15, abs=3)),
        ("Once", 0, 1, pytest.approx(0, abs=12)),
        ("Once", 1, 1, pytest.approx(0, abs=12)),
    ]
    store = TableStore(spark, output)
    model = store.read("models").first()
    reloaded_df = additive.forecast(
        store.read("models"), [], holidays=store.read("holidays")
    )
    errors = sales[N_TRAIN:] - reloaded_df.orderBy("ds").toPandas().yhat
    assert rmse(errors) == pytest.approx(model.test_rmse) and model.test_rmse < 5
    assert model.christmas == [0, 0]


def test_selects_multiplicative_mode_when_seasonality_scales_with_trend(
    spark, inputs, output
):
    offsets = np.arange(N_DAYS)
    trend = 50 + 0.3 * offsets
    seasonality = 0.4 * np.sin(2 * np.pi * offsets / 7)
    multiplicative_sales = trend * (1 + seasonality) + np.random.default_rng(1).normal(
        0, 2, N_DAYS
    )
    input_dir = write_sales_history(
        inputs, {(1, "A"): multiplicative_sales, (2, "A"): SALES + 0.5 * offsets}
    )

    forecast_df = forecasting.run_seasonality_search(spark, input_dir, output)

    models_df = TableStore(spark, output).read("models")
    assert collect_sorted_rows(
        models_df, "store_nbr", "seasonality_mode", "converged"
    ) == [
        (1, "multiplicative", True),
        (2, "additive", True),
    ]
    best_pdf = forecast_df.where("is_best").orderBy("store_nbr", "ds").toPandas()
    multiplicative_pdf = best_pdf[best_pdf.store_nbr == 1]
    additive_pdf = best_pdf[best_pdf.store_nbr == 2]
    np.testing.assert_allclose(multiplicative_pdf.trend, trend[N_TRAIN:], rtol=0.01)
    np.testing.assert_allclose(
        multiplicative_pdf.seasonal, seasonality[N_TRAIN:], atol=0.01
    )
    np.testing.assert_allclose(
        multiplicative_pdf.yhat,
        multiplicative_pdf.trend * (1 + multiplicative_pdf.seasonal),
    )
    np.testing.assert_allclose(
        additive_pdf.yhat, additive_pdf.trend + additive_pdf.seasonal
    )
    assert multiplicative_pdf.test_rmse.iloc[0] == pytest.approx(
        rmse(multiplicative_pdf.y - multiplicative_pdf.yhat)
    )
    reloaded_pdf = (
        additive.forecast(models_df, ["store_nbr"])
        .orderBy("store_nbr", "ds")
        .toPandas()
    )
    np.testing.assert_allclose(reloaded_pdf.yhat, best_pdf.yhat)


def test_model_fit_respects_train_share_and_tuned_query_returns_best_candidate(
    spark, inputs, output
):
    input_dir = write_sales_history(inputs, {(1, "A"): SALES[:100]})
    assert (
        forecasting.run_model_fit(spark, input_dir, output, train_share=0.55)
        .first()
        .n_train
        == 55
    )

    tuned_pdf = (
        forecasting.forecast_total_sales_tuned(spark, input_dir)
        .orderBy("ds")
        .toPandas()
    )
    assert list(tuned_pdf.ds) == DAYS[80:100]
    (prior_scales,) = set(
        tuned_pdf[list(additive.PRIOR_COLUMNS)].itertuples(index=False)
    )
    assert additive.Priors(*prior_scales) in additive.parameter_grid()
    np.testing.assert_allclose(tuned_pdf.rmse, rmse(tuned_pdf.y - tuned_pdf.yhat))


def test_sample_forecasts_beat_training_mean_with_calibrated_intervals(
    spark, larger_dir
):
    join_keys = ["store_nbr", "family"]
    splits_df = time_series.chronological_split_summary(spark, larger_dir)
    long_series_df = splits_df.where("split = 'train' AND n_days >= 730")
    pdf = (
        forecasting.forecast_every_series(spark, larger_dir)
        .join(long_series_df, join_keys)
        .toPandas()
    )

    assert (
        rmse(pdf.y - pdf.yhat) ** 2 < 0.8 * rmse(pdf.y - pdf.total_y / pdf.n_days) ** 2
    )
    assert 0.65 < pdf.y.between(pdf.yhat_lower, pdf.yhat_upper).mean() < 0.99
