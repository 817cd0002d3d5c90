"""Synthetic series with known components, and simple but slow reference model implementations."""

import datetime
import math

import numpy as np

from tests.tables import day

START_DATE = "2020-03-01"


def make_dates(n_days: int) -> list[datetime.date]:
    return [day(START_DATE, offset) for offset in range(n_days)]


def make_additive_components(n_days: int) -> dict[str, np.ndarray]:
    """Return a trend with one changepoint, weekly and yearly seasonality, and a Christmas effect."""
    offsets = np.arange(n_days)
    return {
        "trend": 200 + 0.10 * offsets - 0.15 * np.maximum(0, offsets - 400),
        "weekly": 20 * np.sin(2 * np.pi * offsets / 7),
        "yearly": 30 * np.cos(2 * np.pi * offsets / 365.25),
        "holidays": np.array(
            [-120.0 * ((d.month, d.day) == (12, 25)) for d in make_dates(n_days)]
        ),
    }


def make_additive_series(
    n_days: int, seed: int = 0, noise_std: float = 4.0
) -> np.ndarray:
    return sum(make_additive_components(n_days).values()) + np.random.default_rng(
        seed
    ).normal(0, noise_std, n_days)


def make_arma_series(
    n_days: int, phi: float, theta: float, seed: int = 0
) -> np.ndarray:
    shocks = np.random.default_rng(seed).normal(0, 1, n_days)
    values = np.zeros(n_days)
    for i in range(1, n_days):
        values[i] = phi * values[i - 1] + shocks[i] + theta * shocks[i - 1]
    return values


def reference_additive_fit(
    dates: list[datetime.date],
    y: np.ndarray,
    n_train: int,
    changepoint_prior_scale: float = 0.05,
    holidays_prior_scale: float = 10.0,
    seasonality_prior_scale: float = 10.0,
    events: tuple[np.ndarray, ...] = (),
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by iteratively reweighted ridge; return predictions for all dates and `events` effects."""
    epoch_days = np.array([(d - datetime.date(1970, 1, 1)).days for d in dates])
    t = (epoch_days - epoch_days[0]) / (epoch_days[n_train - 1] - epoch_days[0])
    last_changepoint = math.floor(0.8 * n_train) - 1
    n_changepoints = min(25, last_changepoint)
    hinges = [
        np.maximum(0, t - t[round(last_changepoint * j / n_changepoints)])
        for j in range(1, n_changepoints + 1)
    ]
    ridge_terms = [(np.ones(len(t)), 5.0), (t, 5.0)]
    for period, order in ((365.25, 10), (7, 3)):
        for k in range(1, order + 1):
            angle = 2 * np.pi * k * epoch_days / period
            ridge_terms += [
                (np.sin(angle), seasonality_prior_scale),
                (np.cos(angle), seasonality_prior_scale),
            ]
    last_train_year = dates[n_train - 1].year
    for day_of_month in (25, 26):
        flags = [
            (d.month, d.day) == (12, day_of_month) and d.year <= last_train_year
            for d in dates
        ]
        ridge_terms.append((np.array(flags, float), holidays_prior_scale))
    ridge_terms += [(event, holidays_prior_scale) for event in events]

    design = np.column_stack(hinges + [column for column, _ in ridge_terms])
    y_scale = np.abs(y[:n_train]).max()
    x = design[:n_train]
    target = y[:n_train] / y_scale
    gram, moment = x.T @ x, x.T @ target
    beta = np.full(design.shape[1], 0.1)
    variance = target.var()
    for _ in range(2_000):
        laplace_penalty = 1 / (
            changepoint_prior_scale * np.maximum(np.abs(beta[:n_changepoints]), 1e-10)
        )
        penalty = np.concatenate(
            [laplace_penalty, [1 / prior_scale**2 for _, prior_scale in ridge_terms]]
        )
        beta = np.linalg.solve(gram + variance * np.diag(penalty), moment)
        rss = target @ target - 2 * beta @ moment + beta @ gram @ beta
        variance = (math.sqrt(n_train**2 + 16 * rss) - n_train) / 8
    return design @ beta * y_scale, beta[len(beta) - len(events) :] * y_scale


def reference_dickey_fuller(y: np.ndarray) -> tuple[int, float]:
    """Return the ADF lag order and test statistic, fitting each candidate regression separately."""
    diffs = np.diff(y)

    def fit_regression(lags: int, start: int) -> tuple[float, float]:
        indices = range(start, len(diffs))
        x = np.array([[y[i], 1, *diffs[i - lags : i]] for i in indices])
        beta = np.linalg.lstsq(x, diffs[start:], rcond=None)[0]
        rss = np.sum((diffs[start:] - x @ beta) ** 2)
        std_error = math.sqrt(
            rss / (len(x) - x.shape[1]) * np.linalg.inv(x.T @ x)[0, 0]
        )
        return len(x) * math.log(rss / len(x)) + 2 * x.shape[1], beta[0] / std_error

    max_lag = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
    best_lag = min(
        range(max_lag + 1), key=lambda lags: fit_regression(lags, max_lag)[0]
    )
    return best_lag, fit_regression(best_lag, best_lag)[1]


def reference_arma_recursion(
    series: np.ndarray, ar: list[float], ma: list[float], horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ARMA residuals and forecasts for a zero-mean series, one step at a time."""
    values = [0.0] * len(ar)
    residuals = [0.0] * len(ma)
    for i in range(len(series) + horizon):
        prediction = sum(c * v for c, v in zip(ar, reversed(values)))
        prediction += sum(c * e for c, e in zip(ma, reversed(residuals)))
        values.append(series[i] if i < len(series) else prediction)
        residuals.append(values[-1] - prediction)
    return np.array(residuals[len(ma) : -horizon]), np.array(values[-horizon:])


def make_promotion_tables(n_days: int = 100) -> dict[str, list[tuple]]:
    """Build input tables in which sales depend on store and family and increase with promotions."""
    rng = np.random.default_rng(5)
    base_levels = {
        (1, "BREAD"): 100,
        (1, "MILK"): 300,
        (2, "BREAD"): 500,
        (3, "MILK"): 40,
    }
    history = []
    for date in make_dates(n_days):
        for key, level in base_levels.items():
            promotions = int(rng.choice([0, 0, 2, 4]))
            sales = round(level + 20 * promotions + rng.normal(0, 3))
            history.append((len(history), date, *key, float(sales), promotions))
    history.append((len(history), day(START_DATE, n_days - 1), 2, "NEW", None, None))
    request_values = [
        (1, "BREAD", 2),
        (2, "BREAD", None),
        (1, "MILK", 0),
        (9, "MILK", -1),
        (1, "SOAP", 2),
    ]
    requests = [
        (row_id, day(START_DATE, n_days), *row)
        for row_id, row in enumerate(request_values)
    ]
    return {
        "sales_history": history + history[:7],
        "forecast_requests": requests + requests[:1],
        "stores": [(1, "Alder", "North", "A", 1), (2, None, "South", "B", None)],
        "oil_prices": [
            (date, 60.0 + date.day) for date in make_dates(n_days) if date.weekday() < 5
        ],
        "holiday_events": [(1, day(START_DATE, 10), "Holiday", None, False)],
    }
