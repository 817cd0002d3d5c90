"""Synthetic tables for a small retail chain, covering every edge case the inputs allow."""

import datetime
import random

from tests.tables import NAN, day, parse_timestamp, make_zip_archive

FIRST_DAY = "2022-11-20"
N_DAYS = 430
LARGE_ID = 2**62

FAMILIES = [
    "BREAD",
    "bread",
    "BREAD ",
    "",
    'POTS, 12"',
    "TWO\r\nLINES",
    "ÉCLAIR",
    "\U0001f95b",
]
STORES = [
    (-3, "Alder", "North", "A", 1),
    (1, "ALDER", "North", "B", None),
    (2, "Alder", "South", "B", 3),
    (3, "St. `Birch`, Upper ", None, "A", 3),
    (4, None, "ALL", None, 7),
    (5, "", "", "", 2),
    (99, "Unused", "East", "C", 9),
]
UNLISTED_STORE = 2**40


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    store_numbers = [store[0] for store in STORES[:-1]] + [UNLISTED_STORE]
    series_keys = [
        (store, family) for store in store_numbers for family in rng.sample(FAMILIES, 2)
    ]
    runs = _model_runs(rng, series_keys)
    return {
        "stores": STORES,
        "sales_history": _with_duplicates(rng, _sales_history(rng, series_keys)),
        "forecast_requests": _with_duplicates(
            rng, _forecast_requests(rng, series_keys)
        ),
        "holiday_events": _holiday_events(rng),
        "oil_prices": _oil_prices(rng),
        "store_transactions": _with_duplicates(rng, _transactions(rng, store_numbers)),
        "source_archives": _source_archives(),
        "model_runs": runs,
        "run_predictions": _with_duplicates(rng, _run_predictions(runs)),
        "model_registry": _model_registry(rng, series_keys, runs),
        "saved_models": _saved_models(rng, runs),
        "prediction_log": _with_duplicates(rng, _prediction_log(rng, runs)),
    }


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 50
    return rng.sample(all_rows, len(all_rows))


def _random_amount(rng: random.Random) -> float | None:
    return rng.choices(
        [rng.randrange(8, 800) / 8, 0.0, -2.5, None, NAN], [20, 2, 1, 1, 1]
    )[0]


def _sales_history(rng: random.Random, series_keys: list[tuple]) -> list[tuple]:
    rows = []
    for index, key in enumerate(series_keys):
        for offset in range(index * 9, N_DAYS - index):
            for _ in range(
                rng.choices([0, 1, 3], [2, 12, 1])[0] if offset != 35 else 0
            ):
                promotions = rng.choices(
                    [0, rng.randrange(1, 9), -1, None], [8, 5, 1, 3]
                )[0]
                rows.append(
                    (day(FIRST_DAY, offset), *key, _random_amount(rng), promotions)
                )
    rows += [
        (day(FIRST_DAY, offset), 1, "CONSTANT", 0.1, 2) for offset in range(40, 100)
    ]
    rows += [
        (day(FIRST_DAY, offset), 1, "UNKNOWN", None, None) for offset in range(40, 50)
    ]
    rows += [
        (day(FIRST_DAY, offset), 6, "RAMP", float(offset), offset)
        for offset in range(40, 90)
    ]
    rows += [
        (day(FIRST_DAY, offset), 7, "THREE DAYS", offset**2.0, 0) for offset in range(3)
    ]
    rows.append((day(FIRST_DAY, 7), 8, "Ａ ONE DAY", 4.0, 0))
    return [
        (LARGE_ID + index if index % 2 else -index, *row)
        for index, row in enumerate(rows)
    ]


def _forecast_requests(rng: random.Random, series_keys: list[tuple]) -> list[tuple]:
    request_keys = [*series_keys[2:], (99, "BREAD"), (1, "NEVER SOLD")]
    rows = [
        (day(FIRST_DAY, offset), *key, rng.choice([0, 3, -1, None]))
        for key in request_keys
        for offset in (400, 401, N_DAYS, N_DAYS + 1, 766)
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _holiday_events(rng: random.Random) -> list[tuple]:
    event_types = [
        "Holiday",
        "Transfer",
        "Additional",
        "Work Day",
        "Event",
        "event",
        "",
        None,
    ]
    return [
        (
            index,
            day(FIRST_DAY, rng.randrange(0, 440, 9)),
            rng.choice(event_types),
            "Fair",
            transferred,
        )
        for index, transferred in enumerate(
            rng.choices([False, True, None], [6, 1, 1], k=90)
        )
    ]


def _oil_prices(rng: random.Random) -> list[tuple]:
    offsets = [offset for offset in range(2, N_DAYS + 5) if offset % 7 not in (0, 6)]
    prices = [
        rng.choices([rng.randrange(200, 400) / 4, None, NAN], [8, 1, 1])[0]
        for _ in offsets
    ]
    quotes = [(day(FIRST_DAY, offset), price) for offset, price in zip(offsets, prices)]
    return rng.sample(quotes, len(quotes)) + [(day(FIRST_DAY, 1), NAN)]


def _transactions(rng: random.Random, stores: list[int]) -> list[tuple]:
    return [
        (
            day(FIRST_DAY, rng.randrange(60)),
            rng.choice([*stores, 77]),
            rng.choice([5, 9, 70, None]),
        )
        for _ in range(400)
    ]


def _source_archives() -> list[tuple]:
    header = "id,date,store_nbr,family,sales,onpromotion\n"
    records = "-2,2022-11-22,1,BREAD,3,\n7,2023-05-05,2,bread,x,1\n"
    first_zip = make_zip_archive({"train.csv": header + records})
    second_zip = make_zip_archive(
        {"train.csv": f"{header}7,2023-05-05,2,bread,NaN,1\n", "oil.csv": "date\n"}
    )
    archives = [first_zip, second_zip, None, second_zip[:40]]
    return [
        (i, "delivery.zip", parse_timestamp("2024-02-01 06:00"), content)
        for i, content in enumerate(archives)
    ]


def _model_runs(rng: random.Random, series_keys: list[tuple]) -> list[tuple]:
    return [
        (
            run_id,
            rng.choice(["additive", "arima", "boosted"]),
            *rng.choice([*series_keys[1:], (50, "NO SALES")]),
            parse_timestamp("2024-02-02 08:00"),
            rng.choices(["FINISHED", "FAILED", "RUNNING"], [6, 1, 1])[0],
            rng.choice(['{"p": 1}', '{"p":1}', '{"p": 2}', None]),
            rng.choice(["c1", "c2", "", None]),
            rng.choice(["d1", "d2", "", None]),
            None,
        )
        for run_id in range(1, 70)
    ]


def _run_predictions(runs: list[tuple]) -> list[tuple]:
    rows = []
    for run_id in [run[0] for run in runs[3:]] + [500]:
        # Runs that share a seed produce identical predictions, so their scores tie.
        rng = random.Random(run_id % 4)
        for offset in range(N_DAYS - 22, N_DAYS + 2):
            split = (
                "train"
                if offset < N_DAYS - 12
                else rng.choice(["test"] * 5 + ["other"])
            )
            rows.append((run_id, day(FIRST_DAY, offset), split, _random_amount(rng)))
    return rows


def _model_registry(
    rng: random.Random, series_keys: list[tuple], runs: list[tuple]
) -> list[tuple]:
    rows = []
    for key in series_keys[:-2]:
        series_run_ids = [run[0] for run in runs if run[2:4] == key]
        for version_nbr in rng.sample(range(1, 12), 6):
            stage = rng.choices(
                ["None", "Staging", "Production", "Archived"], [1, 1, 3, 4]
            )[0]
            run_id = rng.choice([*series_run_ids, *series_run_ids, None, 900])
            rows.append(
                (*key, version_nbr, run_id, stage, parse_timestamp("2024-02-03 09:00"))
            )
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def _saved_models(rng: random.Random, runs: list[tuple]) -> list[tuple]:
    def random_weights(n: int) -> list[float]:
        return [rng.uniform(-0.1, 0.1) for _ in range(n)]

    edge_cases = [
        {"sigma": NAN},
        {"y_scale": None},
        {"yearly": random_weights(19)},
        {"weekly": [*random_weights(5), NAN]},
        {"christmas": [None, 0.1]},
        {"changepoints": None},
        {"changepoints": [(0.5, NAN)]},
        {"changepoints": [None]},
        {"changepoints": []},
        {
            "changepoints": [
                (1.5, 0.2),
                (-1.0, 0.1),
                *zip(random_weights(30), random_weights(30)),
            ]
        },
        {"y_scale": -40.0},
    ]
    rows = []
    for index, run in enumerate(runs[::-1][:50]):
        start = day("2023-12-01")
        end = start + datetime.timedelta(rng.choice([40, 10, 0, -3]))
        model = {
            "y_scale": 80.0,
            "intercept": 0.5,
            "slope": 0.1,
            "sigma": 0.05,
            "changepoints": [(0.2, 0.3), (0.7, -0.4)],
            "yearly": random_weights(20),
            "weekly": random_weights(6),
            "christmas": random_weights(2),
            **(
                edge_cases[index // 2]
                if index % 2 and index < 2 * len(edge_cases)
                else {}
            ),
        }
        rows.append(
            (run[0], *run[2:4], start, end, rng.choice([20, 1, 0, -5]), *model.values())
        )
    return rows


def _prediction_log(rng: random.Random, runs: list[tuple]) -> list[tuple]:
    rows = []
    for point_id in rng.sample(range(5_000), 1_500):
        run_id, _, store, family = rng.choice(runs)[:4]
        y = _random_amount(rng)
        error_factors = [1.0, 1.125, 1.25, 0.75, None, NAN] * 4 + (
            [1.5, 9.0, 30.0] if store % 2 else []
        )
        error_factor = rng.choice(error_factors)
        yhat = None if error_factor is None else (y if y else store % 2) * error_factor
        ts = parse_timestamp("2024-02-05 00:00") + datetime.timedelta(
            hours=rng.randrange(0, 600, 6)
        )
        rows.append(
            (point_id, ts, rng.choice([run_id] * 9 + [None]), store, family, y, yhat)
        )
    return rows
