"""DuckDB SQL for the feature queries."""

from shelfcast.plans.common_sql import (
    DISTINCT_REQUESTS,
    DISTINCT_SALES,
    cleaned_rows_sql,
)

_CATEGORICAL_COLUMNS = [
    "city",
    "state",
    "store_type",
    "week_day",
    "day_type",
    "weekend",
]
_NUMERIC_COLUMNS = ["store_nbr", "cluster", "dcoilwtico", "year", "month", "day"]

_TRAIN_TEST_CTES = f"""
train AS MATERIALIZED {cleaned_rows_sql(DISTINCT_SALES)},
test AS MATERIALIZED {cleaned_rows_sql(DISTINCT_REQUESTS)}
"""


def _scale_sql(column: str) -> str:
    return (
        f"CASE WHEN min({column}) = max({column}) THEN 1 ELSE stddev_pop({column}) END"
    )


_Z_SCORES = ", ".join(
    f"({name} - (SELECT avg({name}) FROM train)) / (SELECT {_scale_sql(name)} FROM train) AS z_{name}"
    for name in _NUMERIC_COLUMNS
)
_INDICATORS = ", ".join(
    f"""CASE WHEN {name} IN (SELECT {name} FROM train) AND {name} > (SELECT min({name}) FROM train)
        THEN '{name}_' || {name} END"""
    for name in _CATEGORICAL_COLUMNS
)

PREPROCESS_FEATURE_MATRICES = f"""
WITH {_TRAIN_TEST_CTES},
codes AS (SELECT family, (row_number() OVER (ORDER BY family) - 1)::INT AS family_code
          FROM train GROUP BY family)
SELECT dataset, id, date, family_code, onpromotion, {_Z_SCORES},
       concat_ws('|', {_INDICATORS}) AS indicators, sales
FROM (SELECT 'train' AS dataset, * FROM train UNION ALL SELECT 'test', * FROM test)
JOIN codes USING (family)
"""

LABEL_ENCODE_FAMILY = f"""
SELECT family, family_code, coalesce(n_train, 0) AS train_rows, coalesce(n_test, 0) AS test_rows
FROM (SELECT family, (row_number() OVER (ORDER BY family) - 1)::INT AS family_code,
             count(*) AS n_train
      FROM {DISTINCT_SALES} GROUP BY family)
FULL JOIN (SELECT family, count(*) AS n_test FROM {DISTINCT_REQUESTS} GROUP BY family)
    USING (family)
"""


def _category_counts_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT {index} AS place, '{name}' AS source_column, {name} AS value, count(*) AS ones,
                   {name} = min({name}) OVER () AS is_first
            FROM {table} WHERE {name} IS NOT NULL GROUP BY {name}"""
        for index, name in enumerate(_CATEGORICAL_COLUMNS)
    )


ONE_HOT_COLUMNS = f"""
WITH {_TRAIN_TEST_CTES}
SELECT source_column, value, source_column || '_' || value AS indicator,
       (row_number() OVER (ORDER BY a.place, value))::INT AS position,
       a.ones AS train_ones, coalesce(b.ones, 0) AS test_ones,
       CASE WHEN NOT b.is_first THEN b.ones ELSE 0 END AS test_ones_own
FROM ({_category_counts_sql("train")}) a
LEFT JOIN ({_category_counts_sql("test")}) b USING (source_column, value)
WHERE NOT a.is_first
"""

_MOMENTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS n, avg({name}) AS mean,
               {_scale_sql(name)} AS scale,
               (SELECT min({name}) FROM test) AS low, (SELECT max({name}) FROM test) AS high
        FROM train""" for name in _NUMERIC_COLUMNS
)

FIT_STANDARD_SCALER = f"""
WITH {_TRAIN_TEST_CTES}
SELECT column_name, n, mean, scale,
       (low - mean) / scale AS test_min_z, (high - mean) / scale AS test_max_z
FROM ({_MOMENTS})
"""
