"""DuckDB SQL for the data preparation queries."""

from shelfcast.plans.common_sql import (
    DISTINCT_SALES,
    FILLED_OIL,
    REPORTING_ROWS,
    RESOLVED_HOLIDAYS,
    SALES,
    cleaned_rows_sql,
)

CLEAN_SALES_HISTORY = f"SELECT * FROM {cleaned_rows_sql(DISTINCT_SALES)}"

RESOLVE_HOLIDAYS = f"SELECT * FROM {RESOLVED_HOLIDAYS}"

FILL_OIL_PRICES = f"SELECT * FROM {FILLED_OIL}"

FORWARD_FILL_BY_SERIES = f"""
SELECT id, date, store_nbr, family, latest AS onpromotion,
       own IS NULL AND latest IS NOT NULL AS filled
FROM (SELECT *, onpromotion AS own,
             last_value(onpromotion IGNORE NULLS)
                 OVER (PARTITION BY store_nbr, family ORDER BY date, id) AS latest
      FROM {DISTINCT_SALES})
"""

ENRICH_SALES = f"SELECT * FROM {REPORTING_ROWS}"

ATTACH_TRANSACTIONS = f"""
SELECT id, date, store_nbr, family, sales, coalesce(receipts, 0)::BIGINT AS transactions
FROM {SALES}
LEFT JOIN (SELECT date, store_nbr, sum(transactions) AS receipts
           FROM (SELECT DISTINCT * FROM store_transactions) GROUP BY ALL) USING (date, store_nbr)
"""
