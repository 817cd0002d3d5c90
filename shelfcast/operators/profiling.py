"""Exact data-quality profiles of the enriched sales history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import sum_or_zero
from shelfcast.operators import enrichment
from shelfcast.operators.joins import complete_domain
from shelfcast.operators.quantiles import QUARTILES, describe
from shelfcast.sources.schemas import table_schema

SUMMARY_COLUMNS = ("sales", "onpromotion", "dcoilwtico")


def missing_counts(
    daily_totals: DataFrame,
    store_totals: DataFrame,
    stores: DataFrame,
    oil_prices: DataFrame,
) -> DataFrame:
    """Return one row with the reporting table's `n_rows`, `n_columns` and per-column null counts.

    Only nullable columns are counted. A dimension column is null for a whole store or date, so the
    counts are derived from `aggregate_sales_totals` by date and by store without building the table.
    """
    n_rows = F.col("n_rows")

    def count_nulls(column: str) -> Column:
        return F.when(F.col(column).isNull(), n_rows).alias(column)

    by_day = enrichment.join_oil(daily_totals, oil_prices).select(
        n_rows,
        (n_rows - F.col("n_sales")).alias("sales"),
        (n_rows - F.col("n_onpromotion")).alias("onpromotion"),
        count_nulls("dcoilwtico"),
    )
    by_store = enrichment.join_stores_to_totals(store_totals, stores).select(
        *map(count_nulls, enrichment.STORE_COLUMNS)
    )
    combined = by_day.unionByName(by_store, allowMissingColumns=True)
    enrichment_cols = enrichment.CONTEXT_COLUMNS + enrichment.REPORT_CALENDAR_COLUMNS
    return combined.agg(
        F.lit(len(table_schema("sales_history")) + len(enrichment_cols)).alias(
            "n_columns"
        ),
        *[sum_or_zero(name).alias(name) for name in combined.columns],
    )


def missing_profile(counts: DataFrame) -> DataFrame:
    """Unpivot `missing_counts` into a null count and percentage for each column that has nulls."""
    shape_cols = ["n_rows", "n_columns"]
    missing_count = F.col("missing_count")
    missing_pct = F.bround(100 * missing_count / F.col("n_rows"), 2).alias(
        "missing_pct"
    )
    unpivoted = counts.unpivot(shape_cols, None, "column_name", "missing_count")
    return unpivoted.filter(missing_count > 0).select(
        "column_name", missing_count, missing_pct, *shape_cols
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format: `keys`, `column_name` and a double `value`."""
    numeric_df = df.select(*keys, *[F.col(name).cast("double") for name in columns])
    return numeric_df.unpivot(list(keys), list(columns), "column_name", "value")


def numeric_summary(
    df: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles.

    Always returns one row per column, even if the column has no values.
    """
    stats = describe(unpivot_columns(df, columns), "value", ["column_name"])
    return complete_domain(stats, "column_name", columns, {"n": 0}).select(
        "column_name", "n", "mean", "std", "min", *QUARTILES, "max"
    )
