"""Daily time series resampling and diagnostics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import stationarity
from shelfcast.operators import series
from shelfcast.sources.schemas import SERIES_KEYS, STORE_KEYS
from shelfcast.sources.tables import SourceTables


def load_series(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    train_share: float = series.TRAIN_RATIO,
) -> DataFrame:
    """Load the sales history as daily series grouped by `keys`, with a train/holdout split."""
    sales = SourceTables(spark, data_dir)["sales_history"]
    return series.chronological_split(
        series.build_daily_series(sales, keys), train_share
    )


def resample_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sales to a gap-free daily series for each store and family."""
    daily_sales = series.explode_series(load_series(spark, data_dir, SERIES_KEYS))
    return daily_sales.select(*SERIES_KEYS, "ds", "y")


def chronological_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training and holdout periods for each store and family."""
    return series.summarize_splits(
        load_series(spark, data_dir, SERIES_KEYS), SERIES_KEYS
    )


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test for each store and family."""
    return stationarity.adf_test(load_series(spark, data_dir, SERIES_KEYS), SERIES_KEYS)


def differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the differencing order that makes each store's daily sales total stationary."""
    return stationarity.differencing_order(
        load_series(spark, data_dir, STORE_KEYS), STORE_KEYS
    )


def future_frame_with_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each store's prediction dates, with scaled time and the Christmas holiday window."""
    return series.build_future_frame(
        SourceTables(spark, data_dir)["sales_history"], STORE_KEYS
    )
