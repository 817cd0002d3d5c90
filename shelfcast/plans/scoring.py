"""Batch scoring with saved additive models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models import additive
from shelfcast.operators.cleaning import deduplicate_postings
from shelfcast.operators.enrichment import join_stores_to_totals
from shelfcast.sources.schemas import SERIES_KEYS
from shelfcast.sources.scratch import create_scratch_dir
from shelfcast.sources.store import TableStore
from shelfcast.sources.tables import SourceTables


def run_request_scoring(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Score each request with its series' latest model, then publish and return `predictions`."""
    scored = _score_requests(SourceTables(spark, input_dir))
    with TableStore(spark, output_dir).commit() as commit:
        return commit.replace("predictions", scored)


def score_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sales for every forecast request that has a valid model."""
    return run_request_scoring(spark, data_dir, create_scratch_dir(spark))


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose fitted and forecast values into trend, yearly, weekly and holiday components."""
    models = SourceTables(spark, data_dir)["saved_models"]
    forecast = additive.forecast(models, ["run_id"], include_history=True)
    return forecast.select(
        "run_id", "ds", "trend", "yearly", "weekly", "holidays", "yhat"
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's forecast with an 80% prediction interval that widens with the horizon."""
    forecast = additive.forecast(
        SourceTables(spark, data_dir)["saved_models"], ["run_id"]
    )
    return forecast.select("run_id", "ds", "yhat", "yhat_lower", "yhat_upper")


def city_forecast_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted sales by city and date, with total and scored request counts."""
    tables = SourceTables(spark, data_dir)
    measures = {
        "n_requests": F.count("*"),
        "n_scored": F.count("run_id"),
        "forecast_sales": F.sum("yhat"),
    }
    daily_store_totals = (
        _score_requests(tables)
        .groupBy("store_nbr", "date")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    return (
        join_stores_to_totals(daily_store_totals, tables["stores"])
        .filter(F.col("city").isNotNull())
        .groupBy("city", "date")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def _score_requests(tables: SourceTables) -> DataFrame:
    requests = deduplicate_postings(tables["forecast_requests"], "date", *SERIES_KEYS)
    return additive.score_requests(requests, tables["saved_models"], SERIES_KEYS)
