"""Jobs that clean and enrich the sales history."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, enrichment
from shelfcast.operators.enrichment import Dimensions
from shelfcast.operators.ordered import forward_fill
from shelfcast.sources.csv_files import choose_compression, write_csv
from shelfcast.sources.schemas import SERIES_KEYS
from shelfcast.sources.scratch import materialize, create_scratch_dir
from shelfcast.sources.store import TableStore
from shelfcast.sources.tables import SourceTables


def run_cleaning(
    spark: SparkSession, input_dir: str, output_dir: str, compression: str = "auto"
) -> DataFrame:
    """Publish the cleaned training table as the CSV directory `train_cleaned` and return it.

    By default, large tables are compressed with gzip.
    """
    tables = SourceTables(spark, input_dir)
    cleaned = materialize(
        enrichment.build_feature_table(tables["sales_history"], Dimensions.of(tables))
    )
    codec = choose_compression(cleaned, compression)
    with TableStore(spark, output_dir).commit() as commit:
        write_csv(cleaned, commit.location("train_cleaned"), compression=codec)
    return cleaned


def clean_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales and add store, oil, holiday, calendar and log-scaled promotion features."""
    return run_cleaning(spark, data_dir, create_scratch_dir(spark))


def resolve_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holiday calendar deduplicated to one row per date."""
    resolved = cleaning.resolve_holidays(
        SourceTables(spark, data_dir)["holiday_events"]
    )
    return resolved.select("date", "src_pos", "type", "priority", "description")


def fill_oil_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing oil prices."""
    return cleaning.fill_oil_prices(SourceTables(spark, data_dir)["oil_prices"])


def forward_fill_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales and forward-fill missing promotion counts within each series."""
    sales = SourceTables(spark, data_dir)["sales_history"]
    deduplicated = cleaning.deduplicate_postings(
        sales, "date", *SERIES_KEYS, "onpromotion"
    )
    return forward_fill(deduplicated, "onpromotion", SERIES_KEYS, ["date", "id"])


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting table: all sales with store, oil price, day type and calendar columns."""
    tables = SourceTables(spark, data_dir)
    return enrichment.build_reporting_table(
        tables["sales_history"], Dimensions.of(tables)
    )


def attach_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sales row to the transaction count for its store and date."""
    tables = SourceTables(spark, data_dir)
    joined = enrichment.join_transactions(
        tables["sales_history"], tables["store_transactions"]
    )
    return joined.select("id", "date", *SERIES_KEYS, "sales", "transactions")
