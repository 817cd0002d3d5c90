"""Streaming jobs that process sales rows and delivered archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.values import log_promotions, sum_or_zero
from shelfcast.operators import deliveries
from shelfcast.operators.enrichment import Dimensions, enrich
from shelfcast.sources import archives
from shelfcast.sources.scratch import create_scratch_dir
from shelfcast.sources.store import Commit, TableStore
from shelfcast.sources.tables import SourceTables
from shelfcast.streaming import runner
from shelfcast.streaming.runner import EVENT_TIME, StreamOptions


def run_sales_cleaning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append deduplicated, enriched sales rows with log-transformed promotions to `cleaned_sales`.

    Ids are deduplicated against that table. Streaming state is needed only when using `lateness`.
    """
    tables = SourceTables(spark, input_dir)
    store = TableStore(spark, output_dir)
    dimensions = Dimensions.of(tables)
    name = "clean-sales"
    sales = runner.read_input_stream(tables, "sales_history", options)
    is_stateful = options.lateness is not None or runner.has_state(store, name)
    if is_stateful:
        sales = runner.deduplicate_stream(sales, ["id"], "date", options).drop(
            EVENT_TIME
        )

    def publish(batch: DataFrame, commit: Commit) -> None:
        rows = (
            batch
            if is_stateful
            else runner.filter_unpublished_rows(batch, store, "cleaned_sales")
        )
        log_transformed = rows.withColumn(
            "onpromotion", log_promotions(F.col("onpromotion"))
        )
        commit.append("cleaned_sales", enrich(log_transformed, dimensions))

    runner.publish_batches(sales, store, name, publish, options)
    return store.read("cleaned_sales")


def run_daily_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert `daily_totals` by store and date. Late rows update the date they belong to."""
    store = TableStore(spark, output_dir)
    key = ["store_nbr", "date"]
    input_stream = runner.read_input_stream(
        SourceTables(spark, input_dir), "sales_history", options
    )
    totals = (
        runner.deduplicate_stream(
            input_stream.select("id", *key, "sales"), ["id"], "date", options
        )
        .groupBy("store_nbr", EVENT_TIME)
        .agg(F.count("*").alias("n_rows"), sum_or_zero("sales").alias("y"))
        .select("store_nbr", runner.event_day(EVENT_TIME).alias("date"), "n_rows", "y")
    )

    def publish(updates: DataFrame, commit: Commit) -> None:
        commit.upsert("daily_totals", updates, key)

    runner.publish_batches(totals, store, "daily-totals", publish, options)
    return store.read("daily_totals")


def run_archive_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert the latest delivered record for each id into `delivered_sales`.

    Bad records and unusable archives go to `quarantine` and never fail the stream. The table is
    clustered by id, and each batch reads only the id range that it updates.
    """
    store = TableStore(spark, output_dir)
    table = "delivered_sales"
    input_stream = runner.read_input_stream(
        SourceTables(spark, input_dir), "source_archives", options
    )

    def publish(unpacked: DataFrame, commit: Commit) -> None:
        records = archives.good_records(unpacked, archives.TRAIN)
        existing_records = None
        if store.has_table(table):
            id_range = records.agg(F.min("id"), F.max("id")).first()
            existing_records = store.read(table).filter(F.col("id").between(*id_range))
        commit.upsert(
            table, deliveries.tally_deliveries(records, existing_records), ["id"]
        )
        commit.append("quarantine", archives.rejects(unpacked))

    stream = archives.unpack(input_stream, [archives.TRAIN])
    runner.publish_batches(stream, store, "archive-ingest", publish, options)
    delivered = store.read(table)
    return delivered.select("id", *deliveries.SALES_VALUES, "archive_id", "n_archives")


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full sales history and return the cleaned sales table."""
    return run_sales_cleaning(spark, data_dir, create_scratch_dir(spark))


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full sales history and return daily totals per store."""
    return run_daily_totals(spark, data_dir, create_scratch_dir(spark))


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all archives and return the latest version of each delivered sales row."""
    return run_archive_ingest(spark, data_dir, create_scratch_dir(spark))
