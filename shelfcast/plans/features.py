"""Build the feature matrices and inspect the fitted encoders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.functions import calendar
from shelfcast.operators import encoding, enrichment
from shelfcast.operators.cleaning import deduplicate_postings
from shelfcast.operators.encoding import NUMERIC_FEATURES, FeatureEncoder
from shelfcast.operators.enrichment import Dimensions
from shelfcast.sources.csv_files import choose_compression, write_csv, write_records
from shelfcast.sources.scratch import materialize, create_scratch_dir
from shelfcast.sources.store import Commit, TableStore
from shelfcast.sources.tables import SourceTables


def run_preprocessing(
    spark: SparkSession, input_dir: str, output_dir: str, compression: str = "auto"
) -> DataFrame:
    """Clean the history and the requests, fit the encoders on the history, and encode both.

    Publishes the CSV directories `train_cleaned`, `train_encoded` and `test_encoded`, the
    `encoder`, and `rejected_requests` (requests whose family is not in the history). Returns the
    union of both matrices in compact form, with each row's active one-hot indicators listed by
    name. By default, the CSV files are gzip-compressed when the history is large.
    """
    tables = SourceTables(spark, input_dir)
    dimensions = Dimensions.of(tables)
    requests = enrichment.build_feature_table(tables["forecast_requests"], dimensions)
    history = materialize(
        enrichment.build_feature_table(tables["sales_history"], dimensions)
    )
    codec = choose_compression(history, compression)
    with TableStore(spark, output_dir).commit() as commit:
        (train, test), _ = run_concurrently(
            spark,
            lambda: _publish_matrices(commit, history, requests, codec),
            lambda: write_csv(
                history, commit.location("train_cleaned"), compression=codec
            ),
        )
    combined = train.withColumn("dataset", F.lit("train")).unionByName(
        test.withColumn("dataset", F.lit("test")), allowMissingColumns=True
    )
    indicators = encoding.indicator_names().alias("indicators")
    return combined.select(
        "dataset", "id", "date", *NUMERIC_FEATURES, indicators, "sales"
    )


def preprocess_feature_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded sales history and forecast requests."""
    return run_preprocessing(spark, data_dir, create_scratch_dir(spark))


def label_encode_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's label encoding with its train and test row counts."""
    return encoding.label_coverage(
        *_load_train_and_test(SourceTables(spark, data_dir), "family")
    )


def one_hot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the one-hot indicator columns and count the rows where each is set."""
    tables = SourceTables(spark, data_dir)

    def add_categorical_features(df: DataFrame) -> DataFrame:
        with_stores = enrichment.join_stores(df, tables["stores"])
        return enrichment.join_day_types(
            with_stores, tables["holiday_events"]
        ).withColumns(
            {
                "week_day": calendar.weekday_name("date"),
                "weekend": calendar.weekend_label("date"),
            }
        )

    train, test = map(
        add_categorical_features, _load_train_and_test(tables, "date", "store_nbr")
    )
    return encoding.indicator_coverage(train, test)


def fit_standard_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's training mean and scale, and its scaled test set range."""
    tables = SourceTables(spark, data_dir)

    def add_numeric_features(df: DataFrame) -> DataFrame:
        with_stores = enrichment.join_stores(df, tables["stores"])
        with_oil = enrichment.join_oil(with_stores, tables["oil_prices"])
        return with_oil.withColumns(calendar.date_parts("date"))

    train, test = map(
        add_numeric_features, _load_train_and_test(tables, "date", "store_nbr")
    )
    return encoding.scaled_ranges(train, test)


def _publish_matrices(
    commit: Commit, history: DataFrame, requests: DataFrame, compression: str
) -> tuple[DataFrame, DataFrame]:
    encoder = FeatureEncoder.fit(history)
    encoded_requests, indicators, _ = run_concurrently(
        history.sparkSession,
        lambda: materialize(encoder.encode(requests)),
        encoder.indicator_header,
        lambda: encoder.save(commit.location("encoder")),
    )
    is_encodable = F.col("family_code").isNotNull()
    rejected = encoded_requests.filter(~is_encodable).select(
        "id", "date", "store_nbr", "family"
    )
    commit.replace(
        "rejected_requests", rejected.withColumn("reason", F.lit("unseen_family"))
    )

    train = encoder.encode(history)
    test = encoded_requests.filter(is_encodable)
    base_columns = ["date", "id", *NUMERIC_FEATURES]
    for table, df, target in (
        ("train_encoded", train, ["sales"]),
        ("test_encoded", test, []),
    ):
        fields = [
            *map(_format_csv_field, base_columns),
            *encoder.indicator_fields(),
            *map(_format_csv_field, target),
        ]
        header = [*base_columns, *indicators, *target]
        write_records(
            df, F.concat_ws(",", *fields), header, commit.location(table), compression
        )
    return train, test


def _format_csv_field(number: str) -> Column:
    return F.coalesce(F.col(number).cast("string"), F.lit(""))


def _load_train_and_test(
    tables: SourceTables, *columns: str
) -> tuple[DataFrame, DataFrame]:
    return (
        deduplicate_postings(tables["sales_history"], *columns),
        deduplicate_postings(tables["forecast_requests"], *columns),
    )
