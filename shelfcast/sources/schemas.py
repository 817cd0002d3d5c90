"""Schema definitions for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

# A series is one product family in one store, unless a job aggregates to a coarser grain.
SERIES_KEYS = ("store_nbr", "family")
STORE_KEYS = ("store_nbr",)
FAMILY_KEYS = ("family",)

_ARCHIVE_SCHEMA = (
    "archive_id bigint, file_name string, received_at timestamp_ntz, content binary"
)
TABLE_SCHEMAS = {
    "sales_history": (
        "id bigint, date date, store_nbr bigint, family string, sales double, onpromotion bigint"
    ),
    "forecast_requests": (
        "id bigint, date date, store_nbr bigint, family string, onpromotion bigint"
    ),
    "stores": "store_nbr bigint, city string, state string, type string, cluster bigint",
    "holiday_events": (
        "src_pos bigint, date date, type string, description string, transferred boolean"
    ),
    "oil_prices": "date date, dcoilwtico double",
    "store_transactions": "date date, store_nbr bigint, transactions bigint",
    "source_archives": _ARCHIVE_SCHEMA,
    "calendar_archives": _ARCHIVE_SCHEMA,
    "model_runs": (
        "run_id bigint, model string, store_nbr bigint, family string, started_at timestamp_ntz, "
        "status string, params string, code_version string, data_version string, notes string"
    ),
    "run_predictions": "run_id bigint, ds date, split string, yhat double",
    "model_registry": (
        "version_id bigint, store_nbr bigint, family string, version_nbr bigint, run_id bigint, "
        "stage string, updated_at timestamp_ntz"
    ),
    "saved_models": (
        "run_id bigint, store_nbr bigint, family string, train_start date, train_end date, "
        "horizon_days bigint, y_scale double, intercept double, slope double, sigma double, "
        "changepoints array<struct<t: double, delta: double>>, yearly array<double>, "
        "weekly array<double>, christmas array<double>"
    ),
    "prediction_log": (
        "point_id bigint, ts timestamp_ntz, run_id bigint, store_nbr bigint, family string, "
        "y double, yhat double"
    ),
    "holiday_windows": "holiday string, ds date, lower_window int, upper_window int",
    "baselines": "run_id bigint, baseline_mae double, baseline_rmse double",
    "monitoring_cutoffs": "store_nbr bigint, family string, cutoff timestamp_ntz",
}


class InputError(Exception):
    """Raised when an input table is missing, is unreadable or lacks a required column."""


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since a single NaN makes a Spark sum NaN."""
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns({name: F.nanvl(name, F.lit(None)) for name in double_columns})
