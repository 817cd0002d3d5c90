"""Jobs that promote, roll back and audit production model versions."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.errors import DRIFT_THRESHOLD
from shelfcast.operators import experiments
from shelfcast.operators.registry import ModelRegistry, lineage_audit
from shelfcast.plans.evaluation import load_tracked_runs
from shelfcast.plans.monitoring import find_drifting_runs
from shelfcast.sources.scratch import materialize, releases_scratch, create_scratch_dir
from shelfcast.sources.store import TableStore
from shelfcast.sources.tables import SourceTables


@releases_scratch
def run_promotion(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Promote each series' best finished run in the registry stored under `output_dir`.

    Returns every model version with the action applied to it.
    """
    tables = SourceTables(spark, input_dir).under(output_dir)
    best_runs = experiments.winning_runs(
        experiments.competing_runs(*load_tracked_runs(tables))
    )
    registry = ModelRegistry(
        TableStore(spark, output_dir), tables.get("model_registry")
    )
    return registry.promote(materialize(best_runs)).drop("version_id")


def run_rollback(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Roll back models with high-severity drift in the registry stored under `output_dir`.

    Returns every model version with the action applied to it.
    """
    tables = SourceTables(spark, input_dir).under(output_dir)
    drifting_runs = find_drifting_runs(tables, threshold)
    registry = ModelRegistry(TableStore(spark, output_dir), tables["model_registry"])
    return registry.roll_back(drifting_runs)


def promote_best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after promoting each series' best run to production."""
    return run_promotion(spark, data_dir, create_scratch_dir(spark))


def rollback_drifted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll severely drifted series back to their latest archived version; return the registry."""
    return run_rollback(spark, data_dir, create_scratch_dir(spark))


def production_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each production model can be traced to its run, code and data versions."""
    tables = SourceTables(spark, data_dir)
    return lineage_audit(tables["model_registry"], tables["model_runs"])
