"""The model registry: promoting winning runs, rolling back drifting models and auditing lineage.

A version passes through the stages None, Staging, Production and Archived. A *transition* is a
registry row with its new `stage`, its `from_stage` and a `reason`. Transitions are derived only from
the current registry state, so operations are idempotent: a rerun produces no further transitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ordered import number_rows
from shelfcast.operators.ranking import first_per_group
from shelfcast.sources.schemas import SERIES_KEYS, table_schema
from shelfcast.sources.store import TableStore

UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
VERSION_KEY = (*SERIES_KEYS, "version_nbr")

_VERSION_COLUMNS = ("version_id", *VERSION_KEY, "run_id")
_RESTORED_REASON = "restored"


class ModelRegistry:
    """A persistent registry. Each change is one commit to `model_registry` and `stage_transitions`."""

    TABLE = "model_registry"
    TRANSITIONS = "stage_transitions"

    def __init__(self, store: TableStore, initial: DataFrame | None):
        """Open the registry in `store`, creating it from `initial` (or empty) on first use."""
        self._store = store
        if not store.has_table(self.TABLE):
            if initial is None:
                initial = store.spark.createDataFrame([], table_schema(self.TABLE))
            with store.commit("copy-registry") as commit:
                commit.replace(
                    self.TABLE, initial.withColumn("reason", F.lit("imported"))
                )

    def versions(self) -> DataFrame:
        """Return all versions with their current stage and the `reason` for it."""
        return self._store.read(self.TABLE)

    def promote(self, winning_runs: DataFrame) -> DataFrame:
        """Promote each series' winning `run_id` through Staging to be its only production version.

        Returns all versions, with `action`: 'added', 'promoted', 'archived' or 'unchanged'.
        """
        before = self.versions()
        winning_runs = winning_runs.select(*SERIES_KEYS, "run_id")
        self._apply("stage", build_staging_transitions(before, winning_runs))
        self._apply(
            "promote", build_production_transitions(self.versions(), winning_runs)
        )
        return _with_actions(self.versions(), before, "promoted")

    def roll_back(self, drifting_runs: DataFrame) -> DataFrame:
        """Roll back each series whose current run is drifting to its latest archived version.

        Returns all versions, with `action`: 'restored', 'archived' or 'unchanged'.
        """
        before = self.versions()
        self._apply("roll-back", build_rollback_transitions(before, drifting_runs))
        return _with_actions(self.versions(), before, _RESTORED_REASON)

    def _apply(self, label: str, transitions: DataFrame) -> None:
        with self._store.commit(label) as commit:
            appended = commit.append(self.TRANSITIONS, transitions)
            unchanged = self.versions().join(appended, list(VERSION_KEY), "left_anti")
            commit.replace(
                self.TABLE, appended.drop("from_stage").unionByName(unchanged)
            )


def get_production_versions(versions: DataFrame) -> DataFrame:
    """Return each series' current version: the highest-numbered one in Production."""
    return _get_latest_versions(versions.filter(F.col("stage") == PRODUCTION))


def build_staging_transitions(
    versions: DataFrame, winning_runs: DataFrame
) -> DataFrame:
    """Build transitions to Staging for each winning run's latest version.

    Versions already in Staging or Production are skipped. Unregistered runs get a new version.
    """
    registered = _get_winning_versions(versions, winning_runs)
    to_stage = registered.filter(~F.col("stage").isin(STAGING, PRODUCTION))
    unregistered = winning_runs.join(registered, list(SERIES_KEYS), "left_anti")
    max_versions = versions.groupBy(*SERIES_KEYS).agg(
        F.max("version_nbr").alias("version_nbr")
    )
    max_version_id = versions.agg(F.max("version_id")).first()[0] or 0
    new_versions = (
        number_rows(unregistered, [], SERIES_KEYS, "version_id")
        .join(max_versions, list(SERIES_KEYS), "left")
        .withColumns(
            {
                "version_id": F.col("version_id") + max_version_id,
                "version_nbr": F.coalesce(F.col("version_nbr") + 1, F.lit(1)),
                "stage": F.lit(UNSTAGED),
            }
        )
    )
    return _build_transitions(to_stage, F.lit(STAGING), F.lit("staged")).unionByName(
        _build_transitions(new_versions, F.lit(STAGING), F.lit("registered"))
    )


def build_production_transitions(
    versions: DataFrame, winning_runs: DataFrame
) -> DataFrame:
    """Build transitions to Production for each winning run's latest version.

    Other production versions of the same series are archived.
    """
    return _build_release_transitions(
        versions, _get_winning_versions(versions, winning_runs), "promoted"
    )


def build_rollback_transitions(
    versions: DataFrame, drifting_runs: DataFrame
) -> DataFrame:
    """Build rollback transitions for series whose current version is drifting.

    The target is the latest earlier archived version from a different run. A current version that
    was itself restored is skipped, so a rerun doesn't roll back further.
    """
    drifting_versions = (
        get_production_versions(versions)
        .filter(F.col("reason") != _RESTORED_REASON)
        .join(drifting_runs, "run_id", "left_semi")
        .select(*SERIES_KEYS, F.struct("version_nbr", "run_id").alias("_current"))
    )
    archived = versions.filter(F.col("stage") == ARCHIVED)
    candidates = lookup_join(archived, drifting_versions, SERIES_KEYS, "inner").filter(
        (F.col("version_nbr") < F.col("_current.version_nbr"))
        & (F.col("run_id") != F.col("_current.run_id"))
    )
    return _build_release_transitions(
        versions, _get_latest_versions(candidates), _RESTORED_REASON
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return first_per_group(versions, SERIES_KEYS, [F.desc("version_nbr")])


def _get_winning_versions(versions: DataFrame, winning_runs: DataFrame) -> DataFrame:
    return _get_latest_versions(
        lookup_join(versions, winning_runs, [*SERIES_KEYS, "run_id"], "left_semi")
    )


def _build_release_transitions(
    versions: DataFrame, target_versions: DataFrame, reason: str
) -> DataFrame:
    """Build transitions that make each target the only production version of its series."""
    targets = target_versions.select(
        *SERIES_KEYS, F.col("version_nbr").alias("_chosen")
    )
    is_target = F.col("version_nbr") == F.col("_chosen")
    to_update = lookup_join(versions, targets, SERIES_KEYS, "inner").filter(
        is_target != (F.col("stage") == PRODUCTION)
    )
    return _build_transitions(
        to_update,
        F.when(is_target, PRODUCTION).otherwise(ARCHIVED),
        F.when(is_target, reason).otherwise("replaced"),
    )


def _build_transitions(versions: DataFrame, stage: Column, reason: Column) -> DataFrame:
    return versions.select(
        *_VERSION_COLUMNS,
        F.col("stage").alias("from_stage"),
        stage.alias("stage"),
        F.localtimestamp().alias("updated_at"),
        reason.alias("reason"),
    )


def _with_actions(
    after: DataFrame, before: DataFrame, release_action: str
) -> DataFrame:
    previous_stages = before.select(*VERSION_KEY, F.col("stage").alias("_was"))
    action = (
        F.when(F.col("_was").isNull(), "added")
        .when(F.col("stage") == F.col("_was"), "unchanged")
        .when(F.col("stage") == PRODUCTION, release_action)
        .otherwise("archived")
    )
    return after.join(previous_stages, list(VERSION_KEY), "left").select(
        *_VERSION_COLUMNS, "stage", action.alias("action")
    )
