"""Training, hyperparameter tuning and scenario analysis for the boosted-tree model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.models import boosting
from shelfcast.models.boosting import BoostedModel, TreeSettings
from shelfcast.models.per_series import ERROR_COLUMNS
from shelfcast.models.scenarios import compare_scenarios
from shelfcast.operators import enrichment
from shelfcast.operators.encoding import FeatureEncoder
from shelfcast.operators.enrichment import Dimensions
from shelfcast.operators.metrics import split_errors
from shelfcast.operators.ranking import mark_best
from shelfcast.operators.series import TRAIN_RATIO, HistorySpan
from shelfcast.sources.scratch import materialize, releases_scratch, create_scratch_dir
from shelfcast.sources.store import TableStore
from shelfcast.sources.tables import SourceTables

TREE_GRID = tuple(
    TreeSettings(rate, depth, n_trees=10) for rate in (0.1, 0.3) for depth in (3, 6)
)

_SETTING_COLUMNS = tuple(vars(TreeSettings()))


def load_cleaned_history(tables: SourceTables) -> DataFrame:
    """Return the cleaned sales history, materialized because training reads it repeatedly."""
    return materialize(
        enrichment.build_feature_table(tables["sales_history"], Dimensions.of(tables))
    )


@releases_scratch
def run_tree_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: TreeSettings = TreeSettings(),
    train_share: float = TRAIN_RATIO,
) -> DataFrame:
    """Fit on the training split, then score the holdout rows and the forecast requests.

    Publishes the `model` with its encoders, its training and holdout `metrics`, and the returned
    `predictions`.
    """
    tables = SourceTables(spark, input_dir)
    requests = enrichment.build_feature_table(
        tables["forecast_requests"], Dimensions.of(tables)
    )
    history = load_cleaned_history(tables)
    span = HistorySpan.of(history, train_share)
    train_df = history.filter(span.is_training())
    model = boosting.fit(train_df, FeatureEncoder.fit(history), [settings])[settings]

    holdout_df = history.filter(~span.is_training()).withColumn(
        "dataset", F.lit("holdout")
    )
    scoring_df = holdout_df.unionByName(
        requests.withColumn("dataset", F.lit("request")), allowMissingColumns=True
    )
    columns = ["id", "date", "store_nbr", "family", "sales", "yhat"]
    scored_df = model.predict(scoring_df).select("dataset", *columns)
    with TableStore(spark, output_dir).commit() as commit:
        predictions, _ = run_concurrently(
            spark,
            lambda: commit.replace("predictions", scored_df),
            lambda: model.save(commit.location("model")),
        )
        scored_holdout = predictions.filter(F.col("dataset") == "holdout").select(
            *columns
        )
        if _can_reuse_training_errors(model, train_df):
            metrics = split_errors(
                _add_label_and_split(scored_holdout, span), []
            ).withColumns(_training_error_columns(model))
        else:
            scored_history = (
                model.predict(train_df).select(*columns).union(scored_holdout)
            )
            metrics = split_errors(_add_label_and_split(scored_history, span), [])
        commit.replace("metrics", metrics)
    return predictions


@releases_scratch
def run_tree_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    grid: Sequence[TreeSettings] = TREE_GRID,
    train_share: float = TRAIN_RATIO,
) -> DataFrame:
    """Grid-search tree hyperparameters on the holdout split against a training-mean baseline.

    Publishes the best `model` and the returned `candidates`, which are empty if either the
    training or the holdout split has no sales.
    """
    history = load_cleaned_history(SourceTables(spark, input_dir))
    span = HistorySpan.of(history, train_share)
    models = boosting.fit(
        history.filter(span.is_training()), FeatureEncoder.fit(history), grid
    )
    labelled_df = _add_label_and_split(history, span)
    metrics = (
        _compute_errors_by_settings(labelled_df, span, models)
        .filter((F.col("n_train") > 0) & (F.col("n_test") > 0))
        .select(*_SETTING_COLUMNS, "n_train", "n_test", *ERROR_COLUMNS)
        .withColumn(
            "baseline_rmse", F.lit(_compute_baseline_rmse(labelled_df)).cast("double")
        )
    )
    with TableStore(spark, output_dir).commit() as commit:
        candidates = commit.replace(
            "candidates",
            mark_best(metrics, [], ["test_rmse", "max_depth", "learning_rate"]),
        )
        best_settings = candidates.filter("is_best").select(*_SETTING_COLUMNS).first()
        if best_settings:
            models[TreeSettings(*best_settings)].save(commit.location("model"))
    return candidates


@releases_scratch
def run_scenarios(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train on the full history, score requests per scenario, and publish and return the result."""
    tables = SourceTables(spark, input_dir)
    requests = enrichment.enrich(
        tables["forecast_requests"].distinct(), Dimensions.of(tables)
    )
    history = load_cleaned_history(tables)
    model = boosting.fit(history, FeatureEncoder.fit(history), [settings])[settings]
    with TableStore(spark, output_dir).commit() as commit:
        return commit.replace(
            "scenarios", compare_scenarios(requests, model, ["family"])
        )


def boosted_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boosted-tree predictions for the holdout rows and the forecast requests."""
    return run_tree_forecast(spark, data_dir, create_scratch_dir(spark))


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-level error metrics for a grid of two learning rates and two tree depths."""
    return run_tree_search(spark, data_dir, create_scratch_dir(spark))


def scenario_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each family's sales with no promotions, doubled promotions and higher oil prices."""
    return run_scenarios(spark, data_dir, create_scratch_dir(spark))


def _add_label_and_split(history: DataFrame, span: HistorySpan) -> DataFrame:
    split = F.when(span.is_training(), "train").otherwise("test")
    return history.dropna(subset=["sales"]).withColumns(
        {"y": F.col("sales"), "split": split}
    )


def _compute_errors_by_settings(
    labelled_df: DataFrame,
    span: HistorySpan,
    models: Mapping[TreeSettings, BoostedModel],
) -> DataFrame:
    """Compute `split_errors` per model, avoiding rescoring the training rows where possible."""
    if not _can_reuse_training_errors(
        next(iter(models.values())), labelled_df.filter(span.is_training())
    ):
        return split_errors(boosting.predict_all(labelled_df, models), _SETTING_COLUMNS)
    holdout_df = labelled_df.filter(~span.is_training() | F.col("date").isNull())
    errors = split_errors(boosting.predict_all(holdout_df, models), _SETTING_COLUMNS)
    for settings, model in models.items():
        matches_settings = F.array(*_SETTING_COLUMNS) == F.lit(
            [*vars(settings).values()]
        )
        train_errors = _training_error_columns(model).items()
        errors = errors.withColumns(
            {
                name: F.when(matches_settings, value).otherwise(F.col(name))
                for name, value in train_errors
            }
        )
    return errors


def _can_reuse_training_errors(model: BoostedModel, train_df: DataFrame) -> bool:
    """Check whether the errors recorded during training apply to the model's predictions.

    They do not if any sales are infinite, since training excludes those rows, or if a row has a
    null family and therefore gets no prediction.
    """
    is_invalid = (
        F.col("sales").isin(float("inf"), float("-inf")) | F.col("family").isNull()
    )
    return model.trees is not None and not train_df.filter(is_invalid).count()


def _training_error_columns(model: BoostedModel) -> dict[str, Column]:
    """Return the `split_errors` training columns, measured on all examples after the last tree."""
    return {
        "n_train": F.lit(model.trees.n_rows).cast("bigint"),
        "train_mae": F.lit(model.trees.mae),
        "train_rmse": F.lit(model.trees.rmse),
    }


def _compute_baseline_rmse(labelled_df: DataFrame) -> float | None:
    """Compute the test RMSE of predicting the training mean: sqrt(test variance + squared bias)."""

    def label_for_split(split: str) -> Column:
        return F.when(F.col("split") == split, F.col("y"))

    bias = F.avg(label_for_split("test")) - F.avg(label_for_split("train"))
    return labelled_df.agg(
        F.sqrt(F.var_pop(label_for_split("test")) + bias * bias)
    ).first()[0]
