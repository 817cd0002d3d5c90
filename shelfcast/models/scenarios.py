"""What-if analysis: rescoring requests with changed promotions or oil price."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import sum_or_zero
from shelfcast.models.boosting import BoostedModel
from shelfcast.operators.enrichment import add_model_columns


@dataclass(frozen=True)
class Scenario:
    """Multipliers for the raw inputs. Positive promotion counts are scaled, then rounded."""

    name: str
    promotion_factor: float = 1.0
    oil_factor: float = 1.0


BASE = Scenario("base")
STANDARD_SCENARIOS = (
    Scenario("no_promotions", promotion_factor=0.0),
    Scenario("double_promotions", promotion_factor=2.0),
    Scenario("oil_up_20", oil_factor=1.2),
)


def compare_scenarios(
    enriched: DataFrame,
    model: BoostedModel,
    keys: Sequence[str],
    scenarios: Sequence[Scenario] = STANDARD_SCENARIOS,
) -> DataFrame:
    """Forecast sales per group under `BASE` and each scenario, with the change from the baseline.

    Requests that the model cannot score are excluded.
    """
    scenario_structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in vars(scenario).items()])
        for scenario in (BASE, *scenarios)
    ]
    planned = F.col("onpromotion")
    promotions = F.when(
        planned > 0, F.round(planned * F.col("promotion_factor")).cast("bigint")
    )
    scenario_inputs = enriched.select(
        "*", F.inline(F.array(*scenario_structs))
    ).withColumns(
        {
            "promotions": promotions,
            "onpromotion": F.coalesce(promotions, planned),
            "dcoilwtico": F.col("dcoilwtico") * F.col("oil_factor"),
        }
    )
    # Decimal sums are order-independent, so unchanged inputs produce a change of exactly 0.
    totals = (
        model.predict(add_model_columns(scenario_inputs))
        .filter(F.col("yhat").isNotNull())
        .groupBy(*keys, F.col("name").alias("scenario"))
        .agg(
            F.count("*").alias("n_requests"),
            sum_or_zero("promotions").alias("promotions"),
            F.sum(F.col("yhat").cast("decimal(38,12)"))
            .cast("double")
            .alias("forecast_sales"),
        )
    )
    forecast = F.col("forecast_sales")
    base = F.max(F.when(F.col("scenario") == BASE.name, forecast)).over(
        Window.partitionBy(*keys)
    )
    return totals.withColumns(
        {
            "change": forecast - base,
            "change_pct": F.try_divide(100 * (forecast - base), base),
        }
    )
