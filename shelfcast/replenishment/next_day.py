"""End-of-day job that forecasts next-day demand and generates reorder recommendations."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.forecasting.features import get_facts_with_lookback, feature_table
from shelfcast.forecasting.forest_format import Forest
from shelfcast.forecasting.model import predict
from shelfcast.forecasting.risk import RISK_COLUMNS, with_stockout_risk
from shelfcast.outcome import JobResult
from shelfcast.replenishment.recommendations import with_recommendations
from shelfcast.sources.schemas import STORE_PRODUCT_KEY
from shelfcast.sources.warehouse import Warehouse

NEXT_DAY = "next_day_replenishment"


def build_next_day_recommendations(
    forest: Forest, facts: DataFrame, closing_day: date
) -> DataFrame:
    """Build a next-day recommendation per fact row on ``closing_day``, ignoring later data."""
    features_df = feature_table(
        get_facts_with_lookback(facts.filter(F.col("dt") <= closing_day), closing_day)
    )
    predictions_df = predict(
        forest, with_stockout_risk(features_df.filter(F.col("dt") == closing_day))
    )
    forecast_date = F.date_add("dt", 1).alias("forecast_date")
    return with_recommendations(
        predictions_df.select(
            *STORE_PRODUCT_KEY, forecast_date, *RISK_COLUMNS, "predicted_sales"
        )
    )


def publish_next_day(
    forest: Forest, facts: DataFrame, warehouse: Warehouse, closing_day: date
) -> JobResult:
    """Write and export next-day recommendations. A rerun overwrites only that date's partition."""
    partition_date = str(closing_day + timedelta(days=1))
    published_df = warehouse.append(
        NEXT_DAY,
        build_next_day_recommendations(forest, facts, closing_day),
        part=partition_date,
    )
    return JobResult(
        published_df,
        exports={
            NEXT_DAY: warehouse.export_csv(f"{NEXT_DAY}/{partition_date}", published_df)
        },
    )
