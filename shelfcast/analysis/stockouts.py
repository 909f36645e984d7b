"""Stockout analyses: calendar patterns, severity and the most affected products."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.analysis.measures import (
    build_rollup_aggregates,
    mean_per_observation,
    get_measure_columns,
    tally,
)
from shelfcast.functions import exact
from shelfcast.functions.bands import first_match
from shelfcast.functions.dates import iso_weekday
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ranking import with_ntile
from shelfcast.operators.reshape import explode_records
from shelfcast.operators.running import running_sum, with_running_aggregates
from shelfcast.session import materialize

# Inclusive upper bound on stockout hours for each severity band; anything longer is severe.
SEVERITY_BANDS = {
    "No Stockout": 0,
    "Low (1-6h)": 6,
    "Medium (7-12h)": 12,
    "High (13-18h)": 18,
}
SEVERE = "Severe (19-24h)"

# Weight of each metric's percent rank in the replenishment risk score.
RISK_WEIGHTS = {
    "avg_demand": Decimal("0.4"),
    "stockout_rate_pct": Decimal("0.4"),
    "total_sales": Decimal("0.2"),
}


def aggregate_by_calendar(facts: DataFrame) -> DataFrame:
    """Aggregate stockouts and sales by weekday and by holiday flag."""
    weekday = {"label": F.date_format("dt", "EEEE"), "day_number": iso_weekday("dt")}
    holiday = {"label": F.col("holiday_flag").cast("string"), "day_number": None}
    group_keys = ("factor", "label", "day_number")
    measures = (
        "total_stockout_hours",
        "avg_stockout_hours",
        "stockout_rate_pct",
        "avg_sales",
    )
    return (
        facts.groupBy("dt", "holiday_flag")
        .agg(*tally())
        .select(
            "*",
            explode_records(
                [{"factor": "weekday", **weekday}, {"factor": "holiday", **holiday}]
            ),
        )
        .groupBy(*group_keys)
        .agg(*build_rollup_aggregates())
        .select(*group_keys, "observations", *get_measure_columns(*measures))
    )


def aggregate_by_severity(facts: DataFrame) -> DataFrame:
    """Aggregate facts by stockout duration band, with each band's share and average sales."""
    hours = F.col("total_stockout_hours")
    severity = first_match(
        {name: hours <= max_hours for name, max_hours in SEVERITY_BANDS.items()}, SEVERE
    )
    band_totals = facts.groupBy(severity.alias("stockout_severity")).agg(*tally())
    bands_with_total = band_totals.agg(
        F.collect_list(F.struct("*")).alias("bands"),
        F.sum("observations").alias("all_facts"),
    )
    return bands_with_total.select(F.inline("bands"), "all_facts").select(
        "stockout_severity",
        "observations",
        exact.percentage(F.col("observations"), F.col("all_facts")).alias("percentage"),
        *get_measure_columns("avg_sales"),
    )


def aggregate_by_demand_group(facts: DataFrame, num_groups: int = 5) -> DataFrame:
    """Aggregate product stockout rates by demand quantile, numbered from lowest to highest demand.

    The correlation between demand and stockout rate across all products is repeated on every row.
    """
    product_metrics = (
        facts.groupBy("product_id")
        .agg(*tally())
        .select(
            "product_id",
            mean_per_observation("sales").alias("demand"),
            mean_per_observation("stockout_observations").alias("rate"),
        )
    )
    binned_products = with_ntile(
        product_metrics, ["demand", "product_id"], num_groups, "demand_group"
    )
    correlation = binned_products.agg(exact.correlation("demand", "rate")).scalar()
    return (
        binned_products.groupBy("demand_group")
        .agg(
            F.count("*").alias("products"),
            exact.mean("demand", 4).alias("avg_demand"),
            exact.percentage(F.sum("rate"), F.count("*")).alias("stockout_rate_pct"),
        )
        .withColumn("demand_stockout_correlation", correlation)
    )


def score_replenishment_risk(facts: DataFrame) -> DataFrame:
    """Score each product from 0 to 1 as the weighted sum of its percent ranks in three metrics.

    Ranks come from one running count over each metric's distinct values, which avoids sorting all
    products in a single task and handles any number of ties.
    """
    product_columns = (
        "product_id",
        "observations",
        "avg_demand",
        "total_sales",
        "total_stockout_hours",
        "stockout_rate_pct",
        "zero_sales_pct",
    )
    product_metrics = materialize(
        facts.groupBy("product_id")
        .agg(*tally())
        .select(*get_measure_columns(*product_columns))
    )
    unpivoted_metrics = product_metrics.select(
        "*",
        explode_records(
            {"figure": name, "value": F.col(name), "weight": weight}
            for name, weight in RISK_WEIGHTS.items()
        ),
    )
    running_counts = with_running_aggregates(
        unpivoted_metrics.groupBy("figure", "value").count(),
        group=["figure"],
        order=["value"],
        products=running_sum(F.col("count")),
    )
    weighted_rank = F.sum(F.col("weight") * F.col("products_before"))
    score = exact.safe_divide(weighted_rank, F.max("products_overall") - 1)
    return (
        lookup_join(unpivoted_metrics, running_counts, ["figure", "value"])
        .groupBy(*product_columns)
        .agg(F.zeroifnull(exact.rounded(score, 4)).alias("replenishment_risk_score"))
    )


def get_highest_risk_products(facts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` products by replenishment risk score."""
    sort_order = (F.desc("replenishment_risk_score"), "product_id")
    return score_replenishment_risk(facts).orderBy(*sort_order).limit(limit)
