"""Build and publish the daily stockout alert for products that need urgent attention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import exact
from shelfcast.functions.bands import HIGH, first_match
from shelfcast.functions.text import concat_ordered
from shelfcast.operators.filters import filter_by_values
from shelfcast.operators.ranking import top_n
from shelfcast.outcome import JobResult
from shelfcast.sources.warehouse import Warehouse

ALERT_PRODUCTS = "daily_alert_products"
ALERT_MESSAGES = "daily_alert_messages"
ALERT_RUNS = "daily_alert_runs"


def get_alert_products(recommendations: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by high-risk, high-priority store-days, each with a message line."""
    urgent_df = filter_by_values(
        recommendations, stockout_risk=HIGH, replenishment_priority=HIGH
    )
    products_df = urgent_df.groupBy("product_id").agg(
        F.count("*").alias("high_risk_stores"),
        exact.mean("predicted_sales", 2).alias("avg_predicted_sales"),
        exact.mean("recommended_reorder_qty", 1).alias("avg_reorder_qty"),
        F.lit(HIGH).alias("replenishment_priority"),
    )
    sort_order = (
        F.desc("high_risk_stores"),
        F.desc("avg_predicted_sales"),
        "product_id",
    )
    message_line = F.format_string(
        "Product %d: high risk on %d store-days, %.2f units a day expected, reorder about %.1f",
        "product_id",
        "high_risk_stores",
        "avg_predicted_sales",
        "avg_reorder_qty",
    )
    return top_n(products_df, sort_order, limit).withColumn(
        "message_line", message_line
    )


def message(products: DataFrame, run_date: date) -> DataFrame:
    """Build one row with the alert subject and body from the output of ``get_alert_products``."""
    product_count = F.count("*")
    heading = F.lit(f"Reorders to settle first on {run_date}:\n\n")
    return products.agg(
        F.lit(run_date).alias("run_date"),
        F.format_string(
            f"Stockout alert {run_date}: %d urgent product(s)", product_count
        ).alias("subject"),
        F.concat(
            heading, concat_ordered(F.col("message_line"), ["position"], "\n")
        ).alias("body"),
        product_count.alias("product_count"),
    )


def publish_alert(
    recommendations: DataFrame, warehouse: Warehouse, run_date: date
) -> JobResult:
    """Write the daily alert message for a downstream mailer and log the run.

    If there are no urgent products, no message is written and the run is logged as skipped.
    Rerunning a date overwrites its previous output.
    """
    products_df = warehouse.replace(ALERT_PRODUCTS, get_alert_products(recommendations))
    message_df = message(products_df, run_date)
    has_products = F.col("product_count") > 0
    status = first_match({"prepared": has_products}, "skipped").alias("status")
    partition_date = run_date.isoformat()
    published_df = warehouse.append(
        ALERT_MESSAGES, message_df.filter(has_products), partition_date
    )
    run_log_df = warehouse.append(
        ALERT_RUNS,
        message_df.select("run_date", status, "product_count"),
        partition_date,
    )
    return JobResult(
        products_df, reports={"message": published_df, "run": run_log_df}
    ).filed_in(warehouse)
