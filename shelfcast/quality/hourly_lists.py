"""Validate the structure of the hourly arrays and reconcile them with the daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import hourly
from shelfcast.functions.bands import first_match
from shelfcast.operators.reshape import with_columns_once
from shelfcast.sources.schemas import DAILY_KEY

FINDINGS = ("bad_length", "bad_status", "count_mismatch", "sales_mismatch")


def audit_structure(reports_df: DataFrame) -> DataFrame:
    """Reconcile hourly arrays with daily totals, grouped by sales and status array length."""
    metrics_df = reports_df.select(
        hourly.list_length(hourly.SALES).alias("sales_length"),
        hourly.list_length(hourly.STATUS).alias("status_length"),
        hourly.has_unknown_status().alias("unknown_status"),
        (F.col("stock_hour6_22_cnt") == hourly.daytime_status_sum()).alias(
            "count_matches"
        ),
        F.round(F.abs(F.col("sale_amount") - hourly.hourly_sales_sum()), 4).alias(
            "difference"
        ),
        hourly.stockout_hours().alias("hours"),
    )
    return metrics_df.groupBy("sales_length", "status_length").agg(
        F.count("*").alias("row_count"),
        F.count_if("unknown_status").alias("invalid_status_rows"),
        F.count_if("count_matches").alias("count_matches"),
        F.count_if(~F.col("count_matches")).alias("count_mismatches"),
        F.count_if(F.col("difference") == 0).alias("sales_matches"),
        F.max("difference").alias("max_difference"),
        F.avg("difference").alias("mean_difference"),
        F.count_if(F.col("hours") > 0).alias("stockout_rows"),
        F.max("hours").alias("max_stockout_hours"),
        F.avg("hours").alias("mean_stockout_hours"),
    )


def report_mismatches(reports_df: DataFrame) -> DataFrame:
    """Return deduplicated reports with malformed or inconsistent arrays, flagged by violation."""
    columns = ("record_id", *DAILY_KEY, *FINDINGS, "calculated_count", "hourly_sum")
    return find_invalid_reports(reports_df).select(*columns).distinct()


def find_invalid_reports(reports_df: DataFrame) -> DataFrame:
    """Return reports that fail any check in ``FINDINGS``, adding the flags and hourly array sums."""
    checked_df = with_columns_once(
        reports_df,
        {
            "bad_length": ~(
                hourly.has_all_hours(hourly.SALES) & hourly.has_all_hours(hourly.STATUS)
            ),
            "bad_status": hourly.has_unusable_status(),
            "calculated_count": hourly.daytime_status_sum(),
            "hourly_sum": hourly.hourly_sales_sum(),
        },
    )
    mismatch_flags = {
        "count_mismatch": F.expr("(stock_hour6_22_cnt <> calculated_count) IS TRUE"),
        "sales_mismatch": F.expr("(sale_amount <> hourly_sum) IS TRUE"),
    }
    return checked_df.withColumns(mismatch_flags).filter(" OR ".join(FINDINGS))


def explode_by_hour(reports_df: DataFrame) -> DataFrame:
    """Explode each distinct report into one row per hour, plus rows for any extra array elements.

    ``finding`` names the violation at that hour. If the daytime stockout count doesn't match the
    status array, all daytime hours with the overrepresented status are flagged. A mismatch in total
    sales is not flagged because it can't be attributed to a specific hour.
    """
    array_cols = (hourly.SALES, hourly.STATUS)
    max_length = F.greatest(
        *map(hourly.list_length, array_cols), F.lit(hourly.HOURS_PER_DAY)
    )
    stockout_diff = hourly.daytime_status_sum() - F.col("stock_hour6_22_cnt")
    hour = F.col("hour_of_day")
    sales = F.col("sales")
    status = F.col("stock_status")
    is_daytime = hour.between(hourly.DAYTIME_HOURS[0], hourly.DAYTIME_HOURS[-1])
    rules = {
        "surplus_entry": hour >= hourly.HOURS_PER_DAY,
        "missing_status": status.isNull(),
        "unknown_status": ~status.isin(hourly.IN_STOCK, hourly.OUT_OF_STOCK),
        "missing_sales": sales.isNull() | ~(F.abs(sales) < float("inf")),
        "uncounted_stockout": is_daytime
        & (F.col("uncounted") > 0)
        & (status == hourly.OUT_OF_STOCK),
        "unlisted_stockout": is_daytime
        & (F.col("uncounted") < 0)
        & (status == hourly.IN_STOCK),
    }
    return (
        reports_df.select(
            "record_id", *DAILY_KEY, *array_cols, stockout_diff.alias("uncounted")
        )
        .dropDuplicates(["record_id"])
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), max_length - 1)))
        .withColumns(
            {
                "sales": F.get(hourly.SALES, hour),
                "stock_status": F.get(hourly.STATUS, hour),
            }
        )
        .select(
            "record_id",
            *DAILY_KEY,
            hour,
            sales,
            status,
            first_match(rules).alias("finding"),
        )
    )
