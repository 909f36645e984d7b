"""Rule-based stockout risk from a store-product pair's last seven reports; no model is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.bands import HIGH, LOW, MEDIUM, first_match
from shelfcast.operators.ranking import top_n
from shelfcast.sources.schemas import DAILY_KEY

RISK_COLUMNS = ("rolling_7_mean", "rolling_7_stockout_days", "stockout_risk")


def with_stockout_risk(df: DataFrame) -> DataFrame:
    """Add ``stockout_risk``: HIGH requires frequent stockouts and high sales, MEDIUM either one."""
    stockout_days = F.col("rolling_7_stockout_days")
    mean = F.col("rolling_7_mean")
    rules = {
        HIGH: (stockout_days >= 5) & (mean >= 1.5),
        MEDIUM: (stockout_days >= 3) | (mean >= 1),
    }
    return df.withColumn("stockout_risk", first_match(rules, LOW))


def format_risk_explanation() -> Column:
    """Format a sentence describing the metrics behind a row's risk level."""
    return F.concat(
        "stockout_risk",
        F.lit(" risk: out of stock on "),
        F.col("rolling_7_stockout_days").cast("string"),
        F.lit(" of up to seven recent days, with sales averaging "),
        F.col("rolling_7_mean")
        .cast("decimal(18,8)")
        .cast("decimal(12,2)")
        .cast("string"),
        F.lit(" units a day."),
    )


def count_by_risk_level(labelled_df: DataFrame) -> DataFrame:
    """Count rows per stockout risk level present in the data, alongside the total row count."""
    counts_df = labelled_df.groupBy("stockout_risk").agg(
        F.count("*").alias("row_count")
    )
    levels = F.collect_list(F.struct(*counts_df.columns)).alias("levels")
    summary_df = counts_df.agg(levels, F.sum("row_count").alias("total_rows"))
    return summary_df.select(F.inline("levels"), "total_rows")


def get_highest_risk_rows(labelled_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` rows by stockout days, then by mean sales."""
    order_by = (F.desc("rolling_7_stockout_days"), F.desc("rolling_7_mean"), *DAILY_KEY)
    return top_n(labelled_df.select(*DAILY_KEY, *RISK_COLUMNS), order_by, count)
