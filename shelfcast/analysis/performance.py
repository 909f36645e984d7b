"""Network sales and stockout metrics by day, store, product, category and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.analysis.measures import (
    build_rollup_aggregates,
    get_measure_columns,
    tally,
)
from shelfcast.functions import hourly
from shelfcast.operators.checks import repeated_keys
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.latest import latest_per_key
from shelfcast.operators.reshape import explode_records
from shelfcast.session import materialize_parquet
from shelfcast.sources.schemas import DAILY_KEY, CATEGORY_HIERARCHY, STORE_PRODUCT_KEY
from shelfcast.star.facts import complete_reports

_SCORECARD_MEASURES = (
    "total_sales",
    "avg_sales_per_observation",
    "total_stockout_hours",
    "stockout_observations",
    "stockout_rate_pct",
    "zero_sales_observations",
)


def network(facts: DataFrame) -> DataFrame:
    """Return one row of network-wide KPIs.

    Four distinct counts would make Spark expand each fact row into five, so they are computed
    from the store-product and daily aggregates instead.
    """
    aggregates = facts.groupingSets([STORE_PRODUCT_KEY, ["dt"]], *DAILY_KEY).agg(
        *tally()
    )
    daily_only_columns = {
        name: F.when(F.isnotnull("dt"), F.col(name))
        for name in aggregates.columns
        if name not in DAILY_KEY
    }
    distinct_counts = {
        "total_stores": F.count_distinct("store_id"),
        "total_products": F.count_distinct("product_id"),
        "store_product_combinations": F.count("store_id"),
        "total_days": F.count("dt"),
    }
    totals = aggregates.withColumns(daily_only_columns).agg(
        *build_rollup_aggregates(),
        *(count.alias(name) for name, count in distinct_counts.items()),
    )
    return totals.select(
        F.zeroifnull("observations").alias("total_observations"),
        *distinct_counts,
        *get_measure_columns(
            "total_sales",
            "average_daily_sales",
            "total_stockout_hours",
            "stockout_rate_pct",
        ),
        F.zeroifnull("zero_sales_observations").alias("zero_sales_observations"),
    )


def by_day(facts: DataFrame) -> DataFrame:
    """Aggregate network-wide sales and stockouts by day."""
    return (
        facts.groupBy("dt")
        .agg(*tally())
        .select("dt", "observations", *get_measure_columns(*_SCORECARD_MEASURES))
    )


def build_store_scorecard(facts: DataFrame) -> DataFrame:
    """Return each store's scorecard and the number of products it carries."""
    return _build_scorecard(facts, "store_id", partners="products")


def build_product_scorecard(facts: DataFrame) -> DataFrame:
    """Return each product's scorecard and the number of stores that sell it."""
    return _build_scorecard(facts, "product_id", partners="stores")


def build_category_scorecard(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return a scorecard for every category at each level of the product hierarchy.

    Facts are pre-aggregated by store and product to reduce the rows that are joined and then
    exploded across the four levels.
    """
    store_product_totals = lookup_join(
        facts.groupBy(*STORE_PRODUCT_KEY).agg(*tally()), products, ["product_id"]
    )
    exploded_levels = explode_records(
        {"level": name.removesuffix("_id"), "category_id": F.col(name)}
        for name in CATEGORY_HIERARCHY
    )
    return (
        store_product_totals.select("*", exploded_levels)
        .groupBy("level", "category_id")
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("store_id").alias("stores"),
            *build_rollup_aggregates(),
        )
        .select(
            "level",
            "category_id",
            "products",
            "stores",
            *get_measure_columns(*_SCORECARD_MEASURES),
        )
        .drop("stockout_observations")
    )


def aggregate_by_store_hour(reports: DataFrame) -> DataFrame:
    """Aggregate sales and stockouts by store and hour of day.

    Uses the latest report per daily key, and skips it if its hourly arrays are incomplete.
    Duplicates are detected from the key columns alone, so only their arrays go through
    deduplication. Each hour is aggregated as an array element, then exploded once per store.
    """
    hours = range(hourly.HOURS_PER_DAY)
    hourly_reports = complete_reports(reports).select(
        *DAILY_KEY, "record_id", hourly.SALES, hourly.STATUS
    )
    duplicate_keys = materialize_parquet(repeated_keys(hourly_reports, DAILY_KEY))
    unique_reports, duplicate_reports = (
        hourly_reports.join(duplicate_keys, list(DAILY_KEY), how)
        for how in ("anti", "semi")
    )
    latest_reports = unique_reports.unionByName(
        latest_per_key(duplicate_reports, DAILY_KEY, "record_id")
    ).filter(hourly.has_all_hours(hourly.SALES) & hourly.has_all_hours(hourly.STATUS))
    sales = F.col(hourly.SALES)
    status = F.col(hourly.STATUS)
    store_totals = latest_reports.groupBy("store_id").agg(
        F.count("*").alias("observations"),
        F.array(
            *(F.count_if(status[hour] == hourly.OUT_OF_STOCK) for hour in hours)
        ).alias("out"),
        F.array(*(F.sum(hourly.finite_or_zero(sales[hour])) for hour in hours)).alias(
            "sold"
        ),
    )
    exploded_hours = F.posexplode(F.arrays_zip("out", "sold")).alias(
        "hour_of_day", "hour"
    )
    return store_totals.select("store_id", "observations", exploded_hours).select(
        "store_id",
        "hour_of_day",
        "observations",
        F.col("hour.out").alias("stockout_observations"),
        (100.0 * F.col("hour.out") / F.col("observations")).alias("stockout_rate_pct"),
        F.col("hour.sold").alias("total_sales"),
    )


def _build_scorecard(facts: DataFrame, group_key: str, partners: str) -> DataFrame:
    store_product_totals = facts.groupBy(*STORE_PRODUCT_KEY).agg(*tally())
    totals = store_product_totals.groupBy(group_key).agg(
        F.count("*").alias(partners), *build_rollup_aggregates()
    )
    return totals.select(
        group_key, "observations", partners, *get_measure_columns(*_SCORECARD_MEASURES)
    )
